"""Benchmark passages found in a corpus through suffix arrays.

Every shard of documents (an Arrow batch) gets a suffix array over the word
positions at which a benchmark passage could begin. Each benchmark suffix is
looked up in it by binary search, which yields all its verbatim occurrences.
Occurrences that continue each other make up the longest match. Words are runs
of letters and digits, compared in lower case.

A window is `window_words` consecutive words of an item; a shorter item is one
window. A document word inside any occurrence of a window is hit. The
benchmark goes to the tasks in blocks of at most `block_bytes` of text, one
pass over the corpus for each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callwire.llm import textscan
from callwire.llm.storage import saved

WINDOW_WORDS = 13
# A document is contaminated from one hit word in this many.
CONTAMINATED_FROM = 20
BLOCK_BYTES = 32 * 1024 * 1024

MATCHES = "array<struct<item_id: string, item_word: int, doc_word: int, n_words: int>>"


def _suffixes(hashes: np.ndarray, at: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """The `width` words from each position on, as byte strings that sort like them; zeros beyond the text's end."""
    places = at[:, None] + np.arange(width)
    inside = places < end[:, None]
    found = np.where(inside, hashes[np.minimum(places, len(hashes) - 1)] | np.uint64(1), 0)
    return np.ascontiguousarray(found.astype(">u8")).view(f"S{8 * width}").reshape(-1)


class Benchmark:
    """The suffixes of a block of benchmark items, ready to be looked up."""

    def __init__(self, items: pa.Table, width: int):
        self.width = width
        self.ids = items.column("item_id").to_pylist()
        item, word, keys, lengths, pairs = [], [], [np.zeros(0, f"S{8 * width}")], [], [np.zeros(0, np.uint64)]
        for low, data, bounds in textscan.chunks(items.column("text")):
            hashes, first = textscan.words(data, bounds, textscan.ALPHANUMERIC)
            for i in range(len(first) - 1):
                n = int(first[i + 1] - first[i])
                if n:
                    at = first[i] + np.arange(max(1, n - width + 1))
                    keys.append(_suffixes(hashes, at, np.full(len(at), first[i + 1]), width))
                    pairs.append(_openings(hashes, at, np.full(len(at), first[i + 1])))
                    item += [low + i] * len(at)
                    word += range(len(at))
                    lengths += [min(n, width)] * len(at)
        # A window that an item repeats is looked up once, at its first place.
        keys, item, lengths = np.concatenate(keys), np.array(item, np.int64), np.array(lengths, np.int64)
        order = np.lexsort((np.array(word, np.int64), item, keys))
        new = np.ones(len(order), bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]) | (np.diff(item[order]) != 0)
        keep = order[new]
        self.keys, self.item, self.lengths = keys[keep], item[keep], lengths[keep]
        self.word = np.array(word, np.int64)[keep]
        openings = np.concatenate(pairs)
        self.openings = np.zeros(1 << 22, bool)
        self.openings[openings >> np.uint64(42)] = True
        self.single = bool((self.lengths == 1).any())

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, word position) of every occurrence in the shard's texts; text i begins at word first[i]."""
        end = np.repeat(first[1:], np.diff(first))
        at = np.arange(len(hashes))
        maybe = self.openings[_openings(hashes, at, end) >> np.uint64(42)]
        if self.single:
            maybe |= self.openings[_openings(hashes, at, at + 1) >> np.uint64(42)]
        at = np.flatnonzero(maybe)
        suffixes = _suffixes(hashes, at, end[at], self.width)
        order = np.argsort(suffixes, kind="stable")
        array, at = suffixes[order], at[order]
        # Suffixes that begin with a shorter window lie between it and it followed by the largest bytes.
        upper = np.frombuffer(self.keys.tobytes(), np.uint8).reshape(len(self.keys), 8 * self.width).copy()
        upper[np.arange(8 * self.width) >= 8 * self.lengths[:, None]] = 255
        low = np.searchsorted(array, self.keys, "left")
        high = np.searchsorted(array, upper.view(f"S{8 * self.width}").reshape(-1), "right")
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[window]
        return window, at[place]


def _openings(hashes: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the first two words from each position, or of the one word before the text's end."""
    second = np.where(at + 1 < end, hashes[np.minimum(at + 1, len(hashes) - 1)], 0)
    return textscan.mix(hashes[at] * np.uint64(3) + second)


def _scan_shard(benchmark: Benchmark, texts: pa.Array):
    """Per text: n_words, n_hit, and its matches as (item, item word, document word, words)."""
    parts, counts = [np.zeros(0, np.uint64)], []
    for _, data, bounds in textscan.chunks(texts):
        hashes, first = textscan.words(data, bounds, textscan.ALPHANUMERIC)
        parts.append(hashes)
        counts.append(np.diff(first))
    hashes, n_words = np.concatenate(parts), np.concatenate(counts)
    first = np.concatenate([[0], np.cumsum(n_words)])
    if not len(hashes) or not len(benchmark.keys):
        return n_words, np.zeros_like(n_words), [[] for _ in n_words]
    window, at = benchmark.occurrences(hashes, first)
    length = benchmark.lengths[window]
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + length, -1)
    n_hit = np.diff(np.concatenate([[0], np.cumsum(np.cumsum(depth[:-1]) > 0)])[first])

    item, word = benchmark.item[window], benchmark.word[window]
    order = np.lexsort((at, at - word, item))
    item, word, at, length = item[order], word[order], at[order], length[order]
    new = np.ones(len(at), bool)
    text = np.searchsorted(first, at, "right") - 1
    new[1:] = (np.diff(item) != 0) | (np.diff(at - word) != 0) | (np.diff(at) != 1) | (np.diff(text) != 0)
    starts = np.flatnonzero(new)
    last = np.append(starts[1:], len(at))[:len(starts)] - 1
    matches = [[] for _ in n_words]
    for s, e in zip(starts, last):
        matches[text[s]].append((benchmark.ids[item[s]], int(word[s]), int(at[s] - first[text[s]]),
                                 int(at[e] - at[s] + length[e])))
    return n_words, n_hit, matches


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, n_hit, matches) of every document (columns doc_id, text).

    `matches` lists the longest verbatim matches with item (columns item_id, text)
    and places in words; item_id is given as text. Null and empty texts have no words and no
    hits, and null or wordless items occur nowhere. Every row of docs gets a row, whether
    its doc_id is null or repeated, and however large the benchmark is.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    if blocks > 1:
        docs = saved(docs)  # so that a row keeps its number while the blocks are scanned
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        scanned = _one_block(docs, part, window_words)
        found = scanned if found is None else found.unionByName(scanned)
    if blocks == 1:
        return found.drop("row")
    merged = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                         F.flatten(F.collect_list("matches")).alias("matches"))
    covered = F.expr("""aggregate(array_sort(transform(matches, m -> struct(m.doc_word as s, m.doc_word + m.n_words as e))),
        named_struct('n', 0L, 'last', 0), (a, m) -> named_struct(
            'n', a.n + greatest(0, m.e - greatest(a.last, m.s)), 'last', greatest(a.last, m.e)), a -> a.n)""")
    return merged.select("doc_id", "n_words", covered.alias("n_hit"), "matches")


def _one_block(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    table = items.toArrow()
    ready: list[Benchmark] = []

    def scan(batches):
        if not ready:
            ready.append(Benchmark(table, window_words))
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()),
                                   ("n_words", pa.int32())]))
        for batch in batches:
            n_words, n_hit, matches = _scan_shard(ready[0], batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(matches, kind)], ["row", "doc_id", "n_words", "n_hit", "matches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        scan, f"row bigint, doc_id {kind}, n_words bigint, n_hit bigint, matches {MATCHES}")


def contaminated(share: int = CONTAMINATED_FROM):
    """True where at least one word in `share` is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns as they are, that are not contaminated."""
    found = benchmark_matches(docs, benchmark).where(contaminated()).select("doc_id")
    return docs.join(found, "doc_id", "left_anti")
