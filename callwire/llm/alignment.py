"""Tokens of two tokenizers laid side by side over the same text.

Both sides' tokens are placed by the bytes they stand for. For each batch of texts
two as-of merges, keyed by document, find the token of the other side that covers
each token's first byte; together they give every overlap once. Bytes where
tokens of both sides end part the text into groups. How widely an overlapping pair
of ids occurs is then counted over all documents.
"""

from __future__ import annotations

import functools
import hashlib
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from callwire.llm import textscan
from callwire.llm.storage import saved
from callwire.llm.tokens import Lexicon, distinct_stretches, take_ranges
from callwire.plans.lookup import sized

CHUNK_BYTES = 1 << 21
_TOGETHER = 1000
_BLANK = ord(" ")
_WHITE = np.zeros(256, bool)
_WHITE[[*range(9, 14), *range(28, 33)]] = True


class _Side:
    """A tokenizer whose tokens spell out the text, a blank before it included."""

    def __init__(self, encode, spelt: list[bytes]):
        self.encode, self.spelt, self.known = encode, pa.array(spelt, pa.binary()), Lexicon()
        self.length = np.array([len(b) for b in spelt], np.int64)
        names = [f"{i}{sign}" for i in range(len(spelt)) for sign in ("", ",", "|", ";")]
        self.names = pa.array(names, pa.binary())

    def _spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(self.spelt.take(pa.array(ids)).to_pylist()) == text

    def learn(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all stretches, where each ends); one that its tokens don't spell out has none."""
        texts = stretches.to_pylist()
        found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        # A blank at the end could join those of the next stretch.
        alone = [i for i, t in enumerate(texts) if t.endswith(b" ")]
        closed = [i for i, t in enumerate(texts) if not t.endswith(b" ")]
        parts = [closed[i:i + _TOGETHER] for i in range(0, len(closed), _TOGETHER)]
        joined = [b"".join([texts[i] for i in part]) for part in parts]
        for part, text, ids in zip(parts, joined, self.encode(joined)):
            ends = np.cumsum([len(texts[i]) for i in part])
            reached = np.cumsum(self.length[ids])
            at = np.searchsorted(reached, ends)
            if len(ids) and at[-1] < len(ids) and (reached[at] == ends).all() and self._spells(ids, text):
                for i, own in zip(part, np.split(ids, at[:-1] + 1)):
                    found[i] = own
            else:
                alone += part
        for i, ids in zip(alone, self.encode([texts[i] for i in alone])):
            if self._spells(ids, texts[i]):
                found[i] = ids
        return np.concatenate(found), np.cumsum([len(f) for f in found])


def byte_level_side(tokenizer_file: str) -> _Side:
    """A byte-level tokenizer of the library tokenizers; special tokens in a text are plain text."""
    from tokenizers import Tokenizer

    from callwire.llm.tokens import byte_signs

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    byte = {sign: b for b, sign in byte_signs().items()}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    return _Side(encode, [bytes(byte.get(c, 0) for c in name) for name in names])


def piece_side(model_file: str) -> _Side:
    """A sentencepiece model that puts a blank before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)

    def spelt(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in model.encode([t[1:].decode() for t in texts], num_threads=1)]

    return _Side(encode, [spelt(i) for i in range(model.get_piece_size())])


@functools.lru_cache(maxsize=1)
def both_sides(tokenizer_file: str, model_file: str) -> tuple[_Side, _Side]:
    """The tokenizers of this worker, with what they have learnt."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return byte_level_side(tokenizer_file), piece_side(model_file)


def stretch_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a text begins, or a blank follows something that is no white space: no token reaches across."""
    at = np.flatnonzero((data[1:] == _BLANK) & ~_WHITE[data[:-1]]) + 1
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    # White space beyond ASCII, and a few signs with the same first bytes.
    white = (two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | (three >= 0xE1) & (three <= 0xE3) & (
        (two == 0x80) | (two == 0x81) | (two == 0x9A))
    begin = np.zeros(len(data), bool)
    begin[at[~white]] = True
    begin[np.maximum(bounds[1:] - 1, 0)] = False  # a last blank stays with what it follows
    begin[bounds[bounds < len(data)]] = True
    return np.flatnonzero(begin)


def overlaps(doc_a: np.ndarray, start_a: np.ndarray, doc_b: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a, b) of all tokens that share a byte; both sides cover the same texts without gaps."""
    a = pd.DataFrame({"start": start_a, "doc": doc_a, "a": np.arange(len(start_a))})
    b = pd.DataFrame({"start": start_b, "doc": doc_b, "b": np.arange(len(start_b))})
    covers_a = pd.merge_asof(a, b, on="start", by="doc")["b"].to_numpy(np.int64)
    covers_b = pd.merge_asof(b, a, on="start", by="doc")["a"].to_numpy(np.int64)
    # Tokens with one start have found each other twice.
    later = np.flatnonzero(start_a[covers_b] != start_b)
    return np.append(a["a"].to_numpy(), covers_b[later]), np.append(covers_a, later)


def _written(sides, ids, docs, ends, common, last, n) -> list[str]:
    """The checksum of each document's groups, written as `a1,a2|b1;a3|b2,b3`."""
    group = [np.cumsum(c) - c for c in common]
    before = [np.append(0, np.cumsum(np.bincount(g, minlength=group[0][-1] + 1))) for g in group]
    places = np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + before[0][group[1] + 1]
    signs = np.where(common[0], 2, 1), np.where(last, 0, np.where(common[1], 3, 1))
    total = len(ids[0]) + len(ids[1])
    which, of = np.zeros(total, np.int64), np.zeros(total, np.int64)
    shift = len(sides[0].names)
    for k in (0, 1):
        which[places[k]] = ids[k] * np.int64(4) + signs[k] + k * shift
        of[places[k]] = docs[k]
    text = pa.concat_arrays([side.names for side in sides]).take(pa.array(which)).cast(pa.large_binary())
    _, offsets, data = text.buffers()
    cuts = np.frombuffer(offsets, np.int64)[np.searchsorted(of, np.arange(n + 1))]
    view = memoryview(data)
    return [hashlib.sha256(view[low:high]).hexdigest() if high > low else "" for low, high in zip(cuts[:-1], cuts[1:])]


ALIGNED = "row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<int>"
_NONE = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0}


def align(data: np.ndarray, bounds: np.ndarray, sides: tuple[_Side, _Side], pair_bits: int) -> dict[str, pa.Array]:
    """Columns of ALIGNED but row, for texts that each have a blank before them; a lone blank has no tokens."""
    n = len(bounds) - 1
    begin = stretch_starts(data, bounds)
    which, distinct = distinct_stretches(data, begin)
    doc = np.searchsorted(bounds, begin, "right") - 1
    numbers = [side.known.numbers(distinct, side.learn)[which] for side in sides]
    sizes = [side.known.sizes[k] for side, k in zip(sides, numbers)]
    # Documents that either side doesn't spell out are left out as a whole.
    good = np.diff(bounds) > 1
    good[doc[(sizes[0] == 0) | (sizes[1] == 0)]] = False
    keep = np.flatnonzero(good[doc])
    ids, docs, ends = [], [], []
    for side, number, size in zip(sides, numbers, sizes):
        own, _ = take_ranges(side.known.ids, side.known.first[number[keep]], size[keep])
        ids.append(own)
        docs.append(np.repeat(doc[keep], size[keep]))
        ends.append(np.cumsum(side.length[own]))
    count = [np.bincount(d, minlength=n) for d in docs]
    if not len(keep):
        empty = pa.ListArray.from_arrays(np.zeros(n + 1, np.int32), pa.array([], pa.int64()))
        zeros = pa.array(np.zeros(n, np.int64))
        return {**dict.fromkeys(_NONE, zeros), "groups_sha256": pa.array([""] * n), "pairs": empty,
                "times": empty.cast(pa.list_(pa.int32()))}

    ended = np.zeros((2, int(ends[0][-1]) + 1), bool)
    for k in (0, 1):
        ended[k, ends[k]] = True
    common = [ended[1 - k, ends[k]] for k in (0, 1)]
    last = np.diff(docs[1], append=-1) != 0
    a, b = overlaps(docs[0], ends[0] - sides[0].length[ids[0]], docs[1], ends[1] - sides[1].length[ids[1]])
    pair = (docs[0][a] << 2 * pair_bits) + (ids[0][a].astype(np.int64) << pair_bits) + ids[1][b]
    pairs, times = np.unique(pair, return_counts=True)
    lists = pa.array(np.searchsorted(pairs, np.arange(n + 1) << 2 * pair_bits), pa.int32())
    return {"n_a": pa.array(count[0]), "n_b": pa.array(count[1]),
            "n_groups": pa.array(np.bincount(docs[0][common[0]], minlength=n)),
            "n_links": pa.array(np.bincount(docs[0][a], minlength=n)),
            "groups_sha256": pa.array(_written(sides, ids, docs, ends, common, last, n)),
            "pairs": pa.ListArray.from_arrays(lists, pa.array(pairs & ((1 << 2 * pair_bits) - 1))),
            "times": pa.ListArray.from_arrays(lists, pa.array(times, pa.int32()))}


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str, pair_bits: int = 18,
                     chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document (doc_id, text).

    Side a is a byte-level tokenizer's file, side b a sentencepiece model; vocabularies have at most
    2**pair_bits ids. Each text is read with a blank before it. `n_links` counts the token pairs
    that share a byte. The count of a pair of ids is the number of documents that link it anywhere:
    `count_sum` adds it up over the links, and `n_best` is how many links have the highest count of
    their a-id. A null or empty text, and one that either side's tokens don't spell out, has zeros
    and no checksum. Rows that repeat a doc_id are documents of their own. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches):
        sides, row = both_sides(tokenizer_file, model_file), TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = pc.binary_join_element_wise("", pc.fill_null(batch.column("text"), ""), " ")
            for low, data, bounds in textscan.chunks(texts, chunk_bytes):
                n = len(bounds) - 1
                found = align(data, bounds, sides, pair_bits)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, n), pa.array(np.arange(row, row + n)),
                                                  *found.values()], ["doc_id", "row", *found])
                row += n

    aligned = saved(docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {ALIGNED}"), compression="zstd")
    counts = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    a_id = F.shiftright("pair", pair_bits)
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("n").alias("highest"))
    judged = saved(counts.withColumn("a", a_id).join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.join(sized(judged), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
