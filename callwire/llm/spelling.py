"""Words that differ from a more frequent one by a single edit, grouped under it.

Two words are near if one inserted, deleted or replaced character turns one
into the other. They then share the first half of the shorter one or the rest of it, so words
meet in one small group for each half. A group is a sorted list (of reversed words for the
second halves). All its words are looked up in it at once, character by character: words with a common
prefix share one row of the edit matrix, of which only the three cells within one edit of the
diagonal are kept, and a range whose row exceeds one edit is skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from callwire.llm import textscan
from callwire.llm.grouped import portions, whole_groups
from callwire.llm.storage import saved
from callwire.llm.tokens import distinct_stretches

LEAST_LENGTH = 5
LEAST_COUNT = 3
# How many times as frequent as a word its form is at least.
FACTOR = 2
_LATIN = 0xC3  # the first byte of each letter from U+00C0 to U+00FF
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), _LATIN]] = True
_HELD = 1 << 18
_ROWS = 1 << 14


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct runs of A-Z, a-z and U+00C0 to U+00FF in a chunk of texts, A-Z lower-cased, and how often each occurs."""
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == _LATIN
    cut = np.ones(len(data), bool)
    cut[1:] = inside[1:] != inside[:-1]
    cut[bounds[bounds < len(data)]] = True
    begin = np.flatnonzero(cut)
    which, distinct = distinct_stretches(textscan.SPACED.fold[data], begin)
    counts = np.bincount(which, weights=inside[begin], minlength=len(distinct)).astype(np.int64)
    runs = np.flatnonzero(counts)
    return distinct.take(pa.array(runs)).cast(pa.string()), counts[runs]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of every letter run in the texts of docs (column text; null has none)."""

    def added(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    def count(batches):
        held, rows = [], 0
        for batch in batches:
            for _, data, bounds in textscan.chunks(batch.column("text"), 1 << 22):
                if len(data):
                    runs, counts = letter_runs(data, bounds)
                    held.append(pa.table({"word": runs, "n": counts}))
                    rows += len(runs)
                if rows > 2 * _HELD:
                    held = [added(held)]
                    rows = len(held[0])
                    if rows > _HELD:
                        yield from held[0].to_batches(10_000)
                        held, rows = [], 0
        if held:
            yield from added(held).to_batches(10_000)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class SortedWords:
    """Groups of sorted words, each group with a common prefix, searched for words one edit away."""

    def __init__(self, words: pa.Array, groups: np.ndarray, shared: np.ndarray):
        """`groups` rises from group to group; words of a group have their first `shared` characters in common."""
        self.length = np.asarray(pc.utf8_length(words)).astype(np.int64)
        # Three zeros after each word stand for what lies beyond its end.
        codes = np.frombuffer("".join(f"{w}\0\0\0" for w in words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.codes, self.start = codes, np.cumsum(self.length + 3) - self.length - 3
        edges = np.flatnonzero(np.diff(groups)) + 1
        self.low = np.repeat(np.append(0, edges), np.diff([0, *edges, len(groups)]))
        self.high = np.repeat(np.append(edges, len(groups)), np.diff([0, *edges, len(groups)]))
        self.shared = shared
        self.common = self._common_prefixes()

    def _common_prefixes(self) -> np.ndarray:
        """How many characters each word shares with the one before it; -1 where a group begins."""
        common = np.where(self.low == np.arange(len(self.low)), -1, self.shared)
        same = np.flatnonzero(common >= 0)
        while len(same):
            at = common[same]
            a, b = self.codes[self.start[same] + at], self.codes[self.start[same - 1] + at]
            same = same[(a == b) & (a > 0)]
            common[same] += 1
        return common

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (a, b) of places in the list: each word `asked` for, with every word of its group one edit away."""
        asked = asked[np.argsort(self.shared[asked], kind="stable")]
        enters = self.shared[asked]
        found, depth, entered = [], int(enters[0]) if len(asked) else 0, 0
        word = low = high = np.zeros(0, np.int64)
        # Cells of the edit matrix for one character less than the prefix, as many, and one more.
        less = even = more = np.zeros(0, np.int8)
        while len(word) or entered < len(asked):
            now = asked[entered:np.searchsorted(enters, depth, "right")]
            entered += len(now)
            ones = np.ones(len(now), np.int8)
            word, low, high = (np.append(a, b) for a, b in ((word, now), (low, self.low[now]), (high, self.high[now])))
            less, even, more = np.append(less, ones), np.append(even, 0 * ones), np.append(more, ones)

            # Each range parts where the next character changes.
            edges = np.append(np.flatnonzero(self.common <= depth), len(self.common))
            first = np.searchsorted(edges, low)
            count = np.searchsorted(edges, high) - first
            of = np.repeat(np.arange(len(word)), count)
            edge = np.arange(len(of)) + np.repeat(first - np.cumsum(count) + count, count)
            word, low, high = word[of], edges[edge], edges[edge + 1]
            keep = np.flatnonzero((self.length[low] > depth) & ((high - low > 1) | (low != word)))
            of, word, low, high = of[keep], word[keep], low[keep], high[keep]

            sign, at = self.codes[self.start[low] + depth], self.start[word] + depth
            less, even, more = less[of], even[of], more[of]
            new_less = np.minimum(less + (self.codes[at - 1] != sign), even + 1)
            new_even = np.minimum(np.minimum(even + (self.codes[at] != sign), more + 1), new_less + 1)
            new_more = np.minimum(more + (self.codes[at + 1] != sign), new_even + 1)
            depth += 1
            left = self.length[word] - depth
            cell = np.where(left == 0, new_even, np.where(left == 1, new_more, new_less))
            hit = np.flatnonzero((self.length[low] == depth) & (np.abs(left) <= 1) & (cell == 1))
            found.append((word[hit], low[hit]))
            alive = np.flatnonzero(((new_less <= 1) & (left >= -1)) | ((new_even <= 1) & (left >= 0)) | ((new_more <= 1) & (left >= 1)))
            word, low, high = word[alive], low[alive], high[alive]
            less, even, more = (np.minimum(cells[alive], 2).astype(np.int8) for cells in (new_less, new_even, new_more))
            if not len(word) and entered < len(asked):
                depth = max(depth, int(enters[entered]))
        return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))


_HALVES = """inline(flatten(transform(if(length > {least}, array(length - 1, length), array(length)), m -> array(
    named_struct('half', concat(m, '<', substring(word, 1, m div 2)), 'text', word,
                 'shorter', m, 'shared', m div 2, 'head', cast(null as string)),
    named_struct('half', concat(m, '>', right(word, m - m div 2)), 'text', reverse(word),
                 'shorter', m, 'shared', m - m div 2, 'head', substring(word, 1, m div 2))))))"""


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n_near, best) of the distinct words (word, n) with any near word.

    `best` has the largest n of these and its word, the first in code-point order of equals.
    All words have at least `least_length` characters, two or more.
    """

    def best(table: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        counts, words = table.column("n").to_numpy(), table.column("word").combine_chunks()
        rank = np.empty(len(words), np.int64)
        rank[np.asarray(pc.sort_indices(words))] = np.arange(len(words))
        order = np.lexsort((rank[b], -counts[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        return pa.RecordBatch.from_arrays(
            [words.take(pa.array(a[first])), pa.array(np.diff(np.append(first, len(a)))), pa.array(counts[b[first]]),
             words.take(pa.array(b[first]))], ["word", "n_near", "n", "near"])

    def search(batches):
        for table in (part for whole in whole_groups(batches, "half") for part in portions(whole, "half", _ROWS)):
            groups = table.column("half").combine_chunks().dictionary_encode().indices.to_numpy()
            shorter, shared = (table.column(c).to_numpy().astype(np.int64) for c in ("shorter", "shared"))
            listed = SortedWords(table.column("text").combine_chunks(), groups, shared)
            heads = table.column("head").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
            asked = np.flatnonzero((listed.length == shorter) & (listed.high - listed.low > 1))
            for at in range(0, len(asked), _ROWS):
                a, b = listed.near(asked[at:at + _ROWS])
                # Pairs that share the first half too have met there.
                new = (heads[a] < 0) | (heads[a] != heads[b])
                a, b = a[new], b[new]
                longer = listed.length[b] > listed.length[a]  # these don't ask themselves
                if len(a):
                    yield best(table, np.append(a, b[longer]), np.append(b, a[longer]))

    halves = (words.withColumn("length", F.length("word"))
              .selectExpr("word", "n", _HALVES.format(least=least_length))
              .repartition("half").sortWithinPartitions("half", "text"))
    found = halves.mapInArrow(search, "word string, n_near bigint, n bigint, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.near").alias("word")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): `root` is where following forms (word, form) from each word ends; they never lead in a circle."""
    links = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        # Each round doubles how far a link reaches.
        stepped = saved(links.join(further, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      factor: int = FACTOR) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the words in all texts of docs (column text).

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, of at least
    `least_length` characters and `least_count` occurrences (n). `form` is the most frequent near
    word (the first in code-point order of equals) if it occurs `factor` times as often, else null;
    `root` is the last form that forms lead to, or the word itself. Null and empty texts and texts
    without letters have no words. Repeated rows count as often as they stand there. Other
    columns are ignored.
    """
    words = saved(word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)))
    is_form = F.col("best.n") >= factor * F.col("n")
    judged = saved(words.join(near_words(words, least_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")))
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
