"""Passages that a corpus repeats, found by a hash-compared suffix sort and cut out.

Text is compared as UTF-8 bytes. Each byte that lies in a string of `length`
bytes which also starts anywhere else is removed; overlaps count, matches stay
within documents, and all strings are judged on the input.

Sorting every suffix of the corpus is not needed. Each string of `length`
bytes has an anchor, the piece of ANCHOR_BYTES bytes in it with the least hash. Equal
strings have equal anchors, and neighbouring strings mostly share theirs,
so a run of strings costs one row:

1. Runs whose anchor occurs once are done: nothing in them repeats.
2. Runs that repeat as a whole are repeated, whatever their number. Runs are told
   apart by a 128-bit BLAKE2 digest of their bytes, not by the hashes used for searching.
3. One copy of each remaining run goes to the others with its anchor. The
   suffixes from its string starts are sorted there; neighbours with
   `length` bytes in common mark the repeats. The order is checked on the bytes
   themselves, so that hashes which agree by chance change nothing.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from callwire.llm import textscan
from callwire.llm.grouped import portions, whole_groups
from callwire.llm.storage import saved

LENGTH = 200
ANCHOR_BYTES = 64
_PLACE_BITS = 30
# Differing runs with one anchor that are sorted together at most; beyond it each string goes to its equals.
CROWD = 50_000

RUNS = ("doc_id bigint, copy bigint, anchor bigint, run binary, first int, last int, seen int")


def anchor_runs(data: np.ndarray, bounds: np.ndarray, length: int, anchor_bytes: int):
    """(text, anchor hash, first start, last start) of each run of strings with one anchor; starts count in `data`."""
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n < 1:
        return none, none.view(np.uint64), none, none
    h = textscan.prefix_hashes(data)
    at = np.arange(len(data) - anchor_bytes + 1)
    pieces = textscan.mix(textscan.substring_hashes(h, at, at + anchor_bytes))
    # Hash in the high bits, place in the low ones: the least value names the place, ties go to the last.
    low_bits = np.uint64((1 << _PLACE_BITS) - 1)
    least = (pieces & ~low_bits) | (low_bits - at.astype(np.uint64))
    width, span = 1, length - anchor_bytes + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])
    place = (low_bits - (least & low_bits)).astype(np.int64)

    begin = np.zeros(n + 1, bool)
    begin[0] = begin[n] = True
    begin[1:n] = place[1:] != place[:-1]
    text_ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    begin[text_ends[text_ends < n]] = True
    begin[bounds[bounds < n]] = True
    first = np.flatnonzero(begin)
    first, last = first[:-1], first[1:] - 1
    text = np.searchsorted(bounds, first, "right") - 1
    whole = last + length <= bounds[text + 1]
    text, first, last = text[whole], first[whole], last[whole]
    return text, pieces[place[first]], first, last


def find_runs(docs: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """A row per run of strings of each document (columns doc_id, copy, text), as RUNS.

    Runs that a document repeats are certain: they give one row for the other
    documents to meet, and rows with seen = 0 that join what lies side by side.
    """

    def scan(batches):
        for batch in batches:
            ids = np.asarray(batch.column("doc_id").fill_null(0))
            null = np.asarray(batch.column("doc_id").is_null())
            copies = np.asarray(batch.column("copy"))
            for low, data, bounds in textscan.chunks(batch.column("text")):
                text, anchor, first, last = anchor_runs(data, bounds, length, anchor_bytes)
                if not len(text):
                    continue
                whole = memoryview(data)
                run = pa.array([blake2b(whole[a:b], digest_size=16).digest()
                                for a, b in zip(first.tolist(), (last + length).tolist())], pa.binary())
                first, last = first - bounds[text], last - bounds[text]
                own = np.asarray(run.dictionary_encode().indices) + text * len(run)
                _, at, which, seen = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
                again = np.flatnonzero(seen[which] > 1)
                joined = np.zeros(len(again), bool)
                joined[1:] = (text[again][1:] == text[again][:-1]) & (first[again][1:] <= last[again][:-1] + 1)
                open_at = np.flatnonzero(~joined)
                close_at = np.append(open_at[1:], len(again)) - 1 if len(again) else open_at
                sure = again[open_at]
                text_all = np.concatenate([text[at], text[sure]])
                digests = np.frombuffer(run.buffers()[2], np.uint64)[:2 * len(run):2]
                alone = textscan.mix(digests[sure] + first[sure].astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[low + text_all], pa.int64(), mask=null[low + text_all]),
                    pa.array(copies[low + text_all], pa.int64()),
                    pa.array(np.concatenate([anchor[at], alone]).view(np.int64)),
                    run.take(pa.array(np.concatenate([at, sure]))),
                    pa.array(np.concatenate([first[at], first[sure]]), pa.int32()),
                    pa.array(np.concatenate([last[at], last[again[close_at]]]), pa.int32()),
                    pa.array(np.concatenate([seen, np.zeros(len(sure), np.int64)]), pa.int32()),
                ], ["doc_id", "copy", "anchor", "run", "first", "last", "seen"])

    return docs.select("doc_id", "copy", "text").mapInArrow(scan, RUNS)


def judge_runs(runs: DataFrame) -> DataFrame:
    """The runs that repeat, as a whole (`repeated`) or perhaps in part (`compare`: one copy of each to look at)."""
    by_anchor, by_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    met = (runs.withColumn("n", F.sum("seen").over(by_anchor))
           .withColumn("kinds", F.min("run").over(by_anchor) != F.max("run").over(by_anchor))
           .where("n > 1 or seen = 0"))
    return (met.withColumn("repeated", (F.col("seen") == 0) | (F.sum("seen").over(by_run) > 1))
            .withColumn("compare", F.col("kinds") & (F.row_number().over(by_run.orderBy("doc_id", "copy", "first")) == 1))
            .where("repeated or compare")
            .withColumn("crowded", F.sum(F.col("compare").cast("int")).over(by_anchor) > CROWD)
            .select("doc_id", "copy", "anchor", "first", "last", "repeated", "compare", "crowded"))


class Suffixes:
    """Suffixes of a byte string, compared on their first `length` bytes by prefix hashes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.h = textscan.prefix_hashes(data)

    def alike(self, a: np.ndarray, b: np.ndarray, n) -> np.ndarray:
        """Whether the suffixes at a and b share their first n bytes, by their hashes."""
        return textscan.substring_hashes(self.h, a, a + n) == textscan.substring_hashes(self.h, b, b + n)

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; `ties` is the answer where they share all `length` bytes."""
        out = ties.copy()
        differ = np.flatnonzero(~self.alike(a, b, self.length))
        a, b = a[differ], b[differ]
        # The common extension is the longest prefix with equal hashes, found by halving.
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.alike(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        out[differ] = self.data[a + low] < self.data[b + low]
        return out

    def sort(self, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(order, block): starts[order] sorted within each group; suffixes that share all bytes share a block.

        A first pass sorts by the group and the first bytes. What is left tied
        is merge-sorted, all blocks at once, runs doubling from one suffix.
        """
        key = group.astype(np.uint64)
        for i in range(5):
            key = (key << np.uint64(8)) | self.data[starts + i]
        order = np.argsort(key, kind="stable")
        begin = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        size = np.diff(np.append(begin, len(order)))
        block = np.repeat(np.arange(len(begin)), size)
        width = 1
        while width < size.max(initial=0):
            at = np.flatnonzero(size[block] > width)
            base, own = begin[block[at]], at - begin[block[at]]
            side = own // width
            other = base + (side ^ 1) * width
            end = np.minimum(other + width, base + size[block[at]])
            low, high = np.minimum(other, end), end.copy()
            mine, right = starts[order[at]], side % 2 == 1
            while len(todo := np.flatnonzero(low < high)):
                middle = (low[todo] + high[todo]) // 2
                # Equal suffixes keep their order: those of the left run come first.
                earlier = self.before(starts[order[middle]], mine[todo], right[todo])
                low[todo] = np.where(earlier, middle + 1, low[todo])
                high[todo] = np.where(earlier, high[todo], middle)
            rank = low - np.minimum(other, end)
            moved = order.copy()
            moved[base + (side // 2) * 2 * width + own % width + rank] = order[at]
            order = moved
            width *= 2
        return order, block

    def repeated(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Which suffixes share their first `length` bytes with another of their group."""
        order, _ = self.sort(starts, group)
        same, in_order = self.neighbours(starts, group, order)
        if not in_order:  # hashes agreed by chance
            strings = np.lib.stride_tricks.sliding_window_view(self.data, self.length)[starts]
            order = np.lexsort((np.ascontiguousarray(strings).view(f"S{self.length}")[:, 0], group))
            same, _ = self.neighbours(starts, group, order)
        out = np.zeros(len(starts), bool)
        out[order[same]] = out[order[same + 1]] = True
        return out

    def neighbours(self, starts: np.ndarray, group: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, bool]:
        """Which suffixes share all `length` bytes with the next of their group, and whether all are in order."""
        strings = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        pairs = np.flatnonzero(group[order[1:]] == group[order[:-1]])
        same, in_order = [pairs[:0]], True
        for low in range(0, len(pairs), 20_000):
            part = pairs[low:low + 20_000]
            a, b = strings[starts[order[part]]], strings[starts[order[part + 1]]]
            differ = a != b
            at = np.arange(len(part)), differ.argmax(axis=1)
            same.append(part[~differ[at]])
            in_order &= bool((a[at] <= b[at]).all())
        return np.concatenate(same), in_order


PIECES = "anchor bigint, doc_id bigint, copy bigint, first int, piece binary"


def cut_pieces(docs: DataFrame, judged: DataFrame, length: int) -> DataFrame:
    """The text of each run to compare, keyed by its anchor; runs of crowded anchors string by string."""
    wanted = judged.where("compare").groupBy("doc_id", "copy").agg(
        F.collect_list(F.struct("anchor", "first", "last", "crowded")).alias("runs"))
    texts = docs.select("doc_id", "copy", F.col("text").cast("binary").alias("bytes"))
    runs = join_texts(texts, wanted, "inner").select("doc_id", "copy", "bytes", F.explode("runs").alias("run"))
    piece = F.expr(f"substring(bytes, run.first + 1, run.last - run.first + {length})")
    whole = runs.select("run.anchor", "doc_id", "copy", "run.first", "run.crowded", piece.alias("piece"))
    places = F.when(F.col("crowded"), F.expr(f"sequence(0, octet_length(piece) - {length})")).otherwise(
        F.array(F.lit(-1)))
    string = F.expr(f"if(place < 0, piece, substring(piece, place + 1, {length}))")
    return whole.withColumn("place", F.explode(places)).select(
        F.when(F.col("crowded"), F.xxhash64(string)).otherwise(F.col("anchor")).alias("anchor"), "doc_id", "copy",
        (F.col("first") + F.greatest("place", F.lit(0))).alias("first"), string.alias("piece"))


def join_texts(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """texts joined to a table with at most one row per (doc_id, copy), null ids included."""
    other = other.withColumnsRenamed({"doc_id": "_doc_id", "copy": "_copy"})
    return texts.join(other, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("copy") == F.col("_copy")),
                      how).drop("_doc_id", "_copy")


def sort_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """(doc_id, copy, first, last) of the strings that another piece with the same anchor holds too."""

    def scan(batches):
        tables = (part for table in whole_groups(batches, "anchor", 2 * CROWD) for part in portions(table, "anchor", 1000))
        for table in tables:
            anchors = table.column("anchor").to_numpy()
            data = table.column("piece").combine_chunks()
            sizes = np.asarray(pc.binary_length(data)).astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            joined = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
            count = sizes - length + 1
            piece = np.repeat(np.arange(len(count)), count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            group = np.cumsum(np.diff(anchors, prepend=anchors[:1]) != 0)
            hit = np.flatnonzero(Suffixes(joined, length).repeated(bounds[piece] + place, group[piece]))
            begin = np.ones(len(hit), bool)
            begin[1:] = (np.diff(hit) != 1) | (np.diff(piece[hit]) != 0)
            low = np.flatnonzero(begin)
            high = np.append(low[1:], len(hit))[:len(low)] - 1
            rows = piece[hit[low]]
            firsts = table.column("first").to_numpy()[rows]
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").take(rows).combine_chunks(), table.column("copy").take(rows).combine_chunks(),
                pa.array(firsts + place[hit[low]], pa.int32()), pa.array(firsts + place[hit[high]], pa.int32())],
                ["doc_id", "copy", "first", "last"])

    placed = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return placed.mapInArrow(scan, "doc_id bigint, copy bigint, first int, last int")


# Spans (s, e) that touch or overlap become one.
_MERGED = """aggregate(array_sort(spans), cast(array() as array<struct<s: int, e: int>>), (done, x) ->
    if(size(done) > 0 and done[size(done) - 1].e >= x.s,
       concat(slice(done, 1, size(done) - 1),
              array(struct(done[size(done) - 1].s as s, greatest(done[size(done) - 1].e, x.e) as e))),
       concat(done, array(x))))"""
# What lies between them, joined.
_KEPT = """aggregate(removed, struct(cast('' as binary) as kept, 0 as at), (done, x) ->
    struct(concat(done.kept, substring(bytes, done.at + 1, x.s - done.at)) as kept, x.e as at),
    done -> concat(done.kept, substring(bytes, done.at + 1, octet_length(bytes) - done.at)))"""


def _inside(place: str, step: str) -> str:
    """`place` moved up to three bytes along `step` until no character is cut in two."""
    def open_at(k):
        return (f"(ascii(decode(substring(bytes, {place} {step} {k} + 1, 1), 'ISO-8859-1')) & 192) != 128")
    return f"{place} {step} case when {open_at(0)} then 0 when {open_at(1)} then 1 when {open_at(2)} then 2 else 3 end"


# Characters that a span covers only in part stay.
_WHOLE_CHARACTERS = (f"transform(removed, x -> struct({_inside('x.s', '+')} as s, {_inside('x.e', '-')} as e))")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """docs with the repeated passages cut out of `text`, whole characters only; other columns stay as they are."""
    cut = cut_repeats(docs.withColumn("_given", F.struct(*docs.columns)), length)
    whole = (cut.withColumn("bytes", F.col("text").cast("binary")).withColumn("removed", F.expr(_WHOLE_CHARACTERS))
             .withColumn("text", F.expr(_KEPT).cast("string")))
    return whole.select(*[F.col("text") if c == "text" else F.col("_given")[c].alias(c) for c in docs.columns])


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document with its columns, `removed` (spans s to e, in bytes) and `kept`, the other bytes.

    docs has doc_id (bigint) and text. A null text counts as empty and stays
    null in `text`. Texts shorter than `length` bytes keep everything. Rows that repeat are
    copies of each other like any other texts. Columns named copy, removed or kept are replaced.
    """
    docs = docs.withColumn("copy", F.xxhash64(F.coalesce("text", F.lit(""))))
    judged = saved(judge_runs(find_runs(docs, length)))
    found = sort_pieces(cut_pieces(docs, judged, length), length)
    spans = (judged.where("repeated").select("doc_id", "copy", "first", "last").unionByName(found)
             .groupBy("doc_id", "copy")
             .agg(F.collect_list(F.struct(F.col("first").alias("s"), (F.col("last") + length).alias("e"))).alias("spans"))
             .select("doc_id", "copy", F.expr(_MERGED).alias("removed")))
    out = join_texts(docs.drop("removed", "kept"), spans, "left")
    none = F.expr("cast(array() as array<struct<s: int, e: int>>)")
    return (out.withColumn("removed", F.coalesce("removed", none))
            .withColumn("bytes", F.coalesce(F.col("text"), F.lit("")).cast("binary"))
            .withColumn("kept", F.expr(_KEPT)).drop("bytes", "copy"))
