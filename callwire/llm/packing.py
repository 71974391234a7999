"""Token sequences packed by best-fit decreasing.

Lengths are whole numbers up to the capacity, so pieces of one length are
interchangeable, and so are sequences with the same room left. The plan is
therefore made from the number of pieces of each length alone: lengths go
from long to short, and a segment tree over the remaining capacities finds the tightest
open sequence in logarithmic time. Spark then numbers the pieces of each length
and looks up their places. The result is what placing the pieces one by one
would give, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from callwire.llm.tokens import with_end_ids, word_tokenizer

CAPACITY = 2048
END_OF_TEXT = 0
# Parts in which the pieces of one length are numbered, so that a common length has no single task.
PARTS = 256


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document's tokens, END_OF_TEXT after the last.

    `ids` holds little-endian unsigned 32-bit ids. Only documents longer than
    the capacity are cut, into full pieces and a last shorter one. A null or empty text is one
    END_OF_TEXT. Other columns are ignored; repeated rows give their pieces each.
    """

    def scan(batches):
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in batches:
            for low, ids, bounds in tokenizer.encode(batch.column("text")):
                ids, bounds = with_end_ids(ids.astype("<u4"), bounds, END_OF_TEXT)
                count = -(-np.diff(bounds) // capacity)
                row = np.repeat(np.arange(len(count)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = bounds[row] + piece * capacity
                last = np.minimum(first + capacity, bounds[row + 1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(low + row)), pa.array(piece, pa.int32()),
                     pa.array(piece * capacity, pa.int64()), pa.array(last - first, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(first, last)], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


class OpenSequences:
    """Sequences by the room they have left, with a segment tree to find the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _count(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.tree[at] += change
            at //= 2

    def put(self, room: int, first: int, count: int) -> None:
        """Add `count` sequences from number `first` on, each with this room."""
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.runs[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least room that holds `length`, or None."""
        at = length + self.leaves
        if self.tree[at]:
            return length
        while at > 1 and (at % 2 or not self.tree[at + 1]):
            at //= 2
        if at <= 1:
            return None
        at += 1
        while at < self.leaves:
            at = 2 * at if self.tree[2 * at] else 2 * at + 1
        return at - self.leaves


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for counts[length] pieces of each length.

    Rows are (length, first, last, each, sequence, offset): pieces number first to
    last of that length fill sequences from `sequence` on, `each` of them per sequence from `offset` on.
    """
    open_, places, used = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        number, left = 0, counts[length]
        while left:
            room = open_.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, have = used, -(-left // each)
                used += have
            else:
                each = room // length
                first, have = open_.take(room)
            full = min(have, left // each)
            placed = full * each
            if full:
                places.append((length, number, number + placed - 1, each, first, capacity - room))
                open_.put(room - each * length, first, full)
            rest = left - placed if full < have else 0
            if rest:
                places.append((length, number + placed, number + placed + rest - 1, rest, first + full, capacity - room))
                open_.put(room - rest * length, first + full, 1)
                full += 1
            open_.put(room, first + full, have - full)
            number, left = number + placed + rest, left - placed - rest
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY, parts: int = PARTS) -> DataFrame:
    """The pieces with `sequence_id` and `offset`, as few sequences of at most `capacity` as best fit finds.

    pieces has doc_id, piece and length (1 to capacity) and is read three times, so pass a
    stored table. The counts that reach the driver are at most capacity * parts.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    counted = pieces.groupBy("length", "part").count().toPandas().sort_values(["length", "part"])
    counted["before"] = counted.groupby("length")["count"].cumsum() - counted["count"]
    places = plan_places({int(k): int(v) for k, v in counted.groupby("length")["count"].sum().items()}, capacity)
    before = spark.createDataFrame(
        pa.table({"length": pa.array(counted["length"], pa.int64()), "part": pa.array(counted["part"], pa.int32()),
                  "before": pa.array(counted["before"], pa.int64())}))
    columns = list(zip(*places)) or [[]] * 6
    plan = spark.createDataFrame(pa.table({
        name: pa.array(values, pa.int64()) for name, values in
        zip(("length", "_first", "_last", "_each", "_sequence", "_offset"), columns)}))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("_row", F.row_number().over(order) - 1)
                .join(F.broadcast(before), ["length", "part"]).withColumn("_number", F.col("before") + F.col("_row")))
    placed = numbered.join(F.broadcast(plan), "length").where("_number between _first and _last")
    at = F.col("_number") - F.col("_first")
    return (placed.withColumn("sequence_id", F.col("_sequence") + F.floor(at / F.col("_each")))
            .withColumn("offset", F.col("_offset") + at % F.col("_each") * F.col("length"))
            .drop("part", "before", "_row", "_number", "_first", "_last", "_each", "_sequence", "_offset"))
