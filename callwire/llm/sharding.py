"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring has CELLS cells. Every shard stands on it with several virtual nodes. A
document's key names its cell, and its shard is the next node clockwise. A
shard takes no more than its bound; what overflows continues
clockwise to the next shard with room. With no slack in the bound, shard sizes
differ by one row at most; with some slack, fewer keys move when shards are added.

Spark counts the keys of each cell. The division is made from those CELLS counts, and
each cell's keys are then numbered where they lie.
"""

from __future__ import annotations

import bisect
import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

CELLS = 1 << 16
NODES = 64


def ring_nodes(spark: SparkSession, shards: int, nodes: int = NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order; a shard's nodes do not depend on the others."""
    ids = spark.range(shards * nodes).select((F.col("id") / nodes).cast("int").alias("shard"), "id")
    placed = ids.select(F.pmod(F.xxhash64(F.lit("node"), "shard", F.pmod("id", F.lit(nodes))), F.lit(CELLS)).alias("cell"),
                        "shard")
    return sorted((r["cell"], r["shard"]) for r in placed.collect())


def divide(loads: dict[int, int], nodes: list[tuple[int, int]], shards: int, slack: float = 0.0) -> list[tuple]:
    """Rows (cell, first, last, shard, slot): keys number first to last of a cell go to a shard's slots from `slot` on."""
    total = sum(loads.values())
    if slack:
        room = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, cells = [0] * shards, [c for c, _ in nodes]
    places, over = [], []

    def give(cell, first, shard, n):
        if n:
            places.append((cell, first, first + n - 1, shard, filled[shard]))
            filled[shard] += n

    for cell in sorted(loads):
        node = bisect.bisect_left(cells, cell) % len(nodes)
        shard = nodes[node][1]
        taken = min(loads[cell], room[shard] - filled[shard])
        give(cell, 0, shard, taken)
        if taken < loads[cell]:
            over.append((cell, node, taken))
    following = list(range(1, len(nodes) + 1))  # the next node to try, full ones skipped
    for cell, node, first in over:
        passed = []
        while first < loads[cell]:
            shard = nodes[node][1]
            taken = min(loads[cell] - first, room[shard] - filled[shard])
            give(cell, first, shard, taken)
            first += taken
            passed.append(node)
            node = following[node] % len(nodes)
        for p in passed[:-1]:
            following[p] = passed[-1]
    return places


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", nodes: int = NODES, slack: float = 0.0) -> DataFrame:
    """docs with `shard` (0 to shards - 1) and `slot`, the row's place in its shard, without gaps from 0.

    Rows with a null key are spread by their other columns. Rows that repeat
    a key may go to different shards where the first one is full. Columns named shard or slot are replaced.
    """
    spark = docs.sparkSession
    rest = [c for c in docs.columns if c not in (key, "shard", "slot")]
    position = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*rest) if rest else F.lit(0))
    placed = docs.drop("shard", "slot").withColumn("_cell", F.pmod(position, F.lit(CELLS)))
    loads = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    places = divide(loads, ring_nodes(spark, shards, nodes), shards, slack)
    plan = spark.createDataFrame(places, "_cell bigint, _first bigint, _last bigint, shard int, _slot bigint")
    order = Window.partitionBy("_cell").orderBy(key, *rest)
    numbered = placed.withColumn("_number", F.row_number().over(order) - 1)
    return (numbered.join(F.broadcast(plan), "_cell").where("_number between _first and _last")
            .withColumn("slot", F.col("_slot") + F.col("_number") - F.col("_first"))
            .drop("_cell", "_first", "_last", "_slot", "_number"))
