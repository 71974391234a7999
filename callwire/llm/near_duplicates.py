"""Near-duplicate texts by bottom-k sketches, confirmed on whole shingle sets.

A text's set holds its distinct runs of five lower-cased words; two texts
are linked when their Jaccard similarity is at least `similarity`. Groups
of linked texts are the connected components of those links.

1. One hash function; the k smallest hashes of a set are its sketch. Texts
   with equal sets become one class, so exact copies cost one row each.
2. Inverted lists of the retained values give the candidates. Short lists
   give pairs, filtered by the similarity that the union of the two
   sketches estimates. A text most of whose values are in long lists (part of a
   large group of near copies) is instead tied to the first text with the
   same two consecutive retained values: one row per value, never all pairs.
   Linked texts miss each other with a chance below one in 100,000.
3. Each cluster of candidates meets once, with whole texts. Inverted lists of all
   shingles give exact overlaps, which decide every link that could still join two groups.

A cluster beyond `cluster_limit` texts is split by its sketch values, and then into
slices that meet in pairs, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callwire.llm import textscan
from callwire.llm.components import connected_components
from callwire.llm.grouped import whole_groups
from callwire.llm.storage import saved
from callwire.llm.tokens import take_ranges

SHINGLE_WORDS = 5
SIMILARITY = 0.75
SKETCH_SIZE = 24
SHORT_LIST = 8
# A text with this many retained values in long lists is also looked up by pairs of them.
LONG_VALUES = 4
CLUSTER_LIMIT = 20_000
# Of the values that two linked sets' union retains they share at least this part of the similarity.
LEAST_SHARED = 1 / 3


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer than five words is one shingle."""
    for _, data, bounds in textscan.chunks(texts):
        hashes, first = textscan.words(data, bounds, textscan.SPACED)
        runs = textscan.word_runs(hashes, SHINGLE_WORDS)
        for low, high in zip(first[:-1], first[1:]):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(runs[low:high - SHINGLE_WORDS + 1])
            elif high > low:
                yield textscan.word_runs(hashes[low:high], high - low) + np.uint64(high - low)
            else:
                yield np.zeros(0, np.uint64)


def sketches(docs: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per document: doc_id, n_shingles, set_hash (equal for equal sets) and the sketch, smallest first."""

    def scan(batches):
        for batch in batches:
            counts, keys, kept = [], [], []
            for s in shingle_sets(batch.column("text")):
                counts.append(len(s))
                with np.errstate(over="ignore"):
                    keys.append(f"{int(s.sum()):x}-{int(textscan.mix(s).sum()):x}-{len(s)}")
                kept.append(s[:size].view(np.int64).copy())
            ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            values = np.concatenate(kept) if kept else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.string()),
                 pa.ListArray.from_arrays(ends, values)], ["doc_id", "n_shingles", "set_hash", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, n_shingles bigint, set_hash string, sketch array<bigint>")


def candidate_links(classes: DataFrame, similarity: float, sketch_size: int, short_list: int) -> DataFrame:
    """Edges (a, b) whose components hold every linked pair of classes (columns doc_id, sketch)."""
    values = classes.select("doc_id", F.explode("sketch").alias("value"))
    lists = saved(values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"))

    short = values.join(lists.where(F.col("n") <= short_list).select("value"), "value")
    members = short.groupBy("value").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    pairs = (members.select("ids", F.posexplode("ids").alias("place", "a"))
             .select("a", F.explode(F.expr("slice(ids, place + 2, size(ids))")).alias("b")).distinct())
    side = classes.select(F.col("doc_id"), F.col("sketch"))
    both = (pairs.join(side.toDF("a", "sketch_a"), "a").join(side.toDF("b", "sketch_b"), "b"))
    # The smallest values of the union are a sketch of it; those retained on both sides estimate the overlap.
    union = F.slice(F.array_sort(F.transform(F.array_union("sketch_a", "sketch_b"), lambda v: v.bitwiseXOR(
        F.lit(-2 ** 63)))), 1, sketch_size)
    shared = F.transform(F.array_intersect("sketch_a", "sketch_b"), lambda v: v.bitwiseXOR(F.lit(-2 ** 63)))
    likely = F.size(F.array_intersect(union, shared)) >= F.size(union) * F.lit(LEAST_SHARED * similarity)
    near = both.where(likely).select("a", "b")

    long = lists.where(F.col("n") > short_list).select("value")
    crowded = values.join(long, "value").groupBy("doc_id").agg(F.count("*").alias("n"))
    # Sets of few shingles may share no more than one or two values.
    looked_up = (F.col("n") >= LONG_VALUES) | (F.size("sketch") < 4 * LONG_VALUES)
    runs = (classes.join(crowded, "doc_id").where(looked_up)
            .select("doc_id", F.explode(runs_of("sketch", 2)).alias("run")))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = runs.join(first, "run").select(F.col("doc_id").alias("a"), "b").where("a <> b").distinct()
    return near.unionByName(stars)


def runs_of(sketch: str, length: int):
    """Hashes of each run of `length` consecutive retained values."""
    return F.expr(f"transform(sequence(1, greatest(1, size({sketch}) - {length - 1})), "
                  f"i -> xxhash64(slice({sketch}, i, {length})))")


class Overlaps:
    """Inverted lists from shingles to the sets that hold them, filled set by set."""

    def __init__(self, lists: np.ndarray, of: list[np.ndarray]):
        self.of, self.count = of, len(of)
        size = np.bincount(lists)
        self.first, self.filled = np.cumsum(size) - size, np.zeros(len(size), np.int64)
        self.sets = np.zeros(len(lists), np.int32)

    def add(self, i: int) -> None:
        own = self.of[i]
        self.sets[self.first[own] + self.filled[own]] = i
        self.filled[own] += 1

    def with_set(self, i: int) -> np.ndarray:
        """How many shingles set i shares with each set that was added."""
        own = self.of[i]
        found, _ = take_ranges(self.sets, self.first[own], self.filled[own])
        return np.bincount(found, minlength=self.count)


def join_groups(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the index of the first set it is connected to through links of at least `similarity`.

    Each set is first compared with the leaders, the sets that joined no earlier one. That gathers a
    group of near copies at once. Links that are left have an end that is no leader and join
    different groups, so one of their ends lies outside the largest: only those are looked for.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets])
    group, hundredths = np.arange(count), round(100 * similarity)
    _, lists = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(lists, np.cumsum(sizes)[:-1])
    leaders, others = Overlaps(lists, own), Overlaps(lists, own)

    def join(i: int, shared: np.ndarray) -> None:
        linked = 100 * shared >= hundredths * (sizes + sizes[i] - shared)
        linked &= shared > 0
        for other in np.unique(group[linked & (group != group[i])]):
            low, high = sorted((group[i], other))
            group[group == high] = low

    for i in range(count):
        join(i, leaders.with_set(i))
        (leaders if group[i] == i else others).add(i)
    led = group == np.arange(count)
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        join(i, others.with_set(i))
        if not led[i]:
            join(i, leaders.with_set(i))
    return group


def confirmed_links(docs: DataFrame, clusters: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) that join exactly the linked texts of each cluster (columns cluster, doc_id)."""

    def confirm(batches):
        for table in whole_groups(batches, "cluster"):
            clusters = table.column("cluster").to_numpy()
            ids = table.column("doc_id").to_numpy()
            sets = list(shingle_sets(table.column("text")))
            edges = np.flatnonzero(np.diff(clusters)) + 1
            a, b = [], []
            for low, high in zip([0, *edges], [*edges, len(ids)]):
                root = join_groups(sets[low:high], similarity)
                own = np.flatnonzero(root != np.arange(high - low))
                a.append(ids[low + own])
                b.append(ids[low + root[own]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a), pa.int64()),
                                              pa.array(np.concatenate(b), pa.int64())], ["a", "b"])

    placed = docs.select("doc_id", "text").join(clusters, "doc_id").repartition("cluster")
    return placed.sortWithinPartitions("cluster", "doc_id").mapInArrow(confirm, "a bigint, b bigint")


def bounded_clusters(clusters: DataFrame, classes: DataFrame, limit: int) -> DataFrame:
    """(cluster, doc_id) with at most about `limit` texts a cluster, each thousand shingles of one counting as a text.

    Texts of a larger one go to one part for each two consecutive retained values, as
    linked texts share some. A part that is still too large is cut into slices of half the
    limit, and every two slices meet, so that no link is lost.
    """
    def measured(clusters):
        weighed = clusters.join(classes.select("doc_id", F.ceil(F.col("n_shingles") / 1000).alias("weight")), "doc_id")
        sizes = weighed.groupBy("cluster").agg(F.count("*").alias("texts"), F.sum("weight").alias("n")).where("texts > 1")
        return saved(clusters.join(sizes.drop("texts"), "cluster"))

    sized = measured(clusters)
    done = sized.where(F.col("n") <= limit).select("cluster", "doc_id")
    if (sized.agg(F.max("n")).first()[0] or 0) <= limit:
        return done
    rest = sized.where(F.col("n") > limit).select("doc_id")
    parts = (classes.join(rest, "doc_id")
             .select(F.explode(F.array_distinct(runs_of("sketch", 2))).alias("cluster"), "doc_id"))
    sized = measured(parts)
    slices = F.ceil(2 * F.col("n") / F.lit(limit)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), slices).cast("int")
    met = F.transform(F.sequence(F.lit(0), slices - 1), lambda other: F.xxhash64(
        "cluster", F.least(own, other), F.greatest(own, other)))
    cut = sized.where(F.col("n") > limit).select(F.explode(met).alias("cluster"), "doc_id")
    return done.unionByName(sized.where(F.col("n") <= limit).select("cluster", "doc_id")).unionByName(cut)


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, sketch_size: int = SKETCH_SIZE,
                          short_list: int = SHORT_LIST, cluster_limit: int = CLUSTER_LIMIT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document (columns doc_id bigint, text).

    `component_id` is the smallest doc_id that links reach, `kept` marks
    that one document. A null, empty or wordless text has no shingles and
    stays alone. doc_id is taken to be unique; rows that repeat one are
    one document to the links, and each gets a row. Other columns are ignored.
    """
    sets = saved(sketches(docs, sketch_size))
    classes = saved(sets.where("n_shingles > 0").groupBy("set_hash")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"))
                    .select("doc_id", "sketch", "n_shingles"))
    clusters = (connected_components(candidate_links(classes, similarity, sketch_size, short_list))
                .select(F.col("component").alias("cluster"), F.col("node").alias("doc_id")))
    links = confirmed_links(docs, bounded_clusters(clusters, classes, cluster_limit), similarity)
    groups = connected_components(links)

    first = sets.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("node"))
    member = first.join(groups, "node", "left").select("set_hash", F.coalesce("component", "node").alias("component_id"))
    return (sets.join(member, "set_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
