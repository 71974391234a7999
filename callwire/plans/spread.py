"""Shuffles with as many partitions as the stored input needs.

Adaptive execution sizes partitions by their compressed bytes. Messages compress well, so that a partition of
the usual size can take gigabytes in the sort or hash table of one task. Where whole tables are de-duplicated or
ordered, the number of partitions follows the size of the files instead, and a task's memory stays the same
however large they are.
"""

from pyspark.sql import DataFrame

# Stored bytes for each partition; about a quarter of a million messages.
STORED_BYTES = 4 * 1024 * 1024
MOST_PARTITIONS = 10_000


def read_sizes(df: DataFrame) -> list[int]:
    """Sizes of the files of each read in df, from the optimizer's statistics; no job runs."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that df reads."""
    return sum(read_sizes(df))


def largest_read(df: DataFrame) -> int:
    """Size of the largest files that df reads; rows made in memory have no known size and are left out."""
    return max((size for size in read_sizes(df) if size < 1 << 60), default=0)


def partitions(df: DataFrame, stored: int) -> int | None:
    """Partitions for so many stored bytes; None if they are few or unknown."""
    count = -(-stored // STORED_BYTES)
    if count <= df.sparkSession.sparkContext.defaultParallelism or stored >= 1 << 60:
        return None
    return min(count, MOST_PARTITIONS)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """df partitioned by a hash of `keys`; small input, or one of unknown size, is left to adaptive execution."""
    count = partitions(df, stored_bytes(df))
    return df.repartition(count, *keys) if count else df.repartition(*keys)
