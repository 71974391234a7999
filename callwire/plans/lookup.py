"""Lookup joins whose broadcast side is measured before it is broadcast.

A dimension (the user directory) is broadcast only where the size of its
stored files proves that it is under a limit. Beyond the limit the join stays a
shuffle join. On small input adaptive execution splits partitions of hot keys; on large
input the partitions follow the stored size, and hot keys are counted and dealt out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from callwire.plans import spread

DEFAULT_LIMIT_BYTES = 256 * 1024 * 1024
LIMIT_CONF = "callwire.broadcast.maxBytes"
# Stored columns grow about this much in memory.
_EXPANSION = 4


def estimated_bytes(df: DataFrame) -> int:
    """Upper estimate of df's size in memory, from the optimizer's statistics.

    They follow the sizes of the files as they are now, and no job runs. For
    joins and aggregates they are far too high, so that derived tables are
    never broadcast on a guess; adaptive execution sees their real size later.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) * _EXPANSION


def limit_bytes(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get(LIMIT_CONF, None)
    return int(conf) if conf else DEFAULT_LIMIT_BYTES


def fits(dim: DataFrame, max_bytes: int | None = None) -> bool:
    limit = limit_bytes(dim) if max_bytes is None else max_bytes
    return estimated_bytes(dim) <= limit


def sized(dim: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """dim with a broadcast hint when its measured size is within the limit, else dim unchanged."""
    return F.broadcast(dim) if fits(dim, max_bytes) else dim


SALTS_CONF = "callwire.join.salts"
DEFAULT_SALTS = 32
# Rows of one key that may go to the same partition of a large join.
KEY_ROWS = 100_000


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                salt_by=None, max_bytes: int | None = None) -> DataFrame:
    """Join facts to a dimension on `key`: broadcast when it fits, else a shuffle join that survives hot keys.

    Batch plans of small input rely on adaptive execution to split a skewed partition; for
    large input see `even_join`. A streaming plan has neither, so there the join is salted: each fact
    row takes a salt from a hash of `salt_by` (its own unique columns), and
    the dimension is repeated once per salt, spreading a hot key's rows over
    `callwire.join.salts` tasks.
    """
    if fits(dim, max_bytes):
        return facts.join(F.broadcast(dim), key, how)
    if not facts.isStreaming:
        count = spread.partitions(facts, spread.largest_read(facts))
        return even_join(facts, dim, key, how, salt_by or facts.columns, count) if count else facts.join(dim, key, how)
    if not salt_by:
        return facts.join(dim, key, how)
    conf = facts.sparkSession.conf.get(SALTS_CONF, None)
    salts = int(conf) if conf else DEFAULT_SALTS
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(salts)))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")


def even_join(facts: DataFrame, dim: DataFrame, key: str, how: str, salt_by, count: int) -> DataFrame:
    """Shuffle join in `count` partitions of about equal size, so that a task's memory does not grow with the tables.

    A key with more than KEY_ROWS fact rows is dealt to several partitions by a hash of `salt_by`, and
    only its rows of the dimension are repeated there.
    """
    # With fewer than the session's partitions, the planner would shuffle the facts again.
    count = max(count, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    frequent = F.broadcast(facts.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / KEY_ROWS).alias("_shares"))
                           .where(F.col("_shares") > 1))
    # Rows without a key match nothing wherever they are.
    shares = F.when(F.col(key).isNull(), F.lit(count)).otherwise(F.coalesce("_shares", F.lit(1)))
    dealt = (facts.join(frequent, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*salt_by), shares))
             .drop("_shares").repartition(count, key, "_salt"))
    repeated = (dim.join(frequent, key, "left")
                .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_shares", F.lit(1)) - 1)))
                .drop("_shares"))
    return dealt.join(repeated, [key, "_salt"], how).drop("_salt")
