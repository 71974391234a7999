"""Health of the topic logs and consumer groups: gaps, redelivery, disorder, lag and resets."""

import json

from pyspark.sql import DataFrame, Window, functions as F

from callwire.functions.timecols import hour
from callwire.plans import ordered

PART = ["topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per (group_id, topic, partition): largest committed_at, ties by larger next_offset."""
    latest = F.max(F.struct("committed_at", "next_offset")).alias("_c")
    return (commits.groupBy("group_id", *PART).agg(latest)
            .select("group_id", *PART, F.col("_c.next_offset").alias("committed_offset"),
                    F.col("_c.committed_at").alias("committed_at")))


def log_ends(messages: DataFrame) -> DataFrame:
    """One past the largest offset present, per (topic, partition)."""
    return messages.groupBy(*PART).agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    return (latest_commits(commits)
            .join(log_ends(messages), PART, "left")
            .select("group_id", *PART, "committed_offset", "committed_at", "log_end",
                    (F.col("log_end") - F.col("committed_offset")).alias("lag")))


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits whose next_offset is below the previous commit's of the same group and partition."""
    one = commits.select("group_id", *PART, "committed_at", "next_offset").distinct()
    w = Window.partitionBy("group_id", *PART).orderBy("committed_at", "next_offset")
    return (one.withColumn("previous_offset", F.lag("next_offset").over(w))
            .where(F.col("next_offset") < F.col("previous_offset"))
            .select("group_id", *PART, "committed_at", "next_offset", "previous_offset",
                    (F.col("previous_offset") - F.col("next_offset")).alias("rewind")))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Ranges of offsets missing between consecutive present offsets of each partition."""
    present = ordered.distinct_by_block(messages.select(*PART, "offset"), PART)
    return (ordered.previous_offsets(present, PART)
            .where(F.col("offset") > F.col("previous") + 1)
            .select(*PART, (F.col("previous") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("previous") - 1).alias("missing")))


def out_of_order(messages: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Messages stamped more than `tolerance_seconds` before the latest timestamp at lower offsets."""
    present = ordered.distinct_by_block(messages.select(*PART, "offset", "timestamp"), PART)
    lag_s = (F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("timestamp"))) / 1e6
    return (ordered.running_max_before(present, PART, "timestamp", messages)
            .where(lag_s > tolerance_seconds)
            .select(*PART, "offset", "timestamp", lag_s.alias("lag_seconds")))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Per topic: rows, distinct messages, repeated rows, null values, distinct values, repeated values."""
    # Copies of a message are identical rows, so grouping by the value too keeps one group per message.
    # A strong hash stands for the value.
    per_message = (messages.select(*PART, "offset", F.sha2("value", 256).alias("value"))
                   .groupBy(*PART, "offset", "value")
                   .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_message.groupBy("topic")
            .agg(F.sum("_copies").alias("rows"),
                 F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("value").isNull(), True)).alias("null_values"),
                 F.count_distinct("value").alias("distinct_values"))
            .select("topic", "rows", "messages",
                    (F.col("rows") - F.col("messages")).alias("repeated_rows"),
                    "null_values", "distinct_values",
                    (F.col("messages") - F.col("null_values") - F.col("distinct_values")).alias("repeated_values")))


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Distinct messages, payload bytes and null values per (topic, hour of message timestamp)."""
    one = messages.select(*PART, "offset", "timestamp", F.octet_length("value").alias("_bytes")).distinct()
    return (one.groupBy("topic", hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.coalesce("_bytes", F.lit(0))).cast("long").alias("bytes"),
                 F.count(F.when(F.col("_bytes").isNull(), True)).alias("null_values")))


def resume_points(commits: DataFrame, group_id: str) -> DataFrame:
    """Where a consumer group restarts: the next_offset of its latest commit per partition."""
    return (latest_commits(commits.where(F.col("group_id") == group_id))
            .select(*PART, F.col("committed_offset").alias("resume_offset")))


def starting_offsets(commits: DataFrame, group_id: str, partitions: dict[str, int]) -> str:
    """Where the Kafka source starts each partition for a group to go on, as its option `startingOffsets` takes it.

    `partitions` is the number of partitions of each topic. One without a commit starts at its
    beginning; commits of other topics are left out. One row for each partition reaches the driver.
    """
    known = {(r.topic, r.partition): r.resume_offset for r in resume_points(
        commits.where(F.col("topic").isin(*partitions)), group_id).collect()}
    earliest = -2  # the source's sign for it
    return json.dumps({topic: {str(p): known.get((topic, p), earliest) for p in range(n)} for topic, n in partitions.items()})
