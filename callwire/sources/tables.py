"""Table and stream readers.

Each table lives at `<base_dir>/<name>.parquet`. Readers pass explicit schemas
where Spark would otherwise infer them, and leave column pruning and filter
pushdown to Catalyst: callers select what they need after the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callwire.schemas import API_TOPICS, CONSUMER_COMMITS, RAW_MESSAGE, USER_STORE, USER_UPLOADS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, base_dir: str, name: str, topics=None) -> DataFrame:
    """Broker messages of a topic dump, optionally only some topics (pushed into the scan)."""
    df = spark.read.schema(RAW_MESSAGE).parquet(table_path(base_dir, name))
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return df


def read_frames(spark: SparkSession, base_dir: str, topics=API_TOPICS) -> DataFrame:
    """Raw messages of the API topics; each row's topic names its API version."""
    return read_messages(spark, base_dir, "api_frames", topics)


def read_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_messages(spark, base_dir, "enriched_messages")


def read_user_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key-value store dump; it must exist, or every caller would pass for unknown."""
    return spark.read.schema(USER_STORE).parquet(table_path(base_dir, "user_store"))


def read_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(USER_UPLOADS).parquet(table_path(base_dir, "user_uploads"))


def read_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(CONSUMER_COMMITS).parquet(table_path(base_dir, "consumer_commits"))


def stream_kafka(spark: SparkSession, servers: str, topics, starting_offsets: str = "earliest") -> DataFrame:
    """Live topics through the Kafka source; needs the spark-sql-kafka package on the cluster.

    A stream with a checkpoint goes on from there. For a first start after another consumer,
    `operators.topiclog.starting_offsets` gives the offsets from its commits.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load()
            .select("topic", "partition", "offset", "timestamp",
                    F.col("timestampType").alias("timestamp_type"), "key", "value"))


def union_topics(by_topic: dict) -> DataFrame:
    """UNION ALL of per-topic message DataFrames, each row's `topic` set to its topic name.

    For sources that do not carry the topic themselves (one folder per
    topic); the decoder reads the API version from it.
    """
    frames = [df.withColumn("topic", F.lit(topic)) for topic, df in by_topic.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
