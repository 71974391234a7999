"""Sinks: the directory table, keyless value folders, text lines, and run folders.

Outputs that later steps read back go to the shared folder the cluster names
in `spark.checkpoint.dir`, never to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from callwire.functions.timecols import day
from callwire.schemas import CONSUMER_COMMITS, MESSAGE_KEY, RAW_MESSAGE, USER

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs that write intermediate tables need it set."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ignore_missing(error: AnalysisException) -> None:
    """Go on only where the table was never written; any other failure to read it is raised."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/callwire/{job}/{uuid.uuid4().hex}"


def read_appended_users(spark: SparkSession, table: str, exclude_batch: str | None = None) -> DataFrame:
    """Users appended to a directory table by earlier loads; a missing table reads as empty."""
    try:
        df = spark.read.parquet(table)
    except AnalysisException as error:
        ignore_missing(error)
        return spark.createDataFrame([], USER)
    if exclude_batch is not None:
        df = df.where(F.col("load_batch") != exclude_batch)
    return df.select(*USER.fieldNames())


def read_user_files(spark: SparkSession, table: str, files: list[str]) -> DataFrame:
    """The users in some of a directory table's files."""
    return spark.read.schema(USER).parquet(*files)


def read_appended_commits(spark: SparkSession, table: str) -> DataFrame:
    """Offsets committed to a table by earlier runs; a missing table reads as empty."""
    try:
        return spark.read.schema(CONSUMER_COMMITS).parquet(table)
    except AnalysisException as error:
        ignore_missing(error)
        return spark.createDataFrame([], CONSUMER_COMMITS)


def append_new(df: DataFrame, folder: str, keys, partition_by=None, compression: str | None = None) -> None:
    """Append the rows of df whose keys are not in `folder` yet.

    A rerun, or a micro-batch replayed after a failure, finds its rows
    already there and appends nothing; nothing is ever deleted or replaced.
    """
    try:
        existing = df.sparkSession.read.schema(df.schema).parquet(folder).select(*keys)
        df = df.join(existing, list(keys), "left_anti")
    except AnalysisException as error:
        ignore_missing(error)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder, compression=compression)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write df to a new folder, by the values of `partition_by` if given, and read it back."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def archive_messages(messages: DataFrame, archive: str) -> DataFrame:
    """Add the messages an archive lacks, in folders by topic and UTC day, and read the archive back.

    Copies of a message are identical rows, so the same or an overlapping dump adds nothing again.
    One writer at a time per archive.
    """
    spark = messages.sparkSession
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in RAW_MESSAGE if f.name != "topic"]
    reader = spark.read.schema(", ".join([*fields, "topic string", "day date"]))
    new = messages.distinct().withColumn("day", day(F.col("timestamp")))
    try:
        new = new.join(reader.parquet(archive).select(*MESSAGE_KEY, "day"), [*MESSAGE_KEY, "day"], "left_anti")
    except AnalysisException as error:
        ignore_missing(error)
    # Few files per folder; adaptive execution splits a busy day over several tasks.
    (new.hint("rebalance", "topic", "day").write.mode("append").partitionBy("topic", "day").parquet(archive))
    return reader.parquet(archive).select("day", *RAW_MESSAGE.fieldNames())


def append_users(spark: SparkSession, table: str, new_users: DataFrame, batch_id: str) -> None:
    """Append users to the directory table under partition load_batch=<batch_id>.

    Users already in the table (from any batch) are skipped, so a stored
    user is never rewritten and writing the same batch again adds nothing.
    One writer at a time per table.
    """
    try:
        earlier = spark.read.parquet(table).select("user_id")
        new_users = new_users.join(earlier, "user_id", "left_anti")
    except AnalysisException as error:
        ignore_missing(error)
    (new_users.select(*USER.fieldNames())
     .write.mode("append").parquet(f"{table.rstrip('/')}/load_batch={batch_id}"))


def write_values(df: DataFrame, folder: str, keys=("topic", "partition", "offset")) -> None:
    """Keyless message values with their source position; a rerun over the same input writes nothing twice."""
    append_new(df, folder, keys)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Text lines, one file per partition, into a new folder."""
    lines.select(F.col("line").alias("value")).write.mode("errorifexists").text(folder)


def write_csv_files(lines: DataFrame, folder: str, header: str) -> None:
    """Upload-format CSV files in a new folder: each partition becomes a file that starts with the header line.

    The header is written by the CSV writer itself, so no file is ever
    assembled on one task; each line is already quoted CSV text.
    """
    (lines.select(F.col("line").alias(header))
     .write.mode("errorifexists")
     .option("header", True).option("sep", "\u0001").option("quote", "\u0000").option("escape", "\u0000")
     .csv(folder))
