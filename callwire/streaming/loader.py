"""The directory loader as a stream of upload files, each file applied exactly once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from callwire.operators import directory as dr
from callwire.sources import sinks
from callwire.streaming.common import run_to_end


def _processed_files(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{root}/processed").select("upload_file")
    except AnalysisException as error:
        sinks.ignore_missing(error)
        return spark.createDataFrame([], "upload_file string")


def apply_upload_batch(spark: SparkSession, batch: DataFrame, entries: DataFrame, root: str, batch_id: int) -> None:
    """Judge and apply the upload files of one micro-batch.

    Files already processed are skipped. A file with any bad line is
    rejected whole and reported with its first bad line; lines of accepted
    files add users absent from the store and from earlier loads, the first
    line in (file_modified, upload_file, line_no) order winning.
    """
    uploads = batch.join(_processed_files(spark, root), "upload_file", "left_anti").persist()
    try:
        status = dr.file_status(uploads)
        sinks.append_new(status.where(~F.col("accepted")), f"{root}/rejected", ["upload_file"])
        lines = dr.read_users_csv(uploads)
        earlier = sinks.read_appended_users(spark, f"{root}/directory", exclude_batch=f"b{batch_id}")
        known = entries.select("user_id").unionByName(earlier.select("user_id"))
        new_users = (dr.first_lines(dr.accepted_lines(lines))
                     .join(known, "user_id", "left_anti").select(*dr.USER_COLUMNS))
        sinks.append_users(spark, f"{root}/directory", new_users, f"b{batch_id}")
        sinks.append_new(status.select("upload_file"), f"{root}/processed", ["upload_file"])
    finally:
        uploads.unpersist()


def start_loader(spark: SparkSession, uploads: DataFrame, entries: DataFrame, root: str, checkpoint: str,
                 available_now: bool = True, prepare=lambda batch: batch) -> StreamingQuery:
    """Run the loader; `prepare` turns each micro-batch into upload lines if the stream holds something else."""
    writer = uploads.writeStream.foreachBatch(
        lambda df, batch_id: apply_upload_batch(spark, prepare(df), entries, root, batch_id))
    return run_to_end(writer, checkpoint, available_now)


def loaded_directory(spark: SparkSession, entries: DataFrame, root: str) -> DataFrame:
    """Valid stored users plus every user the loader appended, with their source."""
    stored = dr.valid_users(entries).withColumn("source", F.lit("store"))
    added = sinks.read_appended_users(spark, f"{root}/directory").withColumn("source", F.lit("upload"))
    return stored.unionByName(added)
