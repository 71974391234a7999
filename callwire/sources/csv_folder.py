"""User CSV files in a folder, read as the numbered lines that the loader takes.

Large files are read in blocks by many tasks, so a line's number is its place in its block plus
the lines of the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

FILE = "file_path"
BLOCK = [FILE, "file_block_start"]
BYTE_ORDER_MARK = "\ufeff"


def _raw_lines(reader, folder: str) -> DataFrame:
    # Only a newline ends a line: carriage returns stay.
    return (reader.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
            .text(folder)
            .select("value", *[f"_metadata.{c}" for c in (*BLOCK, "file_size", "file_modification_time")]))


def number_lines(raw: DataFrame) -> DataFrame:
    """upload_file (the file's path), line_no from 1, line and file_modified of each raw line.

    Spark's reader takes a byte order mark off the first line. It is put back where the lines
    are shorter than the file by more than a missing last newline explains.
    """
    in_block = Window.partitionBy(*BLOCK).orderBy("_seen")
    rows = (raw.withColumn("_seen", F.monotonically_increasing_id())
            .withColumn("_place", F.row_number().over(in_block)))
    before = Window.partitionBy(FILE).orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (raw.groupBy(*BLOCK, "file_size")
              .agg(F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("value") + 1).alias("_bytes"))
              .select(*BLOCK, F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_earlier"),
                      (F.col("file_size") - F.sum("_bytes").over(Window.partitionBy(FILE)) >= 2).alias("_marked")))
    number = (F.col("_earlier") + F.col("_place")).cast("int")
    line = F.when(F.col("_marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    path = F.url_decode(F.replace(FILE, F.lit("+"), F.lit("%2B")))
    return (rows.join(blocks, BLOCK)
            .select(path.alias("upload_file"), number.alias("line_no"), line.alias("line"),
                    F.col("file_modification_time").alias("file_modified")))


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the folder's CSV files, headers and empty lines included."""
    return number_lines(_raw_lines(spark.read, folder))


def stream_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Newly landed files as a stream of raw lines; pass `prepare=number_lines` to `start_loader` with it."""
    return _raw_lines(spark.readStream, folder)
