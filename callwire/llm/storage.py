"""Tables read by the corpus jobs, and intermediate results kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callwire.sources.sinks import run_folder


def new_folder(spark: SparkSession) -> str:
    """A fresh folder under the shared folder of `spark.checkpoint.dir`."""
    return run_folder(spark, "corpus")


def saved(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """df computed once, written as a table under the shared folder of `spark.checkpoint.dir`, and read back.

    Its lineage is cut, so a lost executor costs a re-read, not a
    recomputation. Results stay lazy and may read the table later, so it is
    left for the folder's own clean-up.
    """
    folder = new_folder(df.sparkSession)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)
