"""From raw documents to packed training sequences, one stage after another.

    python corpus_pipeline.py <folder of tables>

Each stage takes what its predecessor kept; its result is written as Parquet
and read back. All but the last return the columns of documents.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from callwire.llm import contamination, quality
from callwire.llm.jobs import pack_texts
from callwire.llm.near_duplicates import near_duplicate_groups
from callwire.llm.repeats import without_repeats
from callwire.llm.storage import read_table, saved


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, does not reject."""
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality")
    rejected = quality.score_quality(docs, labels, learn_from=F.lit(True)).where("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; `n_chars` follows the new text."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    return contamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents' tokens, packed into training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", remove_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`; the result of the last."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).groupBy("sequence_id").count().summary().show()
