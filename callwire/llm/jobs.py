"""The corpus operators applied to a folder of tables, with their production settings.

Each job takes `(spark, tables_dir)`; the folder holds one Parquet table per
name: documents, benchmark, labels and pages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from callwire.llm import contamination, fingerprints, language, quality
from callwire.llm.alignment import align_tokenizers
from callwire.llm.licences import scan_licences
from callwire.llm.near_duplicates import near_duplicate_groups
from callwire.llm.packing import pack, token_pieces
from callwire.llm.repeats import cut_repeats
from callwire.llm.sharding import assign_shards
from callwire.llm.spelling import spelling_variants
from callwire.llm.storage import new_folder, read_table, saved
from callwire.llm.token_files import read_token_files, write_token_files
from callwire.llm.url_filter import judge_urls

TOKENIZER = "word_bpe_49k.json"
COMPARED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
SHARDS = 24
# (verdict, host, beginning of the path) of the sites that a crawl leaves out or keeps.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/")]


def fold(buckets: int):
    """A fixed share of the documents, by the checksum of doc_id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; `held_out` marks the others."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    models, sharpness = language.train(docs.where(fold(3) != 1))
    found = language.identify(docs, models, sharpness)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, which items, and whether that contaminates it."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    items = read_table(spark, tables_dir, "benchmark", "item_id", "text")
    ids = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    return (contamination.benchmark_matches(docs, items).withColumn("ids", ids)
            .select("doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "ids").cast("binary"), 256).alias("items_sha256"),
                    contamination.contaminated().alias("contaminated")))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels; `held_out` marks the others."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality")
    scored = quality.score_quality(docs, labels, learn_from=fold(5) != 0)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies, and which one of each group stays."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of 200 bytes that stand elsewhere too are cut out."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def default_tokenizer(name: str = TOKENIZER) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's tokens in pieces, with the sequence and offset where each piece goes."""
    return pack_texts(read_table(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_file)


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of `docs` packed into sequences; the default tokenizer lies in the folder TOKENIZER_DIR names."""
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(saved(pieces)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def write_token_ids(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None,
                    folder: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in the token files written for them, read back from these."""
    folder = folder or new_folder(spark)
    write_token_files(read_table(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_file or default_tokenizer(), folder)
    return read_token_files(spark, folder, with_ids=False)


def compare_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model overlap in every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return align_tokenizers(docs, *map(default_tokenizer, COMPARED_TOKENIZERS))


def group_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, each with the more frequent spelling one edit away."""
    return spelling_variants(read_table(spark, tables_dir, "documents", "text"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document."""
    return fingerprints.fingerprint(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; shards differ by one row at most."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(sized, SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                               F.lit(None).cast("int").alias("grown_shard"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that every page's address falls under, and whether it is allowed or blocked."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document, by family."""
    return scan_licences(read_table(spark, tables_dir, "documents", "doc_id", "text"))
