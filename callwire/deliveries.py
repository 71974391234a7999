"""Jobs that deliver what they compute: main results, quarantines, directory appends and log lines.

Each takes (spark, base_dir, out) and writes its outputs under `out`, by default a fresh folder
under the shared `spark.checkpoint.dir`. What it returns is read back from there, so the tables
are decoded once however many outputs a job has.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from callwire import jobs
from callwire.functions.pseudonyms import pseudonym
from callwire.operators import directory as dr
from callwire.operators import enrich as en
from callwire.operators import enriched as ej
from callwire.operators import history as hs
from callwire.operators import limits
from callwire.operators import rates as rt
from callwire.schemas import MESSAGE_KEY, RAW_MESSAGE, USER_STORE
from callwire.sources import sinks
from callwire.sources import tables as tb
from callwire.streaming import common, enricher


def decode_frames(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Decoded calls; `frames/rejected=true` is the quarantine, with message key and raw value."""
    out = out or sinks.run_folder(spark, "decode_frames")
    bad = F.col("error").isNotNull()
    rows = jobs.decoded(spark, base_dir).select(
        *MESSAGE_KEY, "api_version", "user_id", "method", "path", "call_time", "error",
        F.when(bad, F.col("key")).alias("key"), F.when(bad, F.col("value")).alias("value"), bad.alias("rejected"))
    return sinks.stored(rows, f"{out}/frames", "rejected").drop("key", "value", "rejected")


def enriched_from_json(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Typed enriched calls; `messages/rejected=true` is the quarantine, with the original bytes."""
    out = out or sinks.run_folder(spark, "enriched_from_json")
    bad = F.col("error").isNotNull()
    rows = jobs.parsed(spark, base_dir).select(
        *MESSAGE_KEY, *ej.TYPED_COLUMNS, "error", F.when(bad, F.col("value")).alias("value"), bad.alias("rejected"))
    return sinks.stored(rows, f"{out}/messages", "rejected").drop("value", "rejected")


def tap_events(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The log line of each decoded call, with its position in `taps/` and as text in `log/`."""
    out = out or sinks.run_folder(spark, "tap_events")
    lines = sinks.stored(jobs.tap_events(spark, base_dir), f"{out}/taps")
    sinks.write_lines(lines, f"{out}/log")
    return lines


def route_events(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every call's outcome, each outcome in its own folder `calls/status=...`."""
    out = out or sinks.run_folder(spark, "route_events")
    rows = jobs.routed(spark, base_dir).select(
        *en.CALL_COLUMNS, "call_time", "name", "email", "role", "enriched_at", "failure", "status")
    return sinks.stored(rows, f"{out}/calls", "status").select(*MESSAGE_KEY, "user_id", "status", "failure")


def insert_if_absent(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Append the users of all valid upload lines to `directory/`; bad lines go to `bad_lines/` with their text."""
    out = out or sinks.run_folder(spark, "insert_if_absent")
    merged = jobs.insert_if_absent(spark, base_dir, quarantine=f"{out}/bad_lines")
    return _append_uploaded(spark, merged, out)


def load_users(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Append the users of accepted files to `directory/`; `rejected/` has each other file and its first bad line."""
    out = out or sinks.run_folder(spark, "load_users")
    report = dr.file_status(tb.read_uploads(spark, base_dir)).where(~F.col("accepted"))
    sinks.append_new(report, f"{out}/rejected", ["upload_file"])
    return _append_uploaded(spark, jobs.load_users(spark, base_dir), out)


def _append_uploaded(spark: SparkSession, merged: DataFrame, out: str) -> DataFrame:
    """Append the merge's uploaded users to the directory table; the merge, its added users read back."""
    added = merged.where(F.col("source") == "upload").select(*dr.USER_COLUMNS)
    sinks.append_users(spark, f"{out}/directory", added, "uploads")
    loaded = sinks.read_appended_users(spark, f"{out}/directory").withColumn("source", F.lit("upload"))
    return merged.where(F.col("source") == "store").unionByName(loaded)


def print_alerts(alerts: DataFrame, out: str) -> DataFrame:
    """Keep the alerts in `alerts/` and print each as a text line in `lines/`."""
    alerts = sinks.stored(alerts, f"{out}/alerts")
    sinks.write_lines(rt.alert_lines(alerts), f"{out}/lines")
    return alerts


def rate_alerts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Users with more than five calls in a 30-second window, each alert also printed."""
    return print_alerts(jobs.rate_alerts(spark, base_dir), out or sinks.run_folder(spark, "rate_alerts"))


def load_enrich_count(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Loader, enricher and counter in turn, each reading what the one before wrote; the rate alerts."""
    out = out or sinks.run_folder(spark, "load_enrich_count")
    load_users(spark, base_dir, out)
    loaded = (sinks.read_appended_users(spark, f"{out}/directory")
              .withColumn("error", F.lit(None).cast("string")))
    directory = jobs.entries(spark, base_dir).unionByName(loaded)
    enricher.write_outcomes(en.route(jobs.decoded(spark, base_dir), directory), out, 0)
    published = enricher.read_values(spark, out).select(
        *MESSAGE_KEY, F.col("value").cast("binary").alias("value"), "timestamp", F.lit(None).cast("binary").alias("key"))
    calls = ej.valid(ej.parse(published))
    return print_alerts(rt.over_threshold(rt.window_counts(calls, "enriched_at")), out)


def enricher_side_outputs(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Records the streaming enricher published by topic, outcome and reason; `batches/` has them per micro-batch."""
    out = out or sinks.run_folder(spark, "enricher_side_outputs")
    frames = common.table_stream(spark, base_dir, "api_frames")
    enricher.start_enricher(frames, jobs.entries(spark, base_dir), out, f"{out}/checkpoint")
    values = enricher.read_values(spark, out).select(
        "batch_id", "topic", F.lit("enriched").alias("outcome"), F.lit("").alias("reason"))
    aside = (enricher.read_outcomes(spark, out).where(F.col("outcome") != "enriched")
             .select("batch_id", "topic", "outcome", F.coalesce("error", "failure", F.lit("")).alias("reason")))
    per_batch = sinks.stored(values.unionByName(aside).groupBy("batch_id", "topic", "outcome", "reason")
                             .agg(F.count(F.lit(1)).alias("published")), f"{out}/counts")
    outcomes = ("enriched", "no_user", "failure", "rejected")
    (per_batch.groupBy("batch_id")
     .agg(*[F.sum(F.when(F.col("outcome") == o, F.col("published")).otherwise(0)).alias(o) for o in outcomes])
     .write.mode("errorifexists").parquet(f"{out}/batches"))
    return per_batch.groupBy("topic", "outcome", "reason").agg(F.sum("published").alias("published"))


def archive_topics(spark: SparkSession, base_dir: str, archive: str | None = None) -> DataFrame:
    """Add the dumped messages that `archive` lacks, in folders by topic and day; the archive's messages."""
    archive = archive or sinks.run_folder(spark, "archive_topics")
    dumped = tb.read_messages(spark, base_dir, "api_frames").unionByName(tb.read_enriched(spark, base_dir))
    return sinks.archive_messages(dumped.select(*RAW_MESSAGE.fieldNames()), archive)


def refresh_enriched(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The enriched history with the users' details of the later dump, also as JSON values in `history/`."""
    out = out or sinks.run_folder(spark, "refresh_enriched")
    rows = hs.refresh_enriched(jobs.parsed_valid(spark, base_dir, keep_unmatched=True), _later_users(spark, base_dir))
    return sinks.stored(rows.withColumn("value", ej.refreshed_value()), f"{out}/history").drop("value")


def _later_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return dr.users_from_kv(spark.read.schema(USER_STORE).parquet(tb.table_path(base_dir, "user_store_later")))


def _later_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return dr.valid_users(_later_entries(spark, base_dir))


def recover_directory(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The lost directory rebuilt from the enriched topic and the uploads; `store/` has rows that the store can load."""
    out = out or sinks.run_folder(spark, "recover_directory")
    calls = jobs.enriched_columns(spark, base_dir, "user_user_id", *hs.DETAILS, "enriched_at", "timestamp")
    users = sinks.stored(hs.recover_directory(calls, jobs.upload_lines(spark, base_dir)), f"{out}/directory")
    sinks.append_new(dr.users_to_kv(users), f"{out}/store", ["key"])
    return users


SECRET_CONF = "spark.callwire.export.secret"


def share_history(spark: SparkSession, base_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """The enriched history without personal details, each user under a pseudonym; also written to `export/`.

    The same secret gives the same pseudonyms in every export. Without one, here or in the setting
    `spark.callwire.export.secret`, a new one is made that nobody keeps.
    """
    secret = secret or spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    out = out or sinks.run_folder(spark, "share_history")
    calls = jobs.enriched_columns(spark, base_dir, "api_version", "user_id", "method", "path", "role", "enriched_at",
                                  keep_unmatched=True)
    shared = calls.select(*MESSAGE_KEY, "api_version", pseudonym(F.col("user_id"), secret).alias("caller"),
                          "method", "path", "role", "enriched_at")
    return sinks.stored(shared, f"{out}/export")


def directory_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users added, removed or changed between the two dumps of the store."""
    return hs.directory_changes(jobs.entries(spark, base_dir), _later_entries(spark, base_dir))


def enrich_as_of_call(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past calls with the outcome and user details that a lookup at the call's time would have found."""
    dated = hs.dated_entries(jobs.entries(spark, base_dir), jobs.upload_lines(spark, base_dir))
    return hs.enrich_as_of_call(jobs.calls(spark, base_dir, "user_id", "call_time"), dated)


def user_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Every caller's sessions of activity."""
    return hs.user_sessions(jobs.calls(spark, base_dir, "user_id", "path", "call_time"), gap_seconds)


def simulate_rate_limit(spark: SparkSession, base_dir: str, limit: int = 5, period_seconds: int = 30) -> DataFrame:
    """Every call, and whether a limit of `limit` calls in any `period_seconds` would have refused it."""
    return limits.judge_calls(jobs.calls(spark, base_dir, "user_id", "call_time"), limit, period_seconds)
