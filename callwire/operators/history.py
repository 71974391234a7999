"""The directory and the calls over time: edits between dumps, details as of a call, refreshes and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from callwire.functions.frames import collapse_replacements
from callwire.functions.timecols import MICROS_PER_SECOND
from callwire.operators import directory as dr
from callwire.plans.lookup import lookup_join, sized
from callwire.schemas import MESSAGE_KEY

DETAILS = ["name", "email", "role"]


def directory_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Entries added, removed or changed between two dumps read by `users_from_kv`, with both versions.

    An entry whose details and error are equal in both gives no row; null equals null.
    """
    fields = [*DETAILS, "error"]

    def side(entries, prefix):
        return entries.select("user_id", *[F.col(f).alias(f"{prefix}_{f}") for f in fields],
                              F.lit(True).alias(f"_{prefix}"))

    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}"))
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return (side(earlier, "old").join(side(later, "new"), "user_id", "full")
            .withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select("user_id", "change", *[f"old_{f}" for f in fields], *[f"new_{f}" for f in fields]))


def dated_entries(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Directory entries with `since`: null for stored ones, the file's time for users the loader adds."""
    added = (dr.first_lines(dr.accepted_lines(lines))
             .join(sized(entries.select("user_id")), "user_id", "left_anti"))
    stored = entries.withColumn("since", F.lit(None).cast("timestamp"))
    return stored.unionByName(added.select(
        "user_id", *DETAILS, F.lit(None).cast("string").alias("error"), F.col("file_modified").alias("since")))


def enrich_as_of_call(calls: DataFrame, dated: DataFrame) -> DataFrame:
    """Each call's outcome and user details by the directory as it stood at the call's time."""
    dim = dated.select("user_id", *[F.col(c).alias(f"_{c}") for c in DETAILS],
                       F.col("error").alias("_error"), "since", F.lit(True).alias("_entry"))
    held = F.col("_entry").isNotNull() & (F.col("since").isNull() | (F.col("since") <= F.col("call_time")))
    status = (F.when(~held, F.lit("no_user"))
              .when(F.col("_error").isNotNull(), F.lit("failure"))
              .otherwise(F.lit("enriched")))
    return (lookup_join(calls, dim, "user_id", "left")
            .withColumn("status", status)
            .select(*MESSAGE_KEY, "user_id", "status",
                    *[F.when(F.col("status") == "enriched", F.col(f"_{c}")).alias(c) for c in DETAILS]))


def refresh_enriched(parsed_valid: DataFrame, users: DataFrame) -> DataFrame:
    """Enriched calls with the details `users` holds for the caller now; null where it holds none."""
    calls = parsed_valid.select(*MESSAGE_KEY, "api_version", "user_id", "method", "path", "enriched_at")
    return (lookup_join(calls, users, "user_id", "left")
            .select(*calls.columns, *DETAILS))


def last_details(parsed_valid: DataFrame) -> DataFrame:
    """Each attached user of the enriched calls, with the details that the latest message carries.

    Ties in enrichment time go to the later arrival, then to the larger topic, partition and offset.
    """
    latest = F.max_by(F.struct(*DETAILS), F.struct("enriched_at", "timestamp", *MESSAGE_KEY)).alias("_d")
    return (parsed_valid.where(F.col("user_user_id").isNotNull())
            .groupBy(F.col("user_user_id").alias("user_id")).agg(latest)
            .select("user_id", *[F.col(f"_d.{c}").alias(c) for c in DETAILS]))


def recover_directory(parsed_valid: DataFrame, lines: DataFrame) -> DataFrame:
    """The directory rebuilt from enriched calls and upload lines; `source` is 'topic' or 'upload'.

    Users that calls carry come first, then the loader adds those of accepted files.
    """
    carried = last_details(parsed_valid).withColumn("error", F.lit(None).cast("string"))
    source = F.when(F.col("source") == "store", F.lit("topic")).otherwise(F.col("source"))
    return dr.load_users(lines, carried).withColumn("source", source)


def session_starts(slots: DataFrame, gap: int) -> DataFrame:
    """(user_id, _slot, _session): when the session of each slot opened, from the first and last call in the slots."""
    by_user = Window.partitionBy("user_id").orderBy("_slot")
    opens = F.when(F.col("_first") - F.lag("_last").over(by_user) <= gap, F.lit(None)).otherwise(F.col("_first"))
    return (slots.groupBy("user_id", "_slot")
            .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
            .withColumn("_opens", opens)
            .select("user_id", "_slot", F.last("_opens", ignorenulls=True).over(by_user).alias("_session")))


def user_sessions(calls: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's calls split where two neighbours lie more than `gap_seconds` apart.

    Calls of one epoch-aligned slot of that length always share a session, so they are counted
    per slot first. What is ordered per user is then slots, bounded by the length of the history,
    and not the calls of a busy user.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    at = F.unix_micros("call_time")
    slots = (calls.groupBy("user_id", F.floor(at / gap).alias("_slot"),
                           collapse_replacements(F.col("path")).alias("path"))
             .agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_calls")))
    sessions = session_starts(slots, gap)
    return (slots.join(sessions, ["user_id", "_slot"])
            .groupBy("user_id", "_session", "path")
            .agg(F.max("_last").alias("_last"), F.sum("_calls").alias("_calls"))
            .groupBy("user_id", "_session")
            .agg(F.max("_last").alias("_last"), F.sum("_calls").alias("calls"), F.count("path").alias("distinct_paths"))
            .select("user_id", F.timestamp_micros("_session").alias("session_start"),
                    F.timestamp_micros("_last").alias("session_end"), "calls", "distinct_paths"))
