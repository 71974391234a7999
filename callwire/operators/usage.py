"""Usage reports over decoded and enriched calls.

All are grouped aggregates with map-side partial aggregation. Top-k reports
rank with `row_number() <= k`, which Spark plans with a partial window group
limit before the shuffle, so each map task ships at most k rows per group.
"""

from pyspark.sql import DataFrame, Window, functions as F

from callwire.functions.frames import collapse_replacements
from callwire.functions.timecols import day, hour
from callwire.plans.lookup import sized


def _count():
    return F.count(F.lit(1))


def distinct_users_per_hour(calls: DataFrame) -> DataFrame:
    return (calls.groupBy("api_version", hour(F.col("call_time")).alias("hour"))
            .agg(F.count_distinct("user_id").alias("users"), _count().alias("calls")))


def approx_distinct_users_per_hour(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per (api_version, hour); sketches merge map-side, no distinct shuffle."""
    return (calls.groupBy("api_version", hour(F.col("call_time")).alias("hour"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def method_path_usage(calls: DataFrame) -> DataFrame:
    return (calls.groupBy("api_version", "method", collapse_replacements(F.col("path")).alias("path"))
            .agg(_count().alias("calls"), F.count_distinct("user_id").alias("users")))


def top_paths_per_hour(calls: DataFrame, k: int = 5) -> DataFrame:
    counts = (calls.groupBy(hour(F.col("call_time")).alias("hour"), "api_version",
                            collapse_replacements(F.col("path")).alias("path"))
              .agg(_count().alias("calls")))
    w = Window.partitionBy("hour", "api_version").orderBy(F.col("calls").desc(), F.col("path").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour", "api_version", "rank", "path", "calls"))


def user_call_totals(calls: DataFrame, users: DataFrame) -> DataFrame:
    totals = calls.groupBy("user_id").agg(
        _count().alias("calls"),
        F.count(F.when(F.col("api_version") == "api-v1", True)).alias("v1_calls"),
        F.count(F.when(F.col("api_version") == "api-v2", True)).alias("v2_calls"))
    known = users.select("user_id", F.lit(True).alias("known"))
    return (totals.join(sized(known), "user_id", "left")
            .select("user_id", "calls", "v1_calls", "v2_calls", F.coalesce("known", F.lit(False)).alias("known")))


def path_anomalies(calls: DataFrame, long_bytes: int = 1000) -> DataFrame:
    """Per (user, kind) counts of calls whose raw path is empty, not valid UTF-8, or over long_bytes."""
    n = F.octet_length("path_bytes")
    kinds = F.array_compact(F.array(
        F.when(n == 0, F.lit("empty")),
        F.when(~F.is_valid_utf8(F.col("path_bytes").cast("string")), F.lit("invalid_utf8")),
        F.when(n > long_bytes, F.lit("long"))))
    return (calls.select("user_id", F.explode(kinds).alias("kind"))
            .groupBy("user_id", "kind").agg(_count().alias("calls")))


def heavy_hitters(calls: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with at least `share` of a UTC day's calls, with their exact share.

    Per (day, user) counts combine map-side; day totals are one row per day
    and join back broadcast after a size check.
    """
    per_user = calls.groupBy(day(F.col("call_time")).alias("day"), "user_id").agg(_count().alias("_n"))
    per_day = per_user.groupBy("day").agg(F.sum("_n").alias("_total"))
    return (per_user.join(per_day, "day")
            .select("day", "user_id", (F.col("_n") / F.col("_total")).alias("est_share"))
            .where(F.col("est_share") >= share))


def new_users_per_day(calls: DataFrame, users: DataFrame) -> DataFrame:
    first = calls.groupBy("user_id").agg(F.min("call_time").alias("_first"))
    known = users.select("user_id", F.lit(1).alias("_known"))
    return (first.join(sized(known), "user_id", "left")
            .groupBy(day(F.col("_first")).alias("day"))
            .agg(_count().alias("new_users"), F.count("_known").alias("known")))


def user_daily_activity(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(day(F.col("enriched_at")).alias("day"), "user_id")
            .agg(_count().alias("calls"),
                 F.count_distinct(collapse_replacements(F.col("path"))).alias("distinct_paths"),
                 F.min("enriched_at").alias("first_call"),
                 F.max("enriched_at").alias("last_call"),
                 F.array_sort(F.collect_set("method")).alias("methods")))


def top_users_per_day(enriched: DataFrame, k: int = 10) -> DataFrame:
    counts = enriched.groupBy(day(F.col("enriched_at")).alias("day"), "user_id").agg(_count().alias("calls"))
    w = Window.partitionBy("day").orderBy(F.col("calls").desc(), F.col("user_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", "rank", "user_id", "calls"))


def calls_by_role_hour(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(hour(F.col("enriched_at")).alias("hour"), "role", "api_version")
            .agg(_count().alias("calls"), F.count_distinct("user_id").alias("users")))


def version_usage_by_user(enriched: DataFrame) -> DataFrame:
    v1 = F.col("api_version") == "api-v1"
    return (enriched.groupBy("user_id")
            .agg(F.count(F.when(v1, True)).alias("v1_calls"),
                 F.count(F.when(F.col("api_version") == "api-v2", True)).alias("v2_calls"),
                 F.max(F.when(v1, F.col("enriched_at"))).alias("last_v1_call"))
            .select("user_id", "v1_calls", "v2_calls",
                    (F.col("v1_calls") / (F.col("v1_calls") + F.col("v2_calls"))).alias("v1_share"),
                    "last_v1_call"))


def frame_error_summary(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("error").isNotNull())
            .groupBy("topic", "error")
            .agg(_count().alias("frames"), F.min("call_time").alias("first_seen"),
                 F.max("call_time").alias("last_seen")))


def route_outcome_counts(routed_all: DataFrame) -> DataFrame:
    """Messages per (topic, hour, outcome); `routed_all` holds every decoded message, valid or not."""
    outcome = F.when(F.col("error").isNotNull(), F.lit("rejected")).otherwise(F.col("status"))
    return (routed_all.groupBy("topic", hour(F.col("call_time")).alias("hour"), outcome.alias("outcome"))
            .agg(_count().alias("messages")))


def unknown_user_report(unmatched: DataFrame, uploaded_ids: DataFrame) -> DataFrame:
    report = unmatched.groupBy("user_id").agg(
        _count().alias("calls"), F.min("call_time").alias("first_call"),
        F.max("call_time").alias("last_call"), F.count_distinct("api_version").alias("versions"))
    up = uploaded_ids.select("user_id").distinct().withColumn("uploaded", F.lit(True))
    return (report.join(sized(up), "user_id", "left")
            .select("user_id", "calls", "first_call", "last_call", "versions",
                    F.coalesce("uploaded", F.lit(False)).alias("uploaded")))


def directory_failure_impact(failed: DataFrame) -> DataFrame:
    return (failed.groupBy("user_id", F.col("failure").alias("error"))
            .agg(_count().alias("calls"), F.min("call_time").alias("first_call"),
                 F.max("call_time").alias("last_call")))


def stale_enrichment(parsed_valid: DataFrame, users: DataFrame) -> DataFrame:
    """Enriched messages whose embedded user differs from the current directory entry, field by field."""
    cur = users.select("user_id", *[F.col(c).alias(f"_cur_{c}") for c in ("name", "email", "role")])
    changed = F.array_compact(F.array(*[
        F.when(F.col(c) != F.col(f"_cur_{c}"), F.lit(c)) for c in ("name", "email", "role")]))
    return (parsed_valid.join(sized(cur), "user_id")
            .select("topic", "partition", "offset", "user_id", changed.alias("changed"))
            .where(F.size("changed") > 0))


def enriched_error_summary(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("error").isNotNull())
            .groupBy(hour(F.col("timestamp")).alias("hour"), "error")
            .agg(_count().alias("messages")))


def arrival_delay_stats(parsed_valid: DataFrame) -> DataFrame:
    """Per hour of enrichment: messages and the exact lower p50/p99 and max of arrival delay in ms."""
    delay = (F.unix_millis("timestamp") - F.unix_millis("enriched_at")).alias("delay_ms")
    return (parsed_valid.select(hour(F.col("enriched_at")).alias("hour"), delay)
            .groupBy("hour")
            .agg(_count().alias("messages"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_ms)").cast("long").alias("p50_ms"),
                 F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY delay_ms)").cast("long").alias("p99_ms"),
                 F.max("delay_ms").alias("max_ms")))


def window_call_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of calls per user-window, by hour of window start."""
    q = F.percentile_approx("calls", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy(hour(F.col("window_start")).alias("hour"))
            .agg(_count().alias("windows"), q.alias("_q"))
            .select("hour", "windows", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))
