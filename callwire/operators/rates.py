"""Per-user call counts in tumbling windows, threshold alerts and what is derived from them.

Counting is a hash aggregate on (user_id, window_start) with map-side
partial counts, so a hot user costs one partial row per map task and window,
not one row per call.
"""

from pyspark.sql import DataFrame, Window, functions as F

from callwire.functions import text
from callwire.functions.timecols import MICROS_PER_SECOND, hour, window_end, window_start
from callwire.schemas import THRESHOLD, WINDOW_SECONDS

ALERT_COLUMNS = ["window_start", "window_end", "user_id", "calls"]


TIME_COLUMNS = {"enrichment": "enriched_at", "arrival": "timestamp"}


def assign_time(calls: DataFrame, time: str = "enrichment") -> DataFrame:
    """Add `ts`, the time that places each call in a window.

    'enrichment' is the record's own timestamp (the default: replays and
    backlogs give the same windows), 'arrival' the broker timestamp of the
    enriched topic, and 'processing' the clock of the micro-batch that reads
    the call, which makes the windows depend on when the job runs.
    """
    if time == "processing":
        return calls.withColumn("ts", F.current_timestamp())
    return calls.withColumn("ts", F.col(TIME_COLUMNS[time]))


def window_counts(calls: DataFrame, time_col: str, seconds: int = WINDOW_SECONDS, extra=None) -> DataFrame:
    """One row per (user_id, window) with at least one call: window_start, window_end, user_id, calls.

    `extra` maps output names to further aggregate expressions.
    """
    extra = extra or {}
    aggs = [F.count(F.lit(1)).alias("calls")] + [e.alias(n) for n, e in extra.items()]
    return (calls
            .groupBy("user_id", window_start(F.col(time_col), seconds).alias("window_start"))
            .agg(*aggs)
            .withColumn("window_end", window_end(F.col("window_start"), seconds))
            .select(*ALERT_COLUMNS, *extra.keys()))


def over_threshold(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Counts strictly above the threshold."""
    return counts.where(F.col("calls") > threshold)


def alert_lines(alerts: DataFrame) -> DataFrame:
    """The counter's text line per alert."""
    return alerts.select("window_start", "user_id", text.alert_line(F.col("user_id"), F.col("calls")).alias("line"))


def alert_episodes(alerts: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Chain each user's back-to-back alert windows into episodes (gaps and islands).

    Windows are epoch-aligned, so a window's ordinal minus its rank within the
    user is constant along a run of adjacent windows and names the episode.
    """
    ordinal = F.floor(F.unix_micros("window_start") / (seconds * MICROS_PER_SECOND))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("window_start"))
    return (alerts
            .withColumn("_episode", ordinal - rank)
            .groupBy("user_id", "_episode")
            .agg(F.min("window_start").alias("episode_start"),
                 F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("windows"),
                 F.sum("calls").alias("calls"),
                 F.max("calls").alias("peak_calls"))
            .drop("_episode"))


def alerts_per_hour(alerts: DataFrame) -> DataFrame:
    return (alerts.groupBy(hour(F.col("window_start")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("user_id").alias("users"),
                 F.max("calls").alias("max_calls")))


def peak_windows(counts: DataFrame) -> DataFrame:
    """Per user: the largest window count, the earliest window reaching it, windows and total calls."""
    peak = F.max(F.struct(F.col("calls"), (-F.unix_micros("window_start")).alias("neg_start")))
    return (counts.groupBy("user_id")
            .agg(peak.alias("_peak"), F.count(F.lit(1)).alias("windows"), F.sum("calls").alias("calls"))
            .select("user_id", F.col("_peak.calls").alias("peak_calls"),
                    F.timestamp_micros(-F.col("_peak.neg_start")).alias("peak_window_start"),
                    "windows", "calls"))


def baseline_alerts(counts: DataFrame, min_windows: int = 10, sigmas: float = 3.0,
                    floor: int = THRESHOLD) -> DataFrame:
    """User-windows above max(floor, mean + sigmas * population stddev) of the user's own windows."""
    stats = (counts.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("calls").alias("_m"), F.stddev_pop("calls").alias("_s"))
             .where(F.col("_n") >= min_windows)
             .select("user_id", (F.col("_m") + sigmas * F.col("_s")).alias("baseline")))
    return (counts.join(stats, "user_id")
            .where(F.col("calls") > F.greatest(F.lit(float(floor)), F.col("baseline")))
            .select("window_start", "user_id", "calls", "baseline"))
