"""Jobs over the dumped tables: each takes (spark, base_dir) and returns a DataFrame.

`base_dir` holds one Parquet table per name (api_frames, enriched_messages,
user_store, user_uploads, consumer_commits). Jobs that must write (directory
loads, backfills) write under the shared `spark.checkpoint.dir` and return
what they read back.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from callwire.functions.timecols import MICROS_PER_SECOND, hour, window_end, window_start
from callwire.operators import directory as dr
from callwire.operators import enrich as en
from callwire.operators import enriched as ej
from callwire.operators import frames as fm
from callwire.operators import rates as rt
from callwire.operators import topiclog as tl
from callwire.operators import usage as us
from callwire.plans.lookup import sized
from callwire.schemas import API_TOPICS, CSV_HEADER, MESSAGE_KEY, ROLES, THRESHOLD, USER, WINDOW_SECONDS
from callwire.sources import sinks
from callwire.sources import tables as tb

LATENESS_SECONDS = 10


# ------------------------------------------------------------ building blocks

def decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message of the API topics, decoded and de-duplicated."""
    return fm.decode_frames(tb.read_frames(spark, base_dir))


def calls(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The valid calls, one row per message; with `columns`, only its position and these are shuffled."""
    if columns:
        return fm.distinct_calls(call_rows(spark, base_dir), *columns)
    return fm.valid_calls(decoded(spark, base_dir))


def call_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid calls as dumped, copies included, for results that copies do not change."""
    return fm.valid_calls(fm.decode(tb.read_frames(spark, base_dir)))


def entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return dr.users_from_kv(tb.read_user_store(spark, base_dir))


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return dr.valid_users(entries(spark, base_dir))


def routed(spark: SparkSession, base_dir: str) -> DataFrame:
    return en.route(calls(spark, base_dir), entries(spark, base_dir))


def enriched_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return en.enriched(routed(spark, base_dir))


def upload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return dr.read_users_csv(tb.read_uploads(spark, base_dir))


def parsed(spark: SparkSession, base_dir: str, keep_unmatched: bool = False) -> DataFrame:
    return ej.enriched_from_json(tb.read_enriched(spark, base_dir), keep_unmatched)


def parsed_valid(spark: SparkSession, base_dir: str, keep_unmatched: bool = False) -> DataFrame:
    return ej.valid(parsed(spark, base_dir, keep_unmatched))


def enriched_columns(spark: SparkSession, base_dir: str, *columns: str, keep_unmatched: bool = False) -> DataFrame:
    """Valid enriched calls, one row per message, parsed where they are read and cut to `columns`."""
    rows = ej.valid(ej.parse(tb.read_enriched(spark, base_dir), keep_unmatched))
    return fm.distinct_calls(rows, *columns)


def window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.window_counts(enriched_columns(spark, base_dir, "user_id", "enriched_at"), "enriched_at")


def _roles_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(r,) for r in ROLES], "role string")


# ------------------------------------------------------------ frame codec

def decode_frames(spark, base_dir, quarantine: str | None = None):
    """Decode both API topics into typed calls; bad frames carry an error code and null fields.

    With `quarantine`, frames that fail a check are also appended there with
    their error code and raw value.
    """
    frames = decoded(spark, base_dir)
    if quarantine:
        sinks.append_new(fm.rejected_frames(frames), quarantine, MESSAGE_KEY)
    return frames.select(*MESSAGE_KEY, "api_version", "user_id", "method", "path", "call_time", "error")


def encode_frames(spark, base_dir):
    """Re-encode decoded calls as binary frames, one per call, for replay or backfill."""
    return fm.encode_frames(calls(spark, base_dir))


def frame_error_summary(spark, base_dir):
    """Rejected frames per topic and error code, with first and last seen times."""
    return us.frame_error_summary(decoded(spark, base_dir))


def tap_events(spark, base_dir):
    """The enricher's 'Original message' log line for every decoded call."""
    return en.tap_lines(calls(spark, base_dir))


# ------------------------------------------------------------ enriched topic codec

def enriched_from_json(spark, base_dir, quarantine: str | None = None):
    """Typed rows of the enriched topic with an error code for unreadable or out-of-domain records.

    With `quarantine`, invalid messages are also appended there with their
    error code and raw text.
    """
    rows = parsed(spark, base_dir)
    if quarantine:
        sinks.append_new(ej.invalid(rows), quarantine, MESSAGE_KEY)
    return rows.select(*MESSAGE_KEY, *ej.TYPED_COLUMNS, "error")


def enriched_to_json(spark, base_dir):
    """Serialize valid typed enriched rows back to the topic's JSON value format."""
    return ej.enriched_to_json(parsed_valid(spark, base_dir))


def user_key_name(spark, base_dir):
    """Event user id and attached user name ('Unknown' without a user) of each enriched call."""
    return ej.user_key_name(enriched_columns(
        spark, base_dir, "user_id", "user_user_id", "name", "enriched_at", keep_unmatched=True))


def tail_enriched(spark, base_dir):
    """The client's readable line for every message of the enriched topic."""
    return ej.client_lines(parsed(spark, base_dir, keep_unmatched=True))


def enriched_error_summary(spark, base_dir):
    """Invalid enriched messages by error code and hour of arrival."""
    bad = ej.invalid(ej.parse(tb.read_enriched(spark, base_dir)))
    return us.enriched_error_summary(fm.distinct_calls(bad, "timestamp", "error"))


def arrival_delay_stats(spark, base_dir):
    """Hourly distribution of the delay between enrichment and arrival in the topic."""
    return us.arrival_delay_stats(enriched_columns(
        spark, base_dir, "timestamp", "enriched_at", keep_unmatched=True))


# ------------------------------------------------------------ directory

def users_from_kv(spark, base_dir):
    """The store dump read as the user directory, entries that cannot be read flagged."""
    return entries(spark, base_dir)


def users_to_kv(spark, base_dir):
    """The valid directory as store rows."""
    return dr.users_to_kv(users(spark, base_dir))


def users_to_csv(spark, base_dir):
    """The valid directory as upload-format CSV lines; also written as files with a header."""
    lines = dr.users_to_csv(users(spark, base_dir))
    folder = sinks.run_folder(spark, "users_to_csv")
    sinks.write_csv_files(lines, folder, header=CSV_HEADER)
    return lines


def directory_quality(spark, base_dir):
    """Store keys by kind and status."""
    return dr.directory_quality(tb.read_user_store(spark, base_dir))


def read_users_csv(spark, base_dir):
    """Typed upload lines with an error code per bad line."""
    return upload_lines(spark, base_dir).select(
        "upload_file", "line_no", "user_id", "name", "email", "role", "error")


def upload_file_status(spark, base_dir):
    """Whether each upload file loads under the one-bad-line-rejects-the-file rule."""
    return dr.file_status(tb.read_uploads(spark, base_dir))


def insert_if_absent(spark, base_dir, quarantine: str | None = None):
    """Directory after merging every valid upload line; stored users win, then the first line.

    With `quarantine`, bad upload lines are also appended there with their error code and text.
    """
    lines = upload_lines(spark, base_dir)
    if quarantine:
        bad = lines.where(F.col("error").isNotNull()).select("upload_file", "line_no", "error", "line")
        sinks.append_new(bad, quarantine, ["upload_file", "line_no"])
    return dr.insert_if_absent(dr.valid_lines(lines), entries(spark, base_dir))


def load_report(spark, base_dir):
    """Each valid upload line labelled uploaded or already_exists."""
    return dr.load_report(dr.valid_lines(upload_lines(spark, base_dir)), entries(spark, base_dir))


def load_users(spark, base_dir, table: str | None = None, rejected: str | None = None):
    """The loader: accepted files merge into the directory, a file with any bad line loads nothing.

    With `table`, the users it adds are appended to that directory table
    (a rerun over the same files adds nothing); with `rejected`, each
    rejected file is reported there with its first bad line and reason.
    """
    lines = upload_lines(spark, base_dir)
    merged = dr.load_users(lines, entries(spark, base_dir))
    if rejected:
        report = dr.file_status(tb.read_uploads(spark, base_dir)).where(~F.col("accepted"))
        sinks.append_new(report, rejected, ["upload_file"])
    if table:
        added = merged.where(F.col("source") == "upload").select(*dr.USER_COLUMNS)
        batch = hashlib.sha1(tb.table_path(base_dir, "user_uploads").encode()).hexdigest()[:16]
        sinks.append_users(spark, table, added, batch)
    return merged


def upload_file_additions(spark, base_dir):
    """Per upload file, whether the loader accepts it and how many users it adds to the directory."""
    return dr.file_additions(tb.read_uploads(spark, base_dir), entries(spark, base_dir))


def upload_conflicts(spark, base_dir):
    """User ids whose uploaded details disagree with each other or with the store."""
    return dr.upload_conflicts(upload_lines(spark, base_dir), entries(spark, base_dir))


def directory_role_counts(spark, base_dir):
    """Directory users per role after merging the uploads."""
    return dr.role_counts(insert_if_absent(spark, base_dir), _roles_frame(spark))


def read_directory(spark, base_dir, ids: DataFrame | None = None):
    """Stored users for a set of ids, by default every id that calls; a store never written has none."""
    if ids is None:
        ids = call_rows(spark, base_dir).select("user_id").distinct()
    try:
        stored = users(spark, base_dir)
    except AnalysisException as error:
        sinks.ignore_missing(error)
        stored = spark.createDataFrame([], USER)
    return dr.lookup_users(stored, ids)


def write_directory(spark, base_dir, table: str | None = None):
    """Append the users the uploads add to a directory table and read the directory back."""
    merged = insert_if_absent(spark, base_dir)
    new_users = merged.where(F.col("source") == "upload").select(*dr.USER_COLUMNS)
    table = table or sinks.run_folder(spark, "directory")
    batch = hashlib.sha1(tb.table_path(base_dir, "user_uploads").encode()).hexdigest()[:16]
    sinks.append_users(spark, table, new_users, batch)
    return users(spark, base_dir).unionByName(sinks.read_appended_users(spark, table))


def directory_failure_impact(spark, base_dir):
    """Per unreadable directory entry, the calls that failed because of it."""
    return us.directory_failure_impact(en.failures(routed(spark, base_dir)))


# ------------------------------------------------------------ enrichment

def enrich_events(spark, base_dir):
    """Each decoded call joined to its valid directory user, stamped with the replay clock."""
    return enriched_calls(spark, base_dir)


def unmatched_events(spark, base_dir):
    """Decoded calls whose user id has no directory key at all."""
    return en.unmatched(routed(spark, base_dir))


def route_events(spark, base_dir):
    """Exactly one outcome per decoded call: enriched, no_user or failure."""
    return routed(spark, base_dir).select(*MESSAGE_KEY, "user_id", "status", "failure")


def enrich_keep_unmatched(spark, base_dir):
    """Enriched calls plus calls with no directory user, with null user columns."""
    return en.keep_unmatched(routed(spark, base_dir))


def filter_role(spark, base_dir, roles=("User",)):
    """Enriched calls whose user holds one of the roles."""
    return en.filter_role(enriched_calls(spark, base_dir), roles)


def route_outcome_counts(spark, base_dir):
    """Hourly reconciliation of all frames into rejected, enriched, no_user and failure."""
    every = en.route(decoded(spark, base_dir), entries(spark, base_dir))
    return us.route_outcome_counts(every)


def unknown_user_report(spark, base_dir):
    """Callers without a directory entry, their traffic, and whether an upload names them."""
    uploaded = dr.valid_lines(upload_lines(spark, base_dir)).select("user_id")
    return us.unknown_user_report(en.unmatched(routed(spark, base_dir)), uploaded)


def stale_enrichment(spark, base_dir):
    """Enriched messages whose embedded user details differ from the directory now."""
    return us.stale_enrichment(parsed_valid(spark, base_dir), users(spark, base_dir))


def enrich_backfill(spark, base_dir, folder: str | None = None):
    """Enrich the whole frame table and write the enriched topic's JSON values to a folder."""
    rows = enriched_calls(spark, base_dir)
    c = F.col
    values = rows.select(*MESSAGE_KEY, ej.to_json_value(
        c("api_version"), c("user_id"), c("method"), c("path"),
        c("user_id"), c("name"), c("email"), c("role"), c("enriched_at")).alias("value"))
    folder = folder or sinks.run_folder(spark, "enrich_backfill")
    sinks.write_values(values, folder)
    return spark.read.parquet(folder)


def reprocess_unmatched(spark, base_dir, table: str | None = None):
    """After the loader has written the uploads to a directory table, enrich again the calls that found no user.

    The load is appended to `table` (a fresh folder under the shared root by
    default) and committed before the earlier misses are joined to the
    directory read back from it.
    """
    table = table or sinks.run_folder(spark, "directory")
    load_users(spark, base_dir, table=table)
    loaded = sinks.read_appended_users(spark, table)
    missed = en.unmatched(routed(spark, base_dir))
    return (missed.join(loaded, "user_id")
            .select(*MESSAGE_KEY, "user_id", "name", "email", "role",
                    F.timestamp_millis(F.unix_millis("call_time")).alias("enriched_at")))


def resume_enrichment(spark, base_dir, group_id: str = "api-enricher", commits: str | None = None,
                      outcomes: str | None = None):
    """Process the messages after an enricher's committed offsets, then commit the new ones.

    The resume point of a partition is the next_offset of the group's latest
    commit (even one that moved backwards), in the dump or in `commits`; a
    partition without one starts from its smallest offset. The outcome of
    each message is appended to `outcomes` before the end offsets (one past
    the last message) are appended to `commits`, in the commit table's
    layout. A run stopped in between processes its messages again and
    appends none twice; a run after a finished one processes nothing. Every
    partition of the API topics gets a row with the counts of this run. By
    default both tables are fresh folders under the shared root.
    """
    root = sinks.run_folder(spark, "resume_enrichment")
    commits, outcomes = commits or f"{root}/commits", outcomes or f"{root}/outcomes"
    known = tb.read_commits(spark, base_dir).unionByName(sinks.read_appended_commits(spark, commits))
    raw = tb.read_frames(spark, base_dir)
    parts = raw.groupBy("topic", "partition").agg(
        F.min("offset").alias("_smallest"), (F.max("offset") + 1).alias("next_offset"))
    # Stored, as this run's own commit must not move the points it started from.
    points = sinks.stored(
        parts.join(tl.resume_points(known, group_id), ["topic", "partition"], "left")
        .select("topic", "partition", F.coalesce("resume_offset", "_smallest").alias("resume_offset"), "next_offset"),
        f"{root}/points")

    def after_resume_point(messages):
        return (messages.join(points, ["topic", "partition"])
                .where(F.col("offset") >= F.col("resume_offset")).drop("resume_offset", "next_offset"))

    every = en.route(fm.decode_frames(after_resume_point(raw)), entries(spark, base_dir))
    outcome = F.when(F.col("error").isNotNull(), F.lit("rejected")).otherwise(F.col("status"))
    written = every.select(*en.CALL_COLUMNS, "name", "email", "role", "enriched_at", "failure", "error",
                           outcome.alias("outcome"))
    sinks.append_new(written, outcomes, MESSAGE_KEY)
    ends = (points.where(F.col("next_offset") > F.col("resume_offset"))
            .select(F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset",
                    F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata")))
    sinks.append_new(ends, commits, ["group_id", "topic", "partition", "next_offset"])

    names = ("enriched", "no_user", "failure", "rejected")
    counts = (after_resume_point(spark.read.schema(written.schema).parquet(outcomes))
              .groupBy("topic", "partition")
              .agg(F.count(F.lit(1)).alias("messages"),
                   *[F.count(F.when(F.col("outcome") == o, True)).alias(o) for o in names]))
    return (points.join(counts, ["topic", "partition"], "left")
            .select("topic", "partition", "resume_offset",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("messages", *names)]))


# ------------------------------------------------------------ usage reports

def distinct_users_per_hour(spark, base_dir):
    """Exact distinct callers and calls per API version and hour."""
    return us.distinct_users_per_hour(calls(spark, base_dir, "api_version", "user_id", "call_time"))


def approx_distinct_users_per_hour(spark, base_dir):
    """HyperLogLog estimate of distinct callers per API version and hour."""
    return us.approx_distinct_users_per_hour(call_rows(spark, base_dir))


def method_path_usage(spark, base_dir):
    """Calls and distinct users per API version, method and path."""
    return us.method_path_usage(calls(spark, base_dir))


def top_paths_per_hour(spark, base_dir):
    """The five most requested paths per hour and API version."""
    return us.top_paths_per_hour(calls(spark, base_dir))


def user_call_totals(spark, base_dir):
    """Calls per user id over both versions, known to the directory or not."""
    return us.user_call_totals(calls(spark, base_dir, "api_version", "user_id"), users(spark, base_dir))


def path_anomalies(spark, base_dir):
    """Per user, calls with empty, undecodable or oversized paths."""
    return us.path_anomalies(calls(spark, base_dir))


def heavy_hitter_users(spark, base_dir):
    """Users making at least 1% of a day's decoded calls."""
    return us.heavy_hitters(calls(spark, base_dir, "user_id", "call_time"))


def new_users_per_day(spark, base_dir):
    """First-time callers per day and how many of them the directory knows."""
    return us.new_users_per_day(call_rows(spark, base_dir), users(spark, base_dir))


def user_daily_activity(spark, base_dir):
    """Daily profile of every enriched user."""
    return us.user_daily_activity(enriched_calls(spark, base_dir))


def top_users_per_day(spark, base_dir):
    """The ten busiest enriched users of each day."""
    return us.top_users_per_day(enriched_calls(spark, base_dir))


def calls_by_role_hour(spark, base_dir):
    """Hourly enriched calls and users by role and API version."""
    return us.calls_by_role_hour(enriched_calls(spark, base_dir))


def version_usage_by_user(spark, base_dir):
    """Per user, enriched calls on api-v1 versus api-v2."""
    return us.version_usage_by_user(enriched_calls(spark, base_dir))


# ------------------------------------------------------------ rate alerts

def count_per_user(spark, base_dir):
    """Calls per user in every 30-second tumbling window of the enriched topic."""
    return window_counts(spark, base_dir)


def rate_alerts(spark, base_dir, threshold: int = THRESHOLD, seconds: int = WINDOW_SECONDS,
                time: str = "enrichment"):
    """Users with more than `threshold` calls in one tumbling window of the enriched topic.

    `time` picks the window time (see `operators.rates.assign_time`).
    """
    rows = enriched_columns(spark, base_dir, "user_id", "enriched_at", "timestamp")
    counts = rt.window_counts(rt.assign_time(rows, time), "ts", seconds)
    return rt.over_threshold(counts, threshold)


def rate_alerts_by_role(spark, base_dir, roles=("User",), threshold: int = THRESHOLD):
    """Rate alerts counting only calls whose carried user role is in `roles`."""
    rows = enriched_columns(spark, base_dir, "user_id", "enriched_at", "role").where(F.col("role").isin(*roles))
    return rt.over_threshold(rt.window_counts(rows, "enriched_at"), threshold)


def rate_alerts_read_time(spark, base_dir, threshold: int = THRESHOLD):
    """Rate alerts windowed by arrival in the enriched topic instead of enrichment time."""
    return rt.over_threshold(rt.window_counts(
        enriched_columns(spark, base_dir, "user_id", "timestamp"), "timestamp"), threshold)


def rate_alerts_with_unmatched(spark, base_dir, threshold: int = THRESHOLD):
    """Rate alerts that also count calls kept without a user."""
    rows = enriched_columns(spark, base_dir, "user_id", "user_user_id", "enriched_at", keep_unmatched=True)
    counts = rt.window_counts(rows, "enriched_at", extra={
        "unmatched": F.count(F.when(F.col("user_user_id").isNull(), True))})
    return rt.over_threshold(counts, threshold)


def frame_alerts(spark, base_dir, threshold: int = THRESHOLD, seconds: int = WINDOW_SECONDS):
    """End to end from raw frames: decode, enrich, count per window, alert."""
    return rt.over_threshold(rt.window_counts(enriched_calls(spark, base_dir), "enriched_at", seconds), threshold)


def write_alerts(spark, base_dir, folder: str | None = None):
    """Each rate alert as the counter's text line, written as text to `lines/`; returns the lines."""
    folder = folder or sinks.run_folder(spark, "write_alerts")
    lines = sinks.stored(rt.alert_lines(rate_alerts(spark, base_dir)), f"{folder}/alerts")
    sinks.write_lines(lines, f"{folder}/lines")
    return lines


def alert_episodes(spark, base_dir):
    """Back-to-back alert windows of a user merged into episodes."""
    return rt.alert_episodes(rate_alerts(spark, base_dir))


def alerts_with_user(spark, base_dir):
    """Rate alerts with the user's current directory details."""
    return rate_alerts(spark, base_dir).join(sized(users(spark, base_dir)), "user_id", "left").select(
        *rt.ALERT_COLUMNS, "name", "email", "role")


def alerts_per_hour(spark, base_dir):
    """Alert windows and alerting users per hour."""
    return rt.alerts_per_hour(rate_alerts(spark, base_dir))


def peak_window_per_user(spark, base_dir):
    """Each user's busiest window."""
    return rt.peak_windows(window_counts(spark, base_dir))


def user_baseline_alerts(spark, base_dir):
    """User-windows far above the user's own usual rate."""
    return rt.baseline_alerts(window_counts(spark, base_dir))


def approx_window_call_quantiles(spark, base_dir):
    """Approximate quantiles of calls per user-window, by hour."""
    return us.window_call_quantiles(window_counts(spark, base_dir))


def late_messages(spark, base_dir, lateness_seconds: int = LATENESS_SECONDS, seconds: int = WINDOW_SECONDS):
    """Messages a streaming counter drops as late (arrival at or after window end plus lateness), per hour."""
    rows = enriched_columns(spark, base_dir, "user_id", "enriched_at", "timestamp")
    start = window_start(F.col("enriched_at"), seconds)
    deadline = F.unix_micros(window_end(start, seconds)) + lateness_seconds * MICROS_PER_SECOND
    delay = (F.unix_micros("timestamp") - F.unix_micros("enriched_at")) / 1e6
    return (rows.where(F.unix_micros("timestamp") >= deadline)
            .groupBy(hour(start).alias("hour"))
            .agg(F.count(F.lit(1)).alias("late_messages"),
                 F.count_distinct("user_id").alias("users"),
                 F.max(delay).alias("max_delay_seconds")))


# ------------------------------------------------------------ topic logs

def _all_messages(spark, base_dir):
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    return (tb.read_messages(spark, base_dir, "api_frames").select(*cols)
            .unionByName(tb.read_enriched(spark, base_dir).select(*cols)))


def consumer_lag(spark, base_dir):
    """How far each consumer group's latest commit trails the end of each partition's log."""
    frames = tb.read_frames(spark, base_dir, API_TOPICS).select("topic", "partition", "offset")
    enriched = tb.read_enriched(spark, base_dir).select("topic", "partition", "offset")
    return tl.consumer_lag(tb.read_commits(spark, base_dir), frames.unionByName(enriched))


def offset_resets(spark, base_dir):
    """Commits that moved a group's offset backwards."""
    return tl.offset_resets(tb.read_commits(spark, base_dir))


def offset_gaps(spark, base_dir):
    """Offset ranges missing from the dumped logs."""
    return tl.offset_gaps(_all_messages(spark, base_dir))


def duplicate_messages(spark, base_dir):
    """Repeated rows and repeated payloads per topic."""
    return tl.duplicate_messages(_all_messages(spark, base_dir))


def out_of_order_frames(spark, base_dir):
    """Frames stamped much earlier than frames already in their partition."""
    return tl.out_of_order(tb.read_messages(spark, base_dir, "api_frames"))


def hourly_topic_volume(spark, base_dir):
    """Messages and payload bytes per topic and hour."""
    return tl.hourly_volume(_all_messages(spark, base_dir))


# ------------------------------------------------------------ streams over the dumped tables
#
# Each of these replays a dumped table through the streaming job, in a fresh
# run folder under the shared checkpoint root, and returns what the job's
# sink holds at the end.

def _stream_run(spark, job):
    root = sinks.run_folder(spark, job)
    return root, f"{root}/checkpoint"


def enrich_stream(spark, base_dir):
    """The enricher over api_frames read as a stream; returns the enriched rows it published."""
    from callwire.streaming import common, enricher
    root, checkpoint = _stream_run(spark, "enrich_stream")
    frames = common.table_stream(spark, base_dir, "api_frames")
    enricher.start_enricher(frames, entries(spark, base_dir), f"{root}/out", checkpoint)
    return enricher.published_calls(spark, f"{root}/out", "enriched").select(*en.ENRICHED_COLUMNS)


def stream_route_counts(spark, base_dir):
    """Running outcome totals per topic over api_frames read as a stream; the final totals."""
    from callwire.streaming import common, enricher
    root, checkpoint = _stream_run(spark, "stream_route_counts")
    frames = common.table_stream(spark, base_dir, "api_frames")
    enricher.start_route_totals(frames, entries(spark, base_dir), f"{root}/out", checkpoint)
    return enricher.latest_totals(spark, f"{root}/out").select("topic", "outcome", "messages")


def enrich_with_live_directory(spark, base_dir):
    """Enrichment that re-reads the directory every micro-batch, after the uploads were loaded into it."""
    from callwire.streaming import common, enricher
    root, checkpoint = _stream_run(spark, "enrich_with_live_directory")
    table = f"{root}/directory"
    stored = entries(spark, base_dir)
    added = load_users(spark, base_dir).where(F.col("source") == "upload").select(*dr.USER_COLUMNS)
    sinks.append_users(spark, table, added, "uploads")

    current_entries = enricher.LiveDirectory(spark, stored, table)

    frames = common.table_stream(spark, base_dir, "api_frames")
    enricher.start_enricher(frames, current_entries, f"{root}/out", checkpoint)
    return enricher.published_calls(spark, f"{root}/out", "enriched").select(*en.ENRICHED_COLUMNS)


def load_users_stream(spark, base_dir):
    """The loader over upload files arriving as a stream; the directory after every file was applied."""
    from callwire.schemas import USER_UPLOADS
    from callwire.streaming import common, loader
    root, checkpoint = _stream_run(spark, "load_users_stream")
    uploads = common.table_stream(spark, base_dir, "user_uploads", schema=USER_UPLOADS)
    stored = entries(spark, base_dir)
    loader.start_loader(spark, uploads, stored, root, checkpoint)
    return loader.loaded_directory(spark, stored, root)


def _replay_and_close(spark, base_dir, job, start, clock_value=None):
    """Replay enriched_messages through a windowed stream, then close its last windows with a clock row.

    The replay first drains the dump; only then is the clock row written and
    the query resumed from its checkpoint, so the clock cannot overtake any
    message however the replay is split into micro-batches.
    """
    from callwire.streaming import common
    root, checkpoint = _stream_run(spark, job)
    clock = f"{root}/clock"
    spark.createDataFrame([], common.RAW_MESSAGE).coalesce(1).write.mode("errorifexists").parquet(clock)
    source = (common.table_stream(spark, base_dir, "enriched_messages")
              .unionByName(common.clock_stream(spark, clock)))
    start(source, root, checkpoint)
    common.close_windows(spark, clock, value=clock_value)
    start(source, root, checkpoint)
    return root


def rate_alerts_stream(spark, base_dir, threshold: int = THRESHOLD, lateness_seconds: int = LATENESS_SECONDS):
    """The counter as a stream: windows close by arrival time, calls arriving too late are dropped.

    `alerts/` in the run folder has each alert and `lines/` its text line; `late_calls/` has the number of
    calls dropped as late.
    """
    from callwire.streaming import counter

    def start(source, root, checkpoint):
        counter.start_rate_alerts(source, root, checkpoint, threshold=threshold, lateness_seconds=lateness_seconds)

    root = _replay_and_close(spark, base_dir, "rate_alerts_stream", start)
    late = counter.call_ledger(spark, f"{root}/checkpoint").agg(F.coalesce(F.sum("late"), F.lit(0)).alias("late_calls"))
    late.write.mode("errorifexists").parquet(f"{root}/late_calls")
    return counter.read_alerts(spark, root)


def rate_alerts_event_watermark(spark, base_dir, threshold: int = THRESHOLD, delay: str = "0 seconds"):
    """Alerts from a stream whose watermark follows the largest enrichment time seen."""
    from callwire.streaming import common, counter

    def start(source, root, checkpoint):
        counter.start_event_time_alerts(source, f"{root}/alerts", checkpoint, threshold=threshold, delay=delay)

    # The clock row must be a valid record to move an enrichment-time watermark; its lone call never alerts.
    nobody = "00000000-0000-0000-0000-000000000000"
    end_ms = int(common.END_OF_REPLAY.timestamp() * 1000)
    clock_value = ('{"apiUsageEvent":{"apiVersion":"%s","userId":"%s","method":"Get","path":""},'
                   '"user":{"userId":"%s","name":"","email":"","role":"User"},"timestamp":%d}'
                   % (common.CLOCK_TOPIC, nobody, nobody, end_ms)).encode()
    root = _replay_and_close(spark, base_dir, "rate_alerts_event_watermark", start, clock_value)
    return spark.read.schema(counter.ALERTS).parquet(f"{root}/alerts")


def monitor_live(spark, base_dir, lateness_seconds: int = LATENESS_SECONDS):
    """From raw frames to rate alerts while both streams run; calls that reach the log too late don't count."""
    from callwire.streaming import common, monitor
    root, _ = _stream_run(spark, "monitor_live")
    partitions = tb.read_frames(spark, base_dir).select("topic", "partition").distinct().count()
    frames = common.table_stream(spark, base_dir, "api_frames")
    return monitor.replay_live(frames, entries(spark, base_dir), root, partitions, lateness_seconds)


def tail_enriched_stream(spark, base_dir):
    """The client over enriched_messages read as a stream; the lines it wrote."""
    from callwire.streaming import common, counter
    root, checkpoint = _stream_run(spark, "tail_enriched")
    counter.start_tail(common.table_stream(spark, base_dir, "enriched_messages"), root, checkpoint)
    return counter.read_tail(spark, root)
