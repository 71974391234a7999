"""The enriched topic's JSON records: parse with checks, serialize, project."""

from pyspark.sql import DataFrame, functions as F

from callwire.functions import records as rec
from callwire.functions import text
from callwire.functions.timecols import from_epoch_millis
from callwire.operators.frames import distinct_messages, fail_on_error
from callwire.plans.once import evaluate_once
from callwire.schemas import MESSAGE_KEY, METHODS, ROLES

EVENT_FIELDS = ("apiVersion", "userId", "method", "path")
USER_FIELDS = ("userId", "name", "email", "role")

TYPED_COLUMNS = ("api_version", "user_id", "method", "path", "user_user_id", "name", "email", "role", "enriched_at")


def parse(raw: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Parse every message, one row per row, with the first failing check as `error`.

    Checks in order: malformed_json (not a JSON object), missing_field (a
    required field missing, null or not of its kind), bad_uuid, unknown_method,
    unknown_role. With keep_unmatched a null or missing `user` is valid and
    leaves the user columns null. Typed columns are null when error is set.
    Also returns the broker `timestamp`, the message `key`, `value` and `value_text`.
    The document is parsed once per row (see `callwire.plans.once`).
    """
    obj = F.col("_obj")
    event_ok = rec.is_object(obj, "$.apiUsageEvent") & rec.all_true(
        rec.is_string(obj, f"$.apiUsageEvent.{f}") for f in EVENT_FIELDS)
    has_user = rec.is_object(obj, "$.user") & rec.all_true(
        rec.is_string(obj, f"$.user.{f}") for f in USER_FIELDS)
    user_missing = rec.is_absent_or_null(obj, "$.user")
    millis = rec.epoch_millis_at(obj, "$.timestamp")
    ev = {f: rec.string_at(obj, f"$.apiUsageEvent.{f}") for f in EVENT_FIELDS}
    us = {f: rec.string_at(obj, f"$.user.{f}") for f in USER_FIELDS}

    fields = {
        "_has_user": has_user,
        "_user_ok": (has_user | user_missing) if keep_unmatched else has_user,
        "_event_ok": event_ok,
        "_millis": millis,
        **{f"_ev_{k}": v for k, v in ev.items()},
        **{f"_us_{k}": v for k, v in us.items()},
    }
    keep = [*MESSAGE_KEY, "timestamp", "key", "value", "value_text", obj.isNull().alias("_malformed")]
    staged = raw.withColumn("value_text", F.make_valid_utf8(F.col("value").cast("string")))
    staged = staged.withColumn("_obj", rec.parse_object(F.col("value_text")))
    staged = evaluate_once(staged, keep, fields)

    c = F.col
    error = (F.when(c("_malformed"), F.lit("malformed_json"))
             .when(~(c("_event_ok") & c("_user_ok") & c("_millis").isNotNull()), F.lit("missing_field"))
             .when(~rec.is_uuid(c("_ev_userId")) | (c("_has_user") & ~rec.is_uuid(c("_us_userId"))), F.lit("bad_uuid"))
             .when(~c("_ev_method").isin(*METHODS), F.lit("unknown_method"))
             .when(c("_has_user") & ~c("_us_role").isin(*ROLES), F.lit("unknown_role")))
    staged = staged.withColumn("error", error)
    ok = c("error").isNull()
    user_ok = ok & c("_has_user")
    return staged.select(
        *MESSAGE_KEY, "timestamp", "key", "value", "value_text",
        F.when(ok, c("_ev_apiVersion")).alias("api_version"),
        F.when(ok, F.lower(c("_ev_userId"))).alias("user_id"),
        F.when(ok, c("_ev_method")).alias("method"),
        F.when(ok, c("_ev_path")).alias("path"),
        F.when(user_ok, F.lower(c("_us_userId"))).alias("user_user_id"),
        F.when(user_ok, c("_us_name")).alias("name"),
        F.when(user_ok, c("_us_email")).alias("email"),
        F.when(user_ok, c("_us_role")).alias("role"),
        F.when(ok, from_epoch_millis(c("_millis"))).alias("enriched_at"),
        "error",
    )


def enriched_from_json(raw: DataFrame, keep_unmatched: bool = False, on_error: str = "quarantine") -> DataFrame:
    """Typed enriched rows, one per message (repeated dump rows collapse).

    With on_error='fail' the first invalid message fails the job instead of
    being flagged.
    """
    rows = parse(distinct_messages(raw), keep_unmatched)
    return fail_on_error(rows, "enriched message") if on_error == "fail" else rows


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def invalid(parsed: DataFrame) -> DataFrame:
    """Quarantine: messages that failed a check, with the error code, raw text and original bytes."""
    return parsed.where(F.col("error").isNotNull()).select(*MESSAGE_KEY, "timestamp", "error", "value_text", "value")


def to_json_value(api_version, user_id, method, path, user_user_id, name, email, role, enriched_at):
    """JSON value of an enriched record, as the enricher publishes it (timestamp in epoch ms)."""
    return F.to_json(F.struct(
        F.struct(api_version.alias("apiVersion"), user_id.alias("userId"),
                 method.alias("method"), path.alias("path")).alias("apiUsageEvent"),
        F.struct(user_user_id.alias("userId"), name.alias("name"),
                 email.alias("email"), role.alias("role")).alias("user"),
        F.unix_millis(enriched_at).alias("timestamp"),
    ))


def refreshed_value():
    """JSON value of a call from its columns, with a null user where it has no role."""
    c = F.col
    user = F.struct(c("user_id").alias("userId"), "name", "email", "role")
    return F.to_json(F.struct(
        F.struct(c("api_version").alias("apiVersion"), c("user_id").alias("userId"), "method", "path")
        .alias("apiUsageEvent"),
        F.when(c("role").isNotNull(), user).alias("user"),
        F.unix_millis("enriched_at").alias("timestamp")), {"ignoreNullFields": "false"})


def enriched_to_json(typed: DataFrame) -> DataFrame:
    """Serialize typed enriched rows to (topic, partition, offset, value)."""
    c = F.col
    return typed.select(*MESSAGE_KEY, to_json_value(
        c("api_version"), c("user_id"), c("method"), c("path"),
        c("user_user_id"), c("name"), c("email"), c("role"), c("enriched_at")).alias("value"))


def user_key_name(parsed_valid: DataFrame) -> DataFrame:
    """Event user id and the attached user's name, or 'Unknown' when no user is attached."""
    return parsed_valid.select(
        *MESSAGE_KEY, "user_id",
        F.when(F.col("user_user_id").isNull(), F.lit("Unknown")).otherwise(F.col("name")).alias("name"),
        "enriched_at")


def client_lines(parsed: DataFrame, *columns: str) -> DataFrame:
    """The client's readable line for each message; invalid messages get their error instead. `columns` stay."""
    ok = F.col("error").isNull()
    line = text.client_line(F.col("key"), F.col("api_version"), F.col("user_id"), F.col("method"), F.col("path"))
    return parsed.select(*MESSAGE_KEY, F.when(ok, line).alias("line"), "error", *columns)
