"""Attach directory users to decoded calls and route each call to one outcome.

The directory is a dimension: it is broadcast when a measured size check
allows (see `callwire.plans.lookup`), otherwise joined by shuffle with
adaptive skew splitting for hot user ids.
"""

from pyspark.sql import DataFrame, functions as F

from callwire.functions import text
from callwire.functions.timecols import to_millis
from callwire.plans.lookup import lookup_join
from callwire.schemas import MESSAGE_KEY

CALL_COLUMNS = [*MESSAGE_KEY, "api_version", "user_id", "method", "path"]
ENRICHED_COLUMNS = [*CALL_COLUMNS, "name", "email", "role", "enriched_at"]


def route(calls: DataFrame, entries: DataFrame) -> DataFrame:
    """Every call with its outcome: 'enriched', 'failure' (entry in error) or 'no_user'.

    `failure` holds the entry's error code for failures. The directory
    columns and `enriched_at`, the call time truncated to milliseconds (the
    replay clock), are carried along. Rejected frames may be passed too: they
    have no user id, and get a per-message join key that matches no entry, so
    they never pile up on one reducer when the join is a shuffle join.
    """
    dim = entries.select(F.col("user_id").alias("_key"), F.col("name"), F.col("email"), F.col("role"),
                         F.col("error").alias("failure"), F.lit(True).alias("_entry"))
    key = F.coalesce(F.col("user_id"), F.concat_ws(":", F.lit("~no-id"), "topic", "partition", "offset"))
    status = (F.when(F.col("_entry").isNull(), F.lit("no_user"))
              .when(F.col("failure").isNotNull(), F.lit("failure"))
              .otherwise(F.lit("enriched")))
    return (lookup_join(calls.withColumn("_key", key), dim, "_key", "left", salt_by=MESSAGE_KEY)
            .withColumn("status", status)
            .withColumn("enriched_at", to_millis(F.col("call_time")))
            .drop("_entry", "_key"))


def enriched(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("status") == "enriched").select(*ENRICHED_COLUMNS)


def unmatched(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("status") == "no_user").select(*CALL_COLUMNS, "call_time")


def failures(routed: DataFrame) -> DataFrame:
    """Side output: calls whose directory entry cannot be read, with the reason."""
    return routed.where(F.col("status") == "failure").select(*CALL_COLUMNS, "call_time", "failure")


def keep_unmatched(routed: DataFrame) -> DataFrame:
    """Enriched calls plus calls with no directory user (null user columns); failures are left out."""
    return routed.where(F.col("status").isin("enriched", "no_user")).select(*ENRICHED_COLUMNS)


def enrich(calls: DataFrame, entries: DataFrame) -> DataFrame:
    return enriched(route(calls, entries))


def filter_role(enriched_calls: DataFrame, roles=("User",)) -> DataFrame:
    """Enriched calls whose user role is one of `roles`, matched exactly."""
    return enriched_calls.where(F.col("role").isin(*roles))


def tap_lines(calls: DataFrame) -> DataFrame:
    """The enricher's log line for each decoded call."""
    c = F.col
    return calls.select(*MESSAGE_KEY, text.tap_line(c("key"), c("api_version"), c("user_id"),
                                                   c("method"), c("path")).alias("line"))
