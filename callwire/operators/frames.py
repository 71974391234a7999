"""Binary call frames: decode, quarantine, encode."""

from pyspark.sql import DataFrame, functions as F

from callwire.functions import frames as fr
from callwire.plans.spread import spread
from callwire.schemas import MESSAGE_KEY


def decode(raw: DataFrame, *keep: str) -> DataFrame:
    """Decode every message of a raw topic dump, one row per row (no de-duplication).

    Output: topic, partition, offset, api_version (the topic name), user_id,
    method, path, call_time (message timestamp), error, plus the message key,
    the raw value and the raw path bytes for side outputs. Rows with an error
    carry null user_id, method and path. Paths are decoded as UTF-8 with each
    invalid sequence replaced, runs of U+FFFD collapsed into one. Columns named in `keep` are passed on.
    """
    value = F.col("value")
    staged = (raw.withColumn("_m", fr.method_hex(value))
              .withColumn("error", fr.frame_error(value, F.col("_m"))))
    ok = F.col("error").isNull()
    return staged.select(
        *MESSAGE_KEY,
        F.col("topic").alias("api_version"),
        F.when(ok, fr.uuid_from_bytes(value)).alias("user_id"),
        F.when(ok, fr.method_name(F.col("_m"))).alias("method"),
        F.when(ok, fr.utf8_text(fr.path_bytes(value))).alias("path"),
        F.col("timestamp").alias("call_time"),
        "error",
        "key",
        "value",
        F.when(ok, fr.path_bytes(value)).alias("path_bytes"),
        *keep,
    )


RAW_COLUMNS = [*MESSAGE_KEY, "timestamp", "key", "value"]


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of a raw dump.

    Overlapping dumps repeat a message as identical rows, so the copies are
    dropped with a hash aggregate over the raw columns, after one hash
    shuffle on the message key. The shuffle carries compact raw bytes, the
    aggregate needs no further exchange (the key partitioning clusters every
    copy together), and decoding afterwards runs spread over all shuffle
    partitions however the input files are split. The key is near-unique, so
    partitions stay balanced even when one user or topic partition is hot.
    """
    return spread(raw.select(*RAW_COLUMNS), *MESSAGE_KEY).distinct()


def distinct_calls(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per message, with its position and only `columns`.

    For jobs that need little of a message: it is decoded where it is read, and the shuffle that
    drops the copies carries the few columns instead of the raw value.
    """
    return rows.select(*MESSAGE_KEY, *columns).distinct()


def fail_on_error(df: DataFrame, what: str) -> DataFrame:
    """Make the job fail at the first row with an error, naming the message and the reason."""
    message = F.concat(F.lit(f"bad {what} "), F.concat_ws(":", *MESSAGE_KEY), F.lit(": "), F.col("error"))
    return df.withColumn("error", F.when(F.col("error").isNotNull(), F.raise_error(message)).otherwise(F.col("error")))


def decode_frames(raw: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Decoded frames, one row per message.

    With on_error='quarantine' bad frames stay, flagged by `error` (see
    `rejected_frames`); with on_error='fail' the first bad frame fails the job.
    """
    decoded = decode(distinct_messages(raw))
    return fail_on_error(decoded, "frame") if on_error == "fail" else decoded


def valid_calls(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull())


def rejected_frames(decoded: DataFrame) -> DataFrame:
    """Quarantine: frames that failed a check, with their error code and raw value."""
    return decoded.where(F.col("error").isNotNull()).select(*MESSAGE_KEY, "call_time", "error", "key", "value")


def encode_frames(calls: DataFrame) -> DataFrame:
    """Turn typed calls back into (topic, partition, offset, value) frames for replay."""
    return calls.select(
        F.col("api_version").alias("topic"), "partition", "offset",
        fr.encode_frame(F.col("user_id"), F.col("method"), F.col("path")).alias("value"),
    )
