"""What a limit on each user's calls would have refused."""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callwire.functions.timecols import MICROS_PER_SECOND
from callwire.operators.history import session_starts
from callwire.schemas import MESSAGE_KEY

JUDGED = "topic string, partition int, offset bigint, user_id string, call_time timestamp, refused boolean"


def judge_calls(calls: DataFrame, limit: int = 5, period_seconds: int = 30) -> DataFrame:
    """Each call with `refused`: whether `limit` allowed calls of its user are less than `period_seconds` older.

    Calls are judged in order of time, ties by topic, partition and offset. Refused calls don't count.
    A user who was quiet for longer than the period starts afresh, so each stretch of activity is
    judged on its own, wherever it runs. A stretch is read in order and only its last allowed
    calls are remembered, however many calls it has.
    """
    period = period_seconds * MICROS_PER_SECOND
    at = F.unix_micros("call_time")
    calls = calls.select(*MESSAGE_KEY, "user_id", "call_time", F.floor(at / period).alias("_slot"))
    slots = calls.groupBy("user_id", "_slot").agg(F.min(at).alias("_first"), F.max(at).alias("_last"))

    def judge(batches):
        stretch, allowed = None, deque(maxlen=limit)
        for batch in batches:
            times = np.asarray(batch.column("call_time").cast(pa.int64())).tolist()
            refused = np.zeros(len(times), bool)
            for i, (user, start, time) in enumerate(zip(
                    batch.column("user_id").to_pylist(), batch.column("_session").to_pylist(), times)):
                if (user, start) != stretch:
                    stretch = user, start
                    allowed.clear()
                if len(allowed) == limit and time - allowed[0] < period:
                    refused[i] = True
                else:
                    allowed.append(time)
            kept = [*MESSAGE_KEY, "user_id", "call_time"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(refused)], [*kept, "refused"])

    return (calls.join(session_starts(slots, period), ["user_id", "_slot"])
            .repartition("user_id", "_session")
            .sortWithinPartitions("user_id", "_session", "call_time", *MESSAGE_KEY)
            .mapInArrow(judge, JUDGED))
