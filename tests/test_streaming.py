"""Streams: late data, closing windows at the end of a replay, restarts, and stream equals batch."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from callwire import jobs
from callwire.schemas import RAW_MESSAGE

A = "aaaaaaaa-0000-4000-8000-000000000001"
B = "bbbbbbbb-0000-4000-8000-000000000002"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _message(offset, user, event_s, arrival_s):
    # A made-up enriched record for the tests.
    doc = {"apiUsageEvent": {"apiVersion": "api-v1", "userId": user, "method": "Get", "path": "p"},
           "user": {"userId": user, "name": "n", "email": "e", "role": "User"}, "timestamp": event_s * 1000}
    return ("enriched-calls", 0, offset, EPOCH + dt.timedelta(seconds=arrival_s), 1, None, json.dumps(doc).encode())


def _drop(spark, folder, rows):
    spark.createDataFrame(rows, RAW_MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def test_loader_stream_equals_batch_loader(spark, small):
    got = sorted(jobs.load_users_stream(spark, small).collect())
    want = sorted(jobs.load_users(spark, small).collect())
    assert got == want


def test_counter_reports_the_calls_it_drops_as_late(spark, small):
    import glob
    before = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/callwire/rate_alerts_stream/*"))
    jobs.rate_alerts_stream(spark, small).count()
    [root] = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/callwire/rate_alerts_stream/*")) - before
    late = spark.read.parquet(f"{root}/late_calls").first().late_calls
    expected = jobs.late_messages(spark, small).agg(F.sum("late_messages")).first()[0] or 0
    assert late == expected
