"""A user holding a third of all calls: the shuffle-join fallback splits its partition, results unchanged."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callwire.operators import directory as dr
from callwire.operators import enrich as en
from callwire.operators import frames as fm
from callwire.operators import rates as rt
from callwire.schemas import RAW_MESSAGE, USER_STORE

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _uuid(i):
    return f"{i:08x}-0000-4000-8000-{i:012x}"


def _tables(spark, users=200, calls=30000):
    # Made-up users and frames for the test: user 0 makes a third of the calls.
    store = spark.createDataFrame(
        [(f"user:{{{_uuid(i)}}}", f'{{"userId":"{_uuid(i)}","name":"u{i}","email":"u{i}@x","role":"User"}}')
         for i in range(users)], USER_STORE)
    frames = (spark.range(calls)
              .withColumn("user", F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % users))
              .select(F.lit("api-v1").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                      F.timestamp_seconds(F.lit(int(T0.timestamp())) + F.col("id") % 3600).alias("timestamp"),
                      F.lit(0).alias("timestamp_type"), F.lit(None).cast("binary").alias("key"),
                      F.concat(F.unhex(F.regexp_replace(
                          F.format_string("%08x-0000-4000-8000-%012x", "user", "user"), "-", "")),
                               F.unhex(F.lit("01")), F.encode(F.lit("p"), "UTF-8")).alias("value")))
    return spark.createDataFrame(frames.collect(), RAW_MESSAGE), store


def test_hot_user_partition_is_split_and_results_match(spark):
    frames, store = _tables(spark)
    entries = dr.users_from_kv(store)
    calls = fm.valid_calls(fm.decode_frames(frames))
    broadcast_result = sorted(rt.window_counts(en.enrich(calls, entries), "enriched_at").collect())
    settings = {"callwire.broadcast.maxBytes": "0", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = en.enrich(calls, entries)
        counts = rt.window_counts(joined, "enriched_at")
        shuffled_result = sorted(counts.collect())
        plan = joined._jdf.queryExecution().executedPlan().toString()
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert shuffled_result == broadcast_result
    assert "SortMergeJoin" in plan
    assert "skew=true" in final
    assert sum(r.calls for r in broadcast_result) == 30000
