"""Where consumers and lookups go on, or begin with nothing."""

import datetime as dt
import json

from callwire import jobs
from callwire.operators.topiclog import starting_offsets
from callwire.schemas import CONSUMER_COMMITS, RAW_MESSAGE

AT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_starting_offsets_follow_the_latest_commits(spark):
    rows = [("g", "a", 0, 10, 1), ("g", "a", 0, 7, 2), ("g", "b", 1, 5, 1), ("other", "a", 1, 99, 9), ("g", "c", 0, 3, 1)]
    commits = spark.createDataFrame([(g, t, p, n, AT + dt.timedelta(seconds=s), None) for g, t, p, n, s in rows], CONSUMER_COMMITS)
    assert json.loads(starting_offsets(commits, "g", {"a": 2, "b": 2})) == {"a": {"0": 7, "1": -2}, "b": {"0": -2, "1": 5}}


def test_a_store_never_written_reads_as_empty(spark, scratch):
    frame = ("api-v1", 0, 1, AT, 0, None, bytes(16) + b"\x01/")
    spark.createDataFrame([frame], RAW_MESSAGE).write.parquet(f"{scratch}/api_frames.parquet")
    found = jobs.read_directory(spark, scratch)
    assert found.columns == ["user_id", "name", "email", "role"] and found.collect() == []


def test_streams_over_empty_topics_give_empty_results(spark, scratch, small):
    from callwire import deliveries
    spark.createDataFrame([], RAW_MESSAGE).write.parquet(f"{scratch}/api_frames.parquet")
    spark.createDataFrame([], RAW_MESSAGE).write.parquet(f"{scratch}/enriched_messages.parquet")
    for name in ("user_store", "user_uploads"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.enrich_stream, jobs.enrich_with_live_directory, jobs.stream_route_counts, jobs.tail_enriched_stream,
                jobs.rate_alerts_stream, jobs.monitor_live, deliveries.enricher_side_outputs, deliveries.load_enrich_count):
        assert job(spark, scratch).collect() == [], job.__name__
