"""Shuffles of whole messages get more partitions as the stored input grows."""

import datetime as dt

import pytest

from callwire.operators import frames, topiclog
from callwire.plans import spread
from callwire.schemas import RAW_MESSAGE


@pytest.fixture()
def stored(spark, scratch, monkeypatch):
    """Messages in a file, of which every partition may have a fortieth; and the end of the shuffle's plan."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("api-v1", i % 2, i // 2, start + dt.timedelta(seconds=i), 0, None, b"made up") for i in range(2000)]
    spark.createDataFrame(rows, RAW_MESSAGE).coalesce(1).write.parquet(f"{scratch}/messages")
    messages = spark.read.schema(RAW_MESSAGE).parquet(f"{scratch}/messages")
    monkeypatch.setattr(spread, "STORED_BYTES", -(-spread.stored_bytes(messages) // 40))
    count = -(-spread.stored_bytes(messages) // spread.STORED_BYTES)
    assert count > spark.sparkContext.defaultParallelism
    return messages, f", {count}), REPARTITION_BY_NUM"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_for_disorder(stored):
    messages, shuffle = stored
    assert shuffle in _plan(topiclog.out_of_order(messages))


def test_messages_without_copies(stored):
    messages, shuffle = stored
    assert shuffle in _plan(frames.distinct_messages(messages))
