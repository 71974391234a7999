"""Simulated call limits against hand-worked rows and a plain scan of every user's calls."""

import datetime as dt

from callwire import deliveries, jobs
from callwire.operators.limits import judge_calls

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
CALL = "topic string, partition int, offset long, user_id string, call_time timestamp"


def refused(spark, rows, **limits):
    calls = spark.createDataFrame([("t", 0, i, user, T0 + dt.timedelta(seconds=s)) for i, (user, s) in enumerate(rows)], CALL)
    return sorted(r.offset for r in judge_calls(calls, **limits).collect() if r.refused)


def test_only_allowed_calls_count(spark):
    rows = [("u", s) for s in (0, 1, 2, 3, 4, 29.999, 30, 30.5, 31)]
    assert refused(spark, rows) == [5, 7]  # the first call no longer counts at 30 s, the second at 31 s


def test_users_are_judged_apart_and_ties_by_offset(spark):
    assert refused(spark, [(u, 5) for u in "ab" * 6]) == [10, 11]


def test_a_quiet_spell_starts_afresh(spark):
    assert refused(spark, [("u", 0), ("u", 0), ("u", 10), ("u", 41), ("u", 41), ("u", 42)], limit=2) == [2, 5]


def test_no_calls(spark):
    assert judge_calls(spark.createDataFrame([], CALL)).count() == 0


def plain_scan(calls, limit, period):
    out, allowed = {}, {}
    for c in sorted(calls, key=lambda c: (c.call_time, c.topic, c.partition, c.offset)):
        mine = allowed.setdefault(c.user_id, [])
        out[c.topic, c.partition, c.offset] = sum((c.call_time - t).total_seconds() < period for t in mine) >= limit
        if not out[c.topic, c.partition, c.offset]:
            mine.append(c.call_time)
    return out


def test_whole_tables_match_a_plain_scan(spark, odd):
    calls = jobs.calls(spark, odd, "user_id", "call_time").collect()
    for limit, period in ((5, 30), (1, 600)):
        got = deliveries.simulate_rate_limit(spark, odd, limit, period).collect()
        assert len(got) == len(calls)
        want = plain_scan(calls, limit, period)
        assert {(r.topic, r.partition, r.offset): r.refused for r in got} == want
    assert any(want.values())
