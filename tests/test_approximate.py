"""Approximate reports stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from callwire import jobs


def test_distinct_users_estimate_within_five_percent(spark, medium):
    exact = {(r.api_version, r.hour): r.users for r in jobs.distinct_users_per_hour(spark, medium).collect()}
    approx = {(r.api_version, r.hour): r.users_estimate
              for r in jobs.approx_distinct_users_per_hour(spark, medium).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_window_quantiles_within_one_percent_of_rank(spark, medium):
    counts = jobs.count_per_user(spark, medium).withColumn("hour", F.date_trunc("hour", "window_start"))
    by_hour = {}
    for r in counts.select("hour", "calls").collect():
        by_hour.setdefault(r.hour, []).append(r.calls)
    got = {r.hour: r for r in jobs.approx_window_call_quantiles(spark, medium).collect()}
    assert got.keys() == by_hour.keys()
    for hour, values in by_hour.items():
        values.sort()
        n = len(values)
        row = got[hour]
        assert row.windows == n
        tol = max(1, math.floor(0.01 * n))
        for p, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = math.ceil(p * n)
            lo, hi = max(1, rank - tol), min(n, rank + tol)
            assert value in values[lo - 1:hi], (hour, p, value)


def test_heavy_hitters_meet_the_share_bounds(spark, medium):
    calls = jobs.calls(spark, medium).withColumn("day", F.to_date("call_time"))
    totals = {r.day: r.n for r in calls.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = {(r.day, r.user_id): r.n / totals[r.day]
              for r in calls.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.day, r.user_id): r.est_share for r in jobs.heavy_hitter_users(spark, medium).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= got.keys()
    assert all(shares[k] >= 0.005 and abs(v - shares[k]) <= 0.001 for k, v in got.items())
