"""Physical plans: pushdown and pruning reach the scan, no Python in batch jobs, a checked broadcast."""

import pytest

from callwire import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


BATCH_JOBS = ["decode_frames", "enrich_events", "route_outcome_counts", "rate_alerts", "frame_alerts",
              "load_users", "user_daily_activity", "offset_gaps", "out_of_order_frames", "stale_enrichment"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_topic_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(jobs.distinct_users_per_hour(spark, small))
    assert "PushedFilters: [In(topic, [api-v1,api-v2])]" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in plan


def test_parse_is_not_copied_into_pushed_filters(spark, small):
    optimized = _optimized(jobs.rate_alerts(spark, small))
    for line in optimized.splitlines():
        if line.strip().lstrip("+-: ").startswith("Filter"):
            assert "parse_json" not in line and "schema_of_variant" not in line, line


def test_directory_is_broadcast_only_under_the_limit(spark, small):
    assert "BroadcastHashJoin" in _plan(jobs.enrich_events(spark, small))
    spark.conf.set("callwire.broadcast.maxBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.enrich_events(spark, small))
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("callwire.broadcast.maxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_window_count_has_two_shuffles(spark, small):
    # One on the message key (de-duplication), one on (user, window) after map-side partial counts.
    df = jobs.rate_alerts(spark, small)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("partial_count") == 1
    assert final.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("name", ["top_paths_per_hour", "top_users_per_day"])
def test_top_k_limits_before_the_shuffle(spark, small, name):
    assert _plan(getattr(jobs, name)(spark, small)).count("WindowGroupLimit") == 2
