"""Laws that hold across jobs, and results that do not depend on partitioning."""

from pyspark.sql import functions as F

from callwire import jobs
from callwire.sources import tables as tb


def test_every_message_has_exactly_one_outcome(spark, odd):
    counts = jobs.route_outcome_counts(spark, odd).groupBy("topic", "hour").agg(F.sum("messages").alias("n"))
    frames = (tb.read_frames(spark, odd).select("topic", "partition", "offset", "timestamp").distinct()
              .groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    assert sorted(counts.collect()) == sorted(frames.collect())


def test_route_events_partition_calls(spark, odd):
    routed = jobs.route_events(spark, odd)
    assert routed.count() == routed.select("topic", "partition", "offset").distinct().count()
    assert routed.where("status = 'enriched'").count() == jobs.enrich_events(spark, odd).count()
    assert routed.where("status = 'no_user'").count() == jobs.unmatched_events(spark, odd).count()


def test_keep_unmatched_with_role_is_enrich_events(spark, odd):
    kept = jobs.enrich_keep_unmatched(spark, odd).where(F.col("role").isNotNull())
    assert sorted(kept.collect()) == sorted(jobs.enrich_events(spark, odd).collect())


def test_raising_the_threshold_only_removes_rows(spark, odd):
    low = set(jobs.rate_alerts(spark, odd, threshold=5).collect())
    high = set(jobs.rate_alerts(spark, odd, threshold=8).collect())
    assert high <= low


def test_counts_above_threshold_are_the_alerts(spark, odd):
    counts = jobs.count_per_user(spark, odd).where("calls > 5")
    assert sorted(counts.collect()) == sorted(jobs.rate_alerts(spark, odd).collect())


def test_load_report_uploaded_rows_match_the_merge(spark, odd):
    uploaded = jobs.load_report(spark, odd).where("outcome = 'uploaded'")
    assert uploaded.count() == jobs.insert_if_absent(spark, odd).where("source = 'upload'").count()
    assert uploaded.count() == uploaded.select("user_id").distinct().count()


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    before = sorted(jobs.frame_alerts(spark, odd).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(jobs.frame_alerts(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_second_write_adds_nothing(spark, odd, scratch):
    table = f"{scratch}/directory"
    first = sorted(jobs.write_directory(spark, odd, table=table).collect())
    second = sorted(jobs.write_directory(spark, odd, table=table).collect())
    assert first == second
    assert len(first) == len({r.user_id for r in first})


def test_arrival_delay_quantiles_are_the_lower_quantiles(spark, medium):
    import math
    rows = jobs.parsed_valid(spark, medium, keep_unmatched=True).select(
        F.date_trunc("hour", "enriched_at").alias("hour"),
        (F.unix_millis("timestamp") - F.unix_millis("enriched_at")).alias("d")).collect()
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r.hour, []).append(r.d)
    got = {r.hour: r for r in jobs.arrival_delay_stats(spark, medium).collect()}
    assert got.keys() == by_hour.keys()
    for hour, delays in by_hour.items():
        delays.sort()
        n = len(delays)
        # The smallest delay with at least p * n delays at or below it.
        expect = [delays[max(1, math.ceil(p * n)) - 1] for p in (0.5, 0.99)]
        assert [got[hour].p50_ms, got[hour].p99_ms] == expect
        assert (got[hour].messages, got[hour].max_ms) == (n, delays[-1])


def test_backfill_rerun_writes_no_duplicate(spark, small, scratch):
    folder = f"{scratch}/backfill"
    first = jobs.enrich_backfill(spark, small, folder=folder).count()
    again = jobs.enrich_backfill(spark, small, folder=folder)
    assert again.count() == first == again.select("topic", "partition", "offset").distinct().count()


def test_file_additions_sum_to_the_loaded_users(spark, odd):
    added = jobs.upload_file_additions(spark, odd).agg(F.sum("added")).first()[0]
    assert added == jobs.load_users(spark, odd).where("source = 'upload'").count()
    assert jobs.upload_file_additions(spark, odd).where("NOT accepted AND added > 0").count() == 0


def test_loader_appends_once_and_reports_rejected_files(spark, odd, scratch):
    table, rejected = f"{scratch}/directory", f"{scratch}/rejected"
    for _ in range(2):
        merged = jobs.load_users(spark, odd, table=table, rejected=rejected)
    added = spark.read.parquet(table)
    assert added.count() == merged.where("source = 'upload'").count()
    assert added.count() == added.select("user_id").distinct().count()
    report = spark.read.parquet(rejected)
    assert report.count() == jobs.upload_file_status(spark, odd).where("NOT accepted").count()
    assert report.where("first_error IS NULL OR first_error_line IS NULL").count() == 0


def test_quarantines_keep_reasons_and_raw_values(spark, odd, scratch):
    decoded = jobs.decode_frames(spark, odd, quarantine=f"{scratch}/frames")
    frames = spark.read.parquet(f"{scratch}/frames")
    assert frames.count() == decoded.where("error IS NOT NULL").count()
    parsed = jobs.enriched_from_json(spark, odd, quarantine=f"{scratch}/enriched")
    assert spark.read.parquet(f"{scratch}/enriched").count() == parsed.where("error IS NOT NULL").count()
    jobs.insert_if_absent(spark, odd, quarantine=f"{scratch}/lines")
    assert spark.read.parquet(f"{scratch}/lines").count() == \
        jobs.read_users_csv(spark, odd).where("error IS NOT NULL").count()


def test_resume_commits_new_end_offsets_once(spark, odd, scratch):
    folder = f"{scratch}/commits"
    for _ in range(2):
        jobs.resume_enrichment(spark, odd, commits=folder)
    commits = spark.read.parquet(folder)
    ends = (tb.read_frames(spark, odd).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")))
    assert sorted(commits.select("topic", "partition", "next_offset").collect()) == sorted(ends.collect())


def test_window_time_choices(spark, odd):
    assert sorted(jobs.rate_alerts(spark, odd, time="arrival").collect()) == \
        sorted(jobs.rate_alerts_read_time(spark, odd).collect())
    assert jobs.rate_alerts(spark, odd, time="processing").count() >= 0


def test_union_topics_tags_each_row(spark):
    import datetime as dt
    from callwire.operators import frames as fm
    from callwire.schemas import RAW_MESSAGE
    # A made-up frame for the test.
    frame = bytes.fromhex("ff0102030405460788090a0b0c0d0e0f") + b"\x01p"
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    one = spark.createDataFrame([(None, 0, 1, t, 0, None, frame)], RAW_MESSAGE)
    union = tb.union_topics({"api-v1": one, "api-v2": one})
    assert sorted(r.api_version for r in fm.decode_frames(union).collect()) == ["api-v1", "api-v2"]
