"""Each delivering job leaves its outputs in its folder, and they agree with what it returns."""

import pytest
from pyspark.sql import functions as F

from callwire import deliveries, jobs


@pytest.mark.parametrize("name", ["decode_frames", "enriched_from_json", "tap_events", "route_events",
                                  "insert_if_absent", "load_users", "rate_alerts"])
def test_returns_what_the_plain_job_returns(spark, odd, name):
    got, want = getattr(deliveries, name)(spark, odd), getattr(jobs, name)(spark, odd)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_quarantines_keep_the_original_bytes(spark, odd, scratch):
    frames = deliveries.decode_frames(spark, odd, f"{scratch}/f")
    bad = spark.read.parquet(f"{scratch}/f/frames").where("rejected = 'true'")
    assert bad.count() == frames.where("error IS NOT NULL").count() > 0
    deliveries.enriched_from_json(spark, odd, f"{scratch}/e")
    bad = spark.read.parquet(f"{scratch}/e/messages").where("rejected = 'true'").select("topic", "partition", "offset", "value")
    raw = spark.read.parquet(f"{odd}/enriched_messages.parquet").select(*bad.columns)
    assert bad.count() > 0 and bad.exceptAll(raw).count() == 0


def test_loaders_append_users_and_report_lines(spark, odd, scratch):
    merged = deliveries.insert_if_absent(spark, odd, f"{scratch}/i")
    assert spark.read.parquet(f"{scratch}/i/directory").count() == merged.where("source = 'upload'").count() > 0
    assert spark.read.parquet(f"{scratch}/i/bad_lines").where("line IS NULL").count() == 0
    deliveries.load_users(spark, odd, f"{scratch}/l")
    assert spark.read.parquet(f"{scratch}/l/rejected").where("first_error IS NULL").count() == 0


def test_outcomes_and_lines_are_separate_outputs(spark, odd, scratch):
    deliveries.route_events(spark, odd, f"{scratch}/r")
    assert jobs.unmatched_events(spark, odd).count() == spark.read.parquet(f"{scratch}/r/calls/status=no_user").count()
    alerts = deliveries.rate_alerts(spark, odd, f"{scratch}/a")
    assert spark.read.text(f"{scratch}/a/lines").count() == alerts.count()


def test_restart_processes_each_message_once(spark, odd, scratch):
    folders = {"commits": f"{scratch}/commits", "outcomes": f"{scratch}/outcomes"}
    first = jobs.resume_enrichment(spark, odd, **folders).agg(F.sum("messages")).first()[0]
    assert first == spark.read.parquet(folders["outcomes"]).count() > 0
    # Stopped before the commit: the same messages are processed, none is appended again.
    again = jobs.resume_enrichment(spark, odd, commits=f"{scratch}/other", outcomes=folders["outcomes"])
    assert again.agg(F.sum("messages")).first()[0] == first == spark.read.parquet(folders["outcomes"]).count()
    assert jobs.resume_enrichment(spark, odd, **folders).agg(F.sum("messages")).first()[0] == 0


def test_chain_alerts_hold_all_frame_alerts(spark, medium, scratch):
    chained = deliveries.load_enrich_count(spark, medium, f"{scratch}/chain")
    plain = jobs.frame_alerts(spark, medium)
    assert plain.exceptAll(chained).count() == 0
    uploaded = jobs.load_users(spark, medium).where("source = 'upload'")
    assert chained.exceptAll(plain).join(uploaded, "user_id", "left_anti").count() == 0


def test_published_records_equal_the_routed_totals(spark, odd):
    got = deliveries.enricher_side_outputs(spark, odd).groupBy("topic", "outcome").agg(F.sum("published").alias("n"))
    want = (jobs.route_outcome_counts(spark, odd).groupBy("topic", "outcome").agg(F.sum("messages").alias("n")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_archiving_again_adds_nothing(spark, odd, scratch):
    first = deliveries.archive_topics(spark, odd, f"{scratch}/archive")
    n, keys = first.count(), first.select("topic", "partition", "offset").distinct().count()
    assert deliveries.archive_topics(spark, odd, f"{scratch}/archive").count() == n == keys


def test_refreshing_writes_json_with_null_users(spark, odd, scratch):
    rows = deliveries.refresh_enriched(spark, odd, f"{scratch}/refresh")
    assert rows.count() == jobs.parsed_valid(spark, odd, keep_unmatched=True).count()
    values = spark.read.parquet(f"{scratch}/refresh/history")
    assert values.where("role IS NULL AND value NOT LIKE '%\"user\":null%'").count() == 0
