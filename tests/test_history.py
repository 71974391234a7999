"""Directory edits, lookups as of a call, refreshed details and sessions, on small rows with answers worked out by hand."""

import datetime as dt

from callwire import deliveries, jobs
from callwire.operators import history as hs

ENTRY = "user_id string, name string, email string, role string, error string"
T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def at(minutes, micros=0):
    return T0 + dt.timedelta(minutes=minutes, microseconds=micros)


def test_directory_changes(spark):
    old = spark.createDataFrame([("same", "A", "a@x", "User", None), ("gone", "B", "b@x", "User", None),
                                 ("case", "C", "c@x", "User", None), ("bad", None, None, None, "bad_uuid"),
                                 ("mended", None, None, None, "malformed_json")], ENTRY)
    new = spark.createDataFrame([("same", "A", "a@x", "User", None), ("case", "c", "c@x", "User", None),
                                 ("bad", None, None, None, "bad_uuid"), ("new", "D", "d@x", "User", None),
                                 ("mended", "E", "e@x", "User", None)], ENTRY)
    rows = {r.user_id: r for r in hs.directory_changes(old, new).collect()}
    assert {u: r.change for u, r in rows.items()} == {
        "gone": "removed", "case": "changed", "new": "added", "mended": "changed"}
    assert (rows["case"].old_name, rows["case"].new_name) == ("C", "c")
    assert (rows["mended"].old_error, rows["mended"].new_error) == ("malformed_json", None)


def test_lookup_as_of_the_call(spark):
    dated = spark.createDataFrame([("stored", "A", "a@x", "User", None, None), ("late", "B", "b@x", "User", None, at(5)),
                                   ("bad", None, None, None, "bad_uuid", None)], ENTRY + ", since timestamp")
    calls = spark.createDataFrame([("t", 0, 1, "stored", at(0)), ("t", 0, 2, "late", at(5, -1)), ("t", 0, 3, "late", at(5)),
                                   ("t", 0, 4, "bad", at(0)), ("t", 0, 5, "nobody", at(0))],
                                  "topic string, partition int, offset long, user_id string, call_time timestamp")
    got = {r.offset: (r.status, r.name) for r in hs.enrich_as_of_call(calls, dated).collect()}
    assert got == {1: ("enriched", "A"), 2: ("no_user", None), 3: ("enriched", "B"),
                   4: ("failure", None), 5: ("no_user", None)}


def test_sessions_split_only_beyond_the_gap(spark):
    rows = [("u", "/a", at(0)), ("u", "/b", at(30)), ("u", "/a", at(59)),        # exactly 30 minutes apart: one session
            ("u", "/a", at(89, 1)),                                              # 30 minutes and a microsecond later
            ("v", "", at(0)), ("v", "", at(0))]
    calls = spark.createDataFrame(rows, "user_id string, path string, call_time timestamp")
    got = sorted((r.user_id, r.session_start.timestamp(), r.session_end.timestamp(), r.calls, r.distinct_paths)
                 for r in hs.user_sessions(calls).collect())
    assert got == [("u", at(0).timestamp(), at(59).timestamp(), 3, 2),
                   ("u", at(89, 1).timestamp(), at(89, 1).timestamp(), 1, 1),
                   ("v", at(0).timestamp(), at(0).timestamp(), 2, 1)]


def test_sessions_match_a_plain_scan(spark, odd):
    calls = jobs.calls(spark, odd, "user_id", "path", "call_time").toPandas().sort_values(["user_id", "call_time"])
    new = (calls.user_id != calls.user_id.shift()) | (calls.call_time.diff() > dt.timedelta(minutes=30))
    want = calls.groupby(new.cumsum()).agg(user=("user_id", "first"), start=("call_time", "min"),
                                           end=("call_time", "max"), calls=("path", "size"), paths=("path", "nunique"))
    got = deliveries.user_sessions(spark, odd).toPandas()
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, want.values.tolist()))


def test_as_of_lookups_hold_every_enriched_call(spark, odd):
    rows = deliveries.enrich_as_of_call(spark, odd)
    assert rows.count() == jobs.calls(spark, odd).count()
    columns = ["topic", "partition", "offset", "user_id", "name", "email", "role"]
    enriched = jobs.enrich_events(spark, odd).select(*columns)
    assert enriched.exceptAll(rows.where("status = 'enriched'").select(*columns)).count() == 0


def test_recovered_details_come_from_the_latest_message(spark, small):
    from callwire import deliveries, jobs
    found = {r.user_id: r for r in deliveries.recover_directory(spark, small).collect()}
    latest, first = {}, {}
    for r in jobs.parsed_valid(spark, small).collect():
        key = (r.enriched_at, r.timestamp, r.topic, r.partition, r.offset)
        if r.user_user_id not in latest or key > latest[r.user_user_id][0]:
            latest[r.user_user_id] = key, (r["name"], r.email, r.role, "topic")
    lines = jobs.upload_lines(spark, small).collect()
    bad = {r.upload_file for r in lines if r.error}
    for r in sorted((r for r in lines if r.upload_file not in bad), key=lambda r: (r.file_modified, r.upload_file, r.line_no)):
        first.setdefault(r.user_id, (r["name"], r.email, r.role, "upload"))
    want = first | {user: details for user, (_, details) in latest.items()}
    assert {user: tuple(r)[1:] for user, r in found.items()} == want


def test_shared_history_links_calls_by_secret_only(spark, small):
    from callwire import deliveries, jobs
    calls = {(r.topic, r.partition, r.offset): r for r in jobs.parsed_valid(spark, small, keep_unmatched=True).collect()}
    exports = [{(r.topic, r.partition, r.offset): r for r in deliveries.share_history(spark, small, secret).collect()}
               for secret in ("one", "one", "two")]
    assert exports[0] == exports[1] and exports[0].keys() == exports[2].keys() == calls.keys()
    names = {(calls[k].user_id, r.caller) for k, r in exports[0].items()}
    assert len(names) == len({u for u, _ in names}) == len({c for _, c in names})
    assert not {c for _, c in names} & {r.caller for r in exports[2].values()}
    assert all((r.api_version, r.path, r.role) == (calls[k].api_version, calls[k].path, calls[k].role) for k, r in exports[0].items())
    plan = deliveries.share_history(spark, small, "hidden-word")._jdf.queryExecution().toString()
    assert "hidden-word" not in plan
