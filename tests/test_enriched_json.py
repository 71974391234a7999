"""Enriched JSON records: checks in order, keep_unmatched, and the serialize/parse round trip."""

import datetime as dt
import json

from callwire.operators import enriched as ej
from callwire.schemas import RAW_MESSAGE

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
UID = "ff010203-0405-4607-8809-0a0b0c0d0e0f"
# A made-up enriched record for the tests.
GOOD = {"apiUsageEvent": {"apiVersion": "api-v1", "userId": UID, "method": "Get", "path": "media/audio"},
        "user": {"userId": UID, "name": "Test One", "email": "one@example.com", "role": "User"},
        "timestamp": 1704067201500}


def _with(change):
    doc = json.loads(json.dumps(GOOD))
    change(doc)
    return json.dumps(doc)


def _parse(spark, texts, keep_unmatched=False):
    rows = [("enriched-calls", 0, i, T0, 1, None, None if t is None else t.encode()) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, RAW_MESSAGE)
    return ej.enriched_from_json(df, keep_unmatched).orderBy("offset").collect()


def test_valid_record(spark):
    [r] = _parse(spark, [json.dumps(GOOD)])
    assert r.error is None
    assert (r.api_version, r.user_id, r.method, r.path) == ("api-v1", UID, "Get", "media/audio")
    assert (r.name, r.email, r.role) == ("Test One", "one@example.com", "User")
    assert r.enriched_at == dt.datetime(2024, 1, 1, 0, 0, 1, 500000)


def test_error_codes_in_order(spark):
    cases = [
        ("{\"apiUsageEvent\": ", "malformed_json"),
        ("[1, 2]", "malformed_json"),
        (None, "malformed_json"),
        (_with(lambda d: d["apiUsageEvent"].pop("path")), "missing_field"),
        (_with(lambda d: d["user"].update(name=None)), "missing_field"),
        (_with(lambda d: d["user"].update(name=5)), "missing_field"),
        (_with(lambda d: d.update(timestamp=None)), "missing_field"),
        (_with(lambda d: d.update(timestamp="17x")), "missing_field"),
        (_with(lambda d: d.pop("user")), "missing_field"),
        (_with(lambda d: d["apiUsageEvent"].update(userId="x")), "bad_uuid"),
        (_with(lambda d: d["apiUsageEvent"].update(method="GET")), "unknown_method"),
        (_with(lambda d: d["user"].update(role="Admin")), "unknown_role"),
        (_with(lambda d: d["apiUsageEvent"].update(method="GET", userId="x")), "bad_uuid"),
    ]
    got = [r.error for r in _parse(spark, [t for t, _ in cases])]
    assert got == [e for _, e in cases]


def test_lenient_forms_are_valid(spark):
    texts = [
        _with(lambda d: d.update(traceId="abc")),
        _with(lambda d: d.update(timestamp="1704067201500")),
        json.dumps(GOOD, indent=2),
        json.dumps(GOOD, ensure_ascii=True).replace("Test One", "T\\u00e9st"),
        _with(lambda d: d["apiUsageEvent"].update(userId=UID.upper())),
    ]
    rows = _parse(spark, texts)
    assert [r.error for r in rows] == [None] * 5
    assert rows[3].name == "Tést"
    assert rows[4].user_id == UID


def test_keep_unmatched_allows_missing_user(spark):
    texts = [_with(lambda d: d.pop("user")), _with(lambda d: d.update(user=None)),
             _with(lambda d: d.update(user="someone"))]
    strict = [r.error for r in _parse(spark, texts)]
    kept = _parse(spark, texts, keep_unmatched=True)
    assert strict == ["missing_field"] * 3
    assert [r.error for r in kept] == [None, None, "missing_field"]
    assert kept[0].name is None and kept[0].user_user_id is None and kept[0].user_id == UID


def test_serialize_then_parse_is_identity(spark):
    texts = [json.dumps(GOOD), _with(lambda d: d["user"].update(name="Zoë \"Q\" O'Marra, Jr."))]
    rows = [("enriched-calls", 0, i, T0, 1, None, t.encode()) for i, t in enumerate(texts)]
    typed = ej.valid(ej.enriched_from_json(spark.createDataFrame(rows, RAW_MESSAGE)))
    values = ej.enriched_to_json(typed).orderBy("offset").collect()
    assert [json.loads(v.value) for v in values] == [json.loads(t) for t in texts]
    back = [(i, v.value.encode()) for i, v in enumerate(values)]
    again = _parse(spark, [b.decode() for _, b in back])
    cols = ["api_version", "user_id", "method", "path", "user_user_id", "name", "email", "role", "enriched_at"]
    assert [[getattr(r, c) for c in cols] for r in again] == \
        [[getattr(r, c) for c in cols] for r in typed.orderBy("offset").collect()]


def test_fail_mode_stops_at_an_invalid_message(spark):
    import pytest
    rows = [("enriched-calls", 0, 0, T0, 1, None, b"{broken")]
    with pytest.raises(Exception, match="bad enriched message"):
        ej.enriched_from_json(spark.createDataFrame(rows, RAW_MESSAGE), on_error="fail").collect()
