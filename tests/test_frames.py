"""Binary frame decoding and encoding on hand-built frames, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from callwire.operators import frames as fm
from callwire.schemas import RAW_MESSAGE

# Made-up frames for the tests, including deliberately malformed ones.
ID = bytes.fromhex("ff0102030405460788090a0b0c0d0e0f")
ID_TEXT = "ff010203-0405-4607-8809-0a0b0c0d0e0f"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _raw(spark, values, topic="api-v1"):
    rows = [(topic, 0, i, T0, 0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_MESSAGE)


def _decoded(spark, values, topic="api-v1"):
    out = fm.decode_frames(_raw(spark, values, topic)).orderBy("offset").collect()
    return [(r.user_id, r.method, r.path, r.error) for r in out]


def test_valid_frames(spark):
    got = _decoded(spark, [ID + b"\x01media/audio", ID + b"\x04", ID + b"\x02" + "żółć".encode()])
    assert got == [(ID_TEXT, "Get", "media/audio", None), (ID_TEXT, "Patch", "", None),
                   (ID_TEXT, "Post", "żółć", None)]


def test_invalid_utf8_path_is_replaced(spark):
    [(uid, method, path, error)] = _decoded(spark, [ID + b"\x03a\xffb"])
    assert (uid, method, error) == (ID_TEXT, "Put", None)
    assert path == "a�b"


def test_replacement_runs_collapse(spark):
    [(_, _, path, _)] = _decoded(spark, [ID + b"\x01x\xed\xa0\x80y"])
    assert path == "x�y"


def test_error_codes(spark):
    values = [ID + b"\x00a", ID + b"\x05a", ID + b"\xffa", ID, ID[:10], b"", None]
    got = [e for *_, e in _decoded(spark, values)]
    assert got == ["unknown_method"] * 3 + ["missing_method", "short_user_id", "short_user_id", "null_payload"]
    assert all(u is None and m is None and p is None for u, m, p, _ in _decoded(spark, values))


def test_topic_is_api_version(spark):
    out = fm.decode_frames(_raw(spark, [ID + b"\x01p"], topic="api-v2")).first()
    assert out.api_version == "api-v2"


def test_copies_of_a_message_collapse_but_equal_frames_do_not(spark):
    frame = ID + b"\x01same"
    rows = [("api-v1", 0, 7, T0, 0, None, frame), ("api-v1", 0, 7, T0, 0, None, frame),
            ("api-v1", 0, 8, T0, 0, None, frame)]
    out = fm.decode_frames(spark.createDataFrame(rows, RAW_MESSAGE))
    assert sorted(r.offset for r in out.collect()) == [7, 8]


def test_encode_then_decode_is_identity(spark):
    values = [ID + b"\x01media/audio", ID + b"\x04", ID + b"\x02" + "żółć".encode(), ID + b"\x03a b/C"]
    calls = fm.valid_calls(fm.decode_frames(_raw(spark, values)))
    encoded = fm.encode_frames(calls).orderBy("offset").collect()
    assert [bytes(r.value) for r in encoded] == values
    again = fm.decode_frames(fm.encode_frames(calls).withColumn("timestamp", F.lit(T0))
                             .withColumn("timestamp_type", F.lit(0)).withColumn("key", F.lit(None).cast("binary")))
    assert sorted(map(tuple, again.select("user_id", "method", "path").collect())) == \
        sorted(map(tuple, calls.select("user_id", "method", "path").collect()))


def test_quarantine_keeps_raw_value(spark):
    bad = ID + b"\x09x"
    rejected = fm.rejected_frames(fm.decode_frames(_raw(spark, [bad, ID + b"\x01ok"]))).collect()
    assert [(bytes(r.value), r.error) for r in rejected] == [(bad, "unknown_method")]


def test_fail_mode_stops_at_a_bad_frame(spark):
    import pytest
    good = fm.decode_frames(_raw(spark, [ID + b"\x01ok"]), on_error="fail").collect()
    assert [r.error for r in good] == [None]
    with pytest.raises(Exception, match="bad frame"):
        fm.decode_frames(_raw(spark, [ID + b"\x01ok", ID + b"\x09x"]), on_error="fail").collect()
