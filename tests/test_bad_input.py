"""Input that used to stop a job or pass for something else; all of it is made up for these tests."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from callwire.functions import csvline
from callwire.functions.records import parse_object
from callwire.operators.directory import read_users_csv
from callwire.operators.enriched import parse
from callwire.operators.frames import decode, encode_frames
from callwire.schemas import RAW_MESSAGE, USER_UPLOADS
from callwire.sources.sinks import read_appended_users
from callwire.sources.tables import read_user_store

ID = "0a1b2c3d-0000-4000-8000-00000000000a"


@pytest.mark.parametrize("line, fields", [
    ("a,b,c,d", ["a", "b", "c", "d"]),
    ('"x, ""y""",b,,"d"', ['x, "y"', "b", "", "d"]),
    ('Ann "Bo" X, "q",c,d', ['Ann "Bo" X', ' "q"', "c", "d"]),
    ('"' + "z" * 1_000_000 + '",b,c,d', ["z" * 1_000_000, "b", "c", "d"]),
    ('"open,b', None),
    ('"closed"early,b', None),
])
def test_csv_fields(spark, line, fields):
    row = (spark.createDataFrame([(line,)], "line string")
           .select(csvline.well_formed(F.col("line")), csvline.fields(F.col("line"))).first())
    assert (row[1] if row[0] else None) == fields


def test_only_one_carriage_return_is_dropped(spark):
    rows = [("f", 2, "\r", None), ("f", 3, "\r\r", None), ("f", 4, f"{ID},N,E,User\r", None)]
    found = {r["line_no"]: r["error"] for r in read_users_csv(spark.createDataFrame(rows, USER_UPLOADS)).collect()}
    assert found == {3: "malformed_row", 4: None}


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":[{"b":1}]} \n', True), ('{"a":1} {"b":2}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}] {"b":2}', False), ('{"a":1}}', False), ('{"a":1} x', False), ("[1]", False), ('{"a"', False)])
def test_one_json_object_and_nothing_after_it(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(parse_object(F.col("t")).isNotNull()).first()[0] == valid


def test_a_timestamp_in_nanoseconds_is_flagged(spark):
    value = ('{"apiUsageEvent":{"apiVersion":"v","userId":"%s","method":"Get","path":"/"},"user":{"userId":"%s",'
             '"name":"n","email":"e","role":"User"},"timestamp":1772409600000000000}' % (ID, ID)).encode()
    raw = spark.createDataFrame([("t", 0, 0, None, 0, None, value)], RAW_MESSAGE)
    assert parse(raw).first()["error"] == "missing_field"


def test_valid_paths_come_back_byte_for_byte(spark):
    value = bytes(range(16)) + b"\x01" + "/\ufffd\ufffd/é".encode()
    raw = spark.createDataFrame([("api-v1", 0, 0, None, 0, None, value)], RAW_MESSAGE)
    assert bytes(encode_frames(decode(raw)).first()["value"]) == value


def test_only_a_table_never_written_is_empty(spark, scratch):
    assert read_appended_users(spark, f"{scratch}/none").count() == 0
    with pytest.raises(AnalysisException):
        read_user_store(spark, f"{scratch}/mistyped")
