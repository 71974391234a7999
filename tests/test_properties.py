"""Round-trip laws over generated inputs: frames and upload CSV lines."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from callwire.operators import directory as dr
from callwire.operators import frames as fm
from callwire.schemas import METHODS, RAW_MESSAGE, USER_UPLOADS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

calls = st.lists(st.tuples(st.uuids(), st.sampled_from(METHODS), st.text(max_size=40)), min_size=1, max_size=30)
field = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), max_size=20)
users = st.lists(st.tuples(st.uuids(), field, field, st.sampled_from(["SuperUser", "Moderator", "User"])),
                 min_size=1, max_size=30, unique_by=lambda u: u[0])


@SETTINGS
@given(calls)
def test_frames_encode_then_decode(spark, generated):
    rows = [("api-v1", 0, i, T0, 0, None, u.bytes + bytes([METHODS.index(m) + 1]) + p.encode())
            for i, (u, m, p) in enumerate(generated)]
    decoded = fm.decode_frames(spark.createDataFrame(rows, RAW_MESSAGE)).orderBy("offset").collect()
    assert [(r.user_id, r.method, r.path, r.error) for r in decoded] == \
        [(str(u), m, p, None) for u, m, p in generated]
    encoded = fm.encode_frames(fm.valid_calls(fm.decode_frames(spark.createDataFrame(rows, RAW_MESSAGE))))
    assert sorted(bytes(r.value) for r in encoded.collect()) == sorted(r[-1] for r in rows)


@SETTINGS
@given(users)
def test_csv_lines_read_back(spark, generated):
    directory = spark.createDataFrame([(str(u), n, e, r) for u, n, e, r in generated],
                                      "user_id string, name string, email string, role string")
    lines = [r.line for r in dr.users_to_csv(directory).collect()]
    uploads = spark.createDataFrame(
        [("f.csv", 1, "UUID,Name,Email,Role", T0)] + [("f.csv", i + 2, line, T0) for i, line in enumerate(lines)],
        USER_UPLOADS)
    back = dr.read_users_csv(uploads).collect()
    assert sorted((r.user_id, r.name, r.email, r.role, r.error) for r in back) == \
        sorted((str(u), n, e, r, None) for u, n, e, r in generated)
