"""Store dump import/export, upload parsing, and the insert-if-absent merges."""

import datetime as dt
import json

from callwire.operators import directory as dr
from callwire.schemas import USER_STORE, USER_UPLOADS
from callwire.sources import sinks

# Made-up user ids, names and store values for the tests.
A = "0a0969e5-5d24-478c-a249-73dca2022e77"
B = "4c3e06e2-9d8c-4a45-be3f-18dac5362c7c"
C = "1322d8fb-069c-4fc7-a0fe-ae57a56643fd"
T1 = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def _uploads(spark, files):
    """files: list of (path, modified, [lines without header])."""
    rows = []
    for path, modified, lines in files:
        rows.append((path, 1, "UUID,Name,Email,Role", modified))
        rows += [(path, i + 2, line, modified) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, USER_UPLOADS)


def _store(spark, entries):
    return spark.createDataFrame(entries, USER_STORE)


def _user(uid, name="N", email="e@x", role="User"):
    return json.dumps({"userId": uid, "name": name, "email": email, "role": role})


def test_csv_line_rules(spark):
    lines = [f"{A},Ann,a@x,User", f'{B},"Lee, Jr.",l@x,Moderator', f'{C},"Fay ""F""",f@x,SuperUser',
             f"{A},Ann,a@x", f"{A},Ann,a@x,User,", f"{A},Ann,a@x,user", f"{A},Ann,a@x, User",
             f"x,Ann,a@x,User", "1-1-1-1-1,Ann,a@x,User", f"{A.upper()},,a@x,User", "", "\r",
             f'{A},"open,a@x,User', f"{A},Ann,a@x,User\r", f"{A} , Ann,a@x,User"]
    out = dr.read_users_csv(_uploads(spark, [("f1", T1, lines)])).orderBy("line_no").collect()
    got = [(r.line_no, r.user_id, r.name, r.role, r.error) for r in out]
    assert got == [
        (2, A, "Ann", "User", None), (3, B, "Lee, Jr.", "Moderator", None), (4, C, 'Fay "F"', "SuperUser", None),
        (5, None, None, None, "malformed_row"), (6, None, None, None, "malformed_row"),
        (7, None, None, None, "unknown_role"), (8, None, None, None, "unknown_role"),
        (9, None, None, None, "bad_uuid"), (10, None, None, None, "bad_uuid"), (11, A, "", "User", None),
        (14, None, None, None, "malformed_row"), (15, A, "Ann", "User", None), (16, None, None, None, "bad_uuid")]


def test_users_from_kv_checks(spark):
    store = _store(spark, [
        (f"user:{{{A}}}", _user(A, name="Ann")),
        (f"user:{{{B}}}", '{"userId": "' + B),
        (f"user:{{{C}}}", json.dumps({"userId": C, "name": "C", "role": "User"})),
        ("user:{11111111-1111-1111-1111-111111111111}", _user("x")),
        ("user:{22222222-2222-2222-2222-222222222222}", _user("22222222-2222-2222-2222-222222222222", role="Admin")),
        ("user:{33333333-3333-3333-3333-333333333333}", _user(A)),
        ("user:{44444444-4444-4444-4444-444444444444}", _user("44444444-4444-4444-4444-444444444444".upper())),
        (f"user:{A}", _user(A)), ("session:1", "{}"), (f"user:{{{A.upper()}}}", _user(A)),
    ])
    got = {r.user_id: (r.name, r.error) for r in dr.users_from_kv(store).collect()}
    assert got == {A: ("Ann", None), B: (None, "malformed_json"), C: (None, "missing_field"),
                   "11111111-1111-1111-1111-111111111111": (None, "bad_uuid"),
                   "22222222-2222-2222-2222-222222222222": (None, "unknown_role"),
                   "33333333-3333-3333-3333-333333333333": (None, "id_mismatch"),
                   "44444444-4444-4444-4444-444444444444": ("N", None)}


def test_kv_round_trip(spark):
    store = _store(spark, [(f"user:{{{A}}}", _user(A, name="Zoë \"Q\", O'Marra")), (f"user:{{{B}}}", _user(B, name=""))])
    users = dr.valid_users(dr.users_from_kv(store))
    again = dr.users_from_kv(dr.users_to_kv(users))
    assert sorted(again.collect()) == sorted(dr.users_from_kv(store).collect())


def test_csv_round_trip(spark):
    store = _store(spark, [(f"user:{{{A}}}", _user(A, name='Lee, "Jr."')), (f"user:{{{B}}}", _user(B, name=" pad "))])
    users = dr.valid_users(dr.users_from_kv(store))
    lines = [r.line for r in dr.users_to_csv(users).collect()]
    back = dr.read_users_csv(_uploads(spark, [("f", T1, lines)]))
    assert sorted((r.user_id, r.name, r.email, r.role, r.error) for r in back.collect()) == \
        sorted((r.user_id, r.name, r.email, r.role, None) for r in users.collect())


def test_first_line_wins_and_store_wins(spark):
    store = dr.users_from_kv(_store(spark, [(f"user:{{{B}}}", _user(B, name="Stored")),
                                            (f"user:{{{C}}}", "{broken")]))
    uploads = _uploads(spark, [("b.csv", T2, [f"{A},Later,l@x,User"]),
                               ("a.csv", T1, [f"{A},Ann,a@x,User", f"{A},Other,o@x,Moderator",
                                              f"{B},New,n@x,User", f"{C},Blocked,c@x,User"])])
    lines = dr.valid_lines(dr.read_users_csv(uploads))
    merged = {r.user_id: (r.name, r.source) for r in dr.insert_if_absent(lines, store).collect()}
    assert merged == {A: ("Ann", "upload"), B: ("Stored", "store")}
    report = {(r.upload_file, r.line_no): r.outcome for r in dr.load_report(lines, store).collect()}
    assert report == {("a.csv", 2): "uploaded", ("a.csv", 3): "already_exists", ("a.csv", 4): "already_exists",
                      ("a.csv", 5): "already_exists", ("b.csv", 2): "already_exists"}


def test_one_bad_line_rejects_its_file(spark):
    store = dr.users_from_kv(_store(spark, []))
    uploads = _uploads(spark, [("bad.csv", T1, [f"{A},Ann,a@x,User", f"{B},Bob,b@x,Admin"]),
                               ("good.csv", T2, [f"{C},Cy,c@x,User"]), ("empty.csv", T2, [])])
    loaded = {r.user_id for r in dr.load_users(dr.read_users_csv(uploads), store).collect()}
    assert loaded == {C}
    status = {r.upload_file: (r.lines, r.bad_lines, r.accepted, r.first_error_line, r.first_error)
              for r in dr.file_status(uploads).collect()}
    assert status == {"bad.csv": (2, 1, False, 3, "unknown_role"), "good.csv": (1, 0, True, None, None),
                      "empty.csv": (0, 0, True, None, None)}


def test_result_does_not_depend_on_file_split(spark):
    lines = [f"{A},First,a@x,User", f"{A},Second,b@x,User", f"{B},B1,x@x,User"]
    one = _uploads(spark, [("f.csv", T1, lines)])
    many = one.repartition(7)
    store = dr.users_from_kv(_store(spark, []))
    a = sorted(dr.insert_if_absent(dr.valid_lines(dr.read_users_csv(one)), store).collect())
    b = sorted(dr.insert_if_absent(dr.valid_lines(dr.read_users_csv(many)), store).collect())
    assert a == b


def test_directory_append_is_idempotent(spark, scratch):
    table = f"{scratch}/directory"
    users = spark.createDataFrame([(A, "Ann", "a@x", "User")], "user_id string, name string, email string, role string")
    sinks.append_users(spark, table, users, "batch1")
    sinks.append_users(spark, table, users, "batch1")
    sinks.append_users(spark, table, users, "batch2")
    assert sinks.read_appended_users(spark, table).count() == 1


def test_directory_quality_counts_every_key(spark):
    store = _store(spark, [(f"user:{{{A}}}", _user(A)), (f"user:{{{B}}}", "{"), ("ratelimit:{x}:1", "3"),
                           ("plain", "v"), (f"user:{A}", _user(A))])
    got = {(r.kind, r.status): r.keys for r in dr.directory_quality(store).collect()}
    assert got == {("directory", "valid"): 1, ("directory", "malformed_json"): 1, ("ratelimit", "other"): 1,
                   ("plain", "other"): 1, ("user", "other"): 1}
    assert sum(got.values()) == 5


def test_role_counts_list_every_role(spark):
    directory = spark.createDataFrame([(A, "a", "a", "User", "upload")],
                                      "user_id string, name string, email string, role string, source string")
    roles = spark.createDataFrame([("SuperUser",), ("Moderator",), ("User",)], "role string")
    got = {r.role: (r.users, r.uploaded) for r in dr.role_counts(directory, roles).collect()}
    assert got == {"SuperUser": (0, 0), "Moderator": (0, 0), "User": (1, 1)}


def test_csv_files_start_with_the_header_and_keep_quoting(spark, scratch):
    import glob
    store = _store(spark, [(f"user:{{{A}}}", _user(A, name='Lee, "Jr."')), (f"user:{{{B}}}", _user(B, name="Bo"))])
    lines = dr.users_to_csv(dr.valid_users(dr.users_from_kv(store)))
    sinks.write_csv_files(lines.coalesce(1), f"{scratch}/csv", header="UUID,Name,Email,Role")
    [path] = glob.glob(f"{scratch}/csv/*.csv")
    text = open(path, encoding="utf-8").read().splitlines()
    assert text[0] == "UUID,Name,Email,Role"
    assert sorted(text[1:]) == sorted([f'{A},"Lee, ""Jr.""",e@x,User', f"{B},Bo,e@x,User"])
