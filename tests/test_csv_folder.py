"""Real CSV files become numbered lines, byte for byte, however they are split; the loader takes them."""

from callwire.operators import directory as dr
from callwire.sources import sinks
from callwire.sources.csv_folder import number_lines, read_upload_folder, stream_upload_folder
from callwire.streaming import loader

# Made-up users for the test.
USER_ID = "00000000-0000-0000-0000-00000000000%d"
FILES = {
    "marked + name.csv": "\ufeffUUID,Name,Email,Role\r\n\n" + USER_ID % 1 + ",Ann,a@x,User\r\n",
    "open.csv": "UUID,Name,Email,Role\n  \n" + USER_ID % 2 + ",Bo,b@x,User",
    "long.csv": "UUID,Name,Email,Role\n" + "".join(f"line {i}\n" for i in range(500)),
}


def _write(folder):
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())
    (folder / "notes.txt").write_text("not an upload")


def _expected():
    return sorted((name, i, line) for name, text in FILES.items()
                  for i, line in enumerate(text.removesuffix("\n").split("\n"), 1))


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    _write(tmp_path / "in")
    for size in ("134217728", "300"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = read_upload_folder(spark, str(tmp_path / "in")).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted((r.upload_file.rsplit("/", 1)[1], r.line_no, r.line) for r in rows) == _expected()


def test_landed_files_load_as_a_stream(spark, tmp_path):
    _write(tmp_path / "in")
    stored = spark.createDataFrame([], "user_id string, name string, email string, role string, error string")
    root = str(tmp_path / "out")
    loader.start_loader(spark, stream_upload_folder(spark, str(tmp_path / "in")), stored, root, f"{root}/checkpoint",
                        prepare=number_lines)
    streamed = {r.user_id for r in sinks.read_appended_users(spark, f"{root}/directory").collect()}
    batch = dr.load_users(dr.read_users_csv(read_upload_folder(spark, str(tmp_path / "in"))), stored)
    # The blank-looking line of open.csv is a malformed row, so that file loads nothing.
    assert streamed == {r.user_id for r in batch.collect()} == {USER_ID % 1}
