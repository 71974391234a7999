"""The user directory: store dump import/export, upload parsing and insert-if-absent merges.

Upload lines apply in (file_modified, upload_file, line_no) order, and the
first line for an id wins. Instead of a window over each id, which would
pull a hot id's lines into one task, the first line is found with a
`min(struct(position, ...))` aggregate that combines map-side.
"""

from pyspark.sql import DataFrame, functions as F

from callwire.functions import csvline
from callwire.functions import records as rec
from callwire.plans.lookup import sized
from callwire.plans.once import evaluate_once
from callwire.schemas import DIRECTORY_KEY_PATTERN, ROLES

USER_COLUMNS = ["user_id", "name", "email", "role"]
ORDER = ["file_modified", "upload_file", "line_no"]


# ---------------------------------------------------------------- store dump

def users_from_kv(store: DataFrame) -> DataFrame:
    """Directory entries of a key-value dump, valid or flagged with an error.

    Only keys exactly 'user:{<lower-case uuid>}' are entries. Checks on the
    value in order: malformed_json, missing_field, bad_uuid, unknown_role,
    id_mismatch. Valid entries keep the stored strings unchanged.
    """
    obj = F.col("_obj")
    names = ("userId", "name", "email", "role")
    fields = {"_strings_ok": rec.all_true(rec.is_string(obj, f"$.{f}") for f in names),
              **{f"_{f}": rec.string_at(obj, f"$.{f}") for f in names}}
    staged = (store
              .where(F.col("key").rlike(DIRECTORY_KEY_PATTERN))
              .select(F.regexp_extract("key", DIRECTORY_KEY_PATTERN, 1).alias("user_id"),
                      rec.parse_object(F.col("value")).alias("_obj")))
    staged = evaluate_once(staged, ["user_id", obj.isNull().alias("_malformed")], fields)
    c = F.col
    error = (F.when(c("_malformed"), F.lit("malformed_json"))
             .when(~c("_strings_ok"), F.lit("missing_field"))
             .when(~rec.is_uuid(c("_userId")), F.lit("bad_uuid"))
             .when(~c("_role").isin(*ROLES), F.lit("unknown_role"))
             .when(F.lower(c("_userId")) != c("user_id"), F.lit("id_mismatch")))
    ok = c("error").isNull()
    return (staged.withColumn("error", error)
            .select("user_id", *[F.when(ok, c(f"_{f}")).alias(f) for f in ("name", "email", "role")], "error"))


def valid_users(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("error").isNull()).select(*USER_COLUMNS)


def user_json(user_id, name, email, role):
    return F.to_json(F.struct(user_id.alias("userId"), name.alias("name"),
                              email.alias("email"), role.alias("role")))


def users_to_kv(users: DataFrame) -> DataFrame:
    """Store rows ('user:{<id>}', JSON) for directory users."""
    c = F.col
    return users.select(F.format_string("user:{%s}", F.lower(c("user_id"))).alias("key"),
                        user_json(F.lower(c("user_id")), c("name"), c("email"), c("role")).alias("value"))


def users_to_csv(users: DataFrame) -> DataFrame:
    """Upload-format CSV line per user; fields with a comma, quote or line break are quoted."""
    c = F.col
    return users.select("user_id", csvline.join_fields(c("user_id"), c("name"), c("email"), c("role")).alias("line"))


def directory_quality(store: DataFrame) -> DataFrame:
    """Rows of the dump by (kind, status): directory entries by check outcome, other keys by prefix."""
    entries = users_from_kv(store).select(F.lit("directory").alias("kind"),
                                          F.coalesce("error", F.lit("valid")).alias("status"))
    others = (store.where(~F.col("key").rlike(DIRECTORY_KEY_PATTERN))
              .select(F.substring_index("key", ":", 1).alias("kind"), F.lit("other").alias("status")))
    return entries.unionByName(others).groupBy("kind", "status").agg(F.count(F.lit(1)).alias("keys"))


# ---------------------------------------------------------------- uploads

def read_users_csv(uploads: DataFrame) -> DataFrame:
    """Typed upload lines with an error code; headers and blank lines give no row.

    Checks in order: malformed_row (not four fields, or broken quoting),
    bad_uuid, unknown_role. Fields are kept as written; user_id is lower-cased.
    Also returns file_modified, used to order the lines, and the line as it stands.
    """
    line = csvline.strip_one_cr(F.col("line"))
    parts = F.col("_fields")
    staged = (uploads
              .where(F.col("line_no") != 1)
              .withColumn("_line", line)
              .where(F.col("_line") != ""))
    staged = evaluate_once(staged, ["upload_file", "line_no", "line", "file_modified"], {
        "_well_formed": csvline.well_formed(F.col("_line")),
        "_fields": csvline.fields(F.col("_line")),
    })
    error = (F.when(~F.col("_well_formed") | (F.size(parts) != 4), F.lit("malformed_row"))
             .when(~rec.is_uuid(F.get(parts, 0)), F.lit("bad_uuid"))
             .when(~F.get(parts, 3).isin(*ROLES), F.lit("unknown_role")))
    ok = F.col("error").isNull()
    return (staged.withColumn("error", error)
            .select("upload_file", "line_no",
                    F.when(ok, F.lower(F.get(parts, 0))).alias("user_id"),
                    F.when(ok, F.get(parts, 1)).alias("name"),
                    F.when(ok, F.get(parts, 2)).alias("email"),
                    F.when(ok, F.get(parts, 3)).alias("role"),
                    "error", "file_modified", "line"))


def valid_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("error").isNull())


def file_status(uploads: DataFrame) -> DataFrame:
    """Per upload file: data lines, bad lines, accepted flag and the first bad line with its reason."""
    lines = read_users_csv(uploads)
    files = uploads.groupBy("upload_file").agg(F.max("file_modified").alias("file_modified"))
    stats = lines.groupBy("upload_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("error").alias("bad_lines"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("line_no", "error"))).alias("_first"),
    )
    return (files.join(stats, "upload_file", "left")
            .select("upload_file", "file_modified",
                    F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
                    (F.coalesce("bad_lines", F.lit(0)) == 0).alias("accepted"),
                    F.col("_first.line_no").alias("first_error_line"),
                    F.col("_first.error").alias("first_error")))


def first_lines(lines: DataFrame) -> DataFrame:
    """The first valid line of each user id in load order: user_id, the line's position and values."""
    first = F.min(F.struct(*ORDER, "name", "email", "role")).alias("_first")
    return (lines.groupBy("user_id").agg(first)
            .select("user_id", *[F.col(f"_first.{c}").alias(c) for c in ORDER + ["name", "email", "role"]]))


def insert_if_absent(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Directory after merging valid upload lines: stored users always win, then the first line per id.

    `entries` are all store entries, valid or in error: an entry in error
    still blocks its id, but gives no row.
    """
    stored_ids = entries.select("user_id")
    added = (first_lines(lines)
             .join(sized(stored_ids), "user_id", "left_anti")
             .select(*USER_COLUMNS, F.lit("upload").alias("source")))
    kept = valid_users(entries).withColumn("source", F.lit("store"))
    return kept.unionByName(added)


def load_report(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Each valid line labelled 'uploaded' (it added its user) or 'already_exists'."""
    firsts = first_lines(lines).select("user_id", *[F.col(c).alias(f"_f_{c}") for c in ORDER])
    stored = entries.select("user_id", F.lit(True).alias("_stored"))
    is_first = rec.all_true(F.col(c) == F.col(f"_f_{c}") for c in ORDER)
    return (lines.join(firsts, "user_id", "left")
            .join(sized(stored), "user_id", "left")
            .select("upload_file", "line_no", "user_id",
                    F.when(is_first & F.col("_stored").isNull(), F.lit("uploaded"))
                    .otherwise(F.lit("already_exists")).alias("outcome")))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Valid lines of files with no bad line: one bad line rejects its whole file."""
    rejected = lines.where(F.col("error").isNotNull()).select("upload_file").distinct()
    return valid_lines(lines).join(rejected, "upload_file", "left_anti")


def load_users(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """The loader: whole files are accepted or rejected, then accepted lines merge as in insert_if_absent."""
    return insert_if_absent(accepted_lines(lines), entries)


def file_additions(uploads: DataFrame, entries: DataFrame) -> DataFrame:
    """Per upload file: its status under the loader's rule and how many users the loader added from it.

    A user is added from the file holding its first accepted line, unless the
    store already holds a key for it.
    """
    lines = read_users_csv(uploads)
    stored_ids = entries.select("user_id")
    added = (first_lines(accepted_lines(lines))
             .join(sized(stored_ids), "user_id", "left_anti")
             .groupBy("upload_file").agg(F.count(F.lit(1)).alias("added")))
    return (file_status(uploads).join(added, "upload_file", "left")
            .select("upload_file", "file_modified", "accepted", "lines", "bad_lines",
                    F.coalesce("added", F.lit(0)).alias("added")))


def upload_conflicts(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """User ids whose uploaded (name, email, role) disagree among lines or with the stored entry."""
    valid = valid_lines(lines)
    uploaded_ids = valid.select("user_id").distinct()
    stored = valid_users(entries).join(uploaded_ids, "user_id", "left_semi")
    triples = (valid.select(*USER_COLUMNS, F.lit(1).alias("_line"), F.lit(False).alias("_stored"))
               .unionByName(stored.select(*USER_COLUMNS, F.lit(0).alias("_line"), F.lit(True).alias("_stored"))))
    summary = (triples.groupBy("user_id")
               .agg(F.count_distinct(F.struct("name", "email", "role")).alias("variants"),
                    F.sum("_line").cast("long").alias("lines"),
                    F.max("_stored").alias("stored"))
               .where(F.col("variants") >= 2))
    kept = insert_if_absent(valid, entries).select(
        "user_id", F.col("name").alias("kept_name"), F.col("email").alias("kept_email"),
        F.col("role").alias("kept_role"))
    return summary.join(kept, "user_id", "left")


def role_counts(directory: DataFrame, roles: DataFrame) -> DataFrame:
    """Users and uploaded users per role; every role listed in `roles` appears, with 0 when it has no user."""
    counts = directory.groupBy("role").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("source") == "upload", True)).alias("uploaded"))
    return (roles.join(counts, "role", "left")
            .select("role", F.coalesce("users", F.lit(0)).alias("users"),
                    F.coalesce("uploaded", F.lit(0)).alias("uploaded")))


def lookup_users(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Directory users whose id is in `ids` (compared lower-case); absent ids give no row."""
    wanted = ids.select(F.lower(F.col("user_id")).alias("user_id"))
    return users.join(wanted, "user_id", "left_semi")
