"""The same queries written as plain SQL over the raw tables, for cross-checking in DuckDB.

Each constant is one self-contained statement over views named after the
tables (api_frames, enriched_messages, user_store, user_uploads,
consumer_commits). They restate each job's definition independently of the
Spark code: frames are decoded from hex text, UTF-8 is repaired by pattern,
JSON kinds come from DuckDB's JSON functions. Tests run them on small data
and compare with the Spark results.
"""

# Valid UTF-8 sequences as upper-case hex (RFC 3629 byte ranges).
_UTF8_HEX = ("[0-7][0-9A-F]"
             "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
             "|E0[AB][0-9A-F][89AB][0-9A-F]"
             "|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]"
             "|ED[89][0-9A-F][89AB][0-9A-F]"
             "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
             "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
             "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]")


def _utf8(blob: str) -> str:
    """Decode a blob as UTF-8, each invalid byte becoming U+FFFD, then collapse runs of U+FFFD."""
    marked = f"regexp_replace(hex({blob}), '({_UTF8_HEX})|([0-9A-F]{{2}})', '<\\1>\\2', 'g')"
    fixed = f"replace(replace(regexp_replace({marked}, '<>[0-9A-F]{{2}}', 'EFBFBD', 'g'), '<', ''), '>', '')"
    return f"regexp_replace(decode(unhex({fixed})), '�+', '�', 'g')"


_UUID_RE = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

DECODED_CTE = f"""
frame_msg AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
         "timestamp" AT TIME ZONE 'UTC' AS "timestamp", key, value
  FROM api_frames WHERE topic IN ('api-v1', 'api-v2')
), frame_chk AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_payload'
                 WHEN octet_length(value) < 16 THEN 'short_user_id'
                 WHEN octet_length(value) = 16 THEN 'missing_method'
                 WHEN hex(value[17:17]) NOT IN ('01', '02', '03', '04') THEN 'unknown_method' END AS error
  FROM frame_msg
), decoded AS (
  SELECT topic, partition, "offset", topic AS api_version,
         CASE WHEN error IS NULL THEN lower(regexp_replace(hex(value[1:16]),
              '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', '\\1-\\2-\\3-\\4-\\5')) END AS user_id,
         CASE WHEN error IS NULL THEN CASE hex(value[17:17]) WHEN '01' THEN 'Get' WHEN '02' THEN 'Post'
              WHEN '03' THEN 'Put' ELSE 'Patch' END END AS method,
         CASE WHEN error IS NULL THEN {_utf8('value[18:]')} END AS path,
         "timestamp" AS call_time, error, key,
         CASE WHEN error IS NULL THEN value[18:] END AS path_bytes
  FROM frame_chk
), calls AS (SELECT * FROM decoded WHERE error IS NULL)"""

ENTRIES_CTE = f"""
store_entries AS (
  SELECT regexp_extract(key, '^user:\\{{([0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}})\\}}$', 1) AS user_id,
         CASE WHEN json_valid(value) THEN value END AS v
  FROM user_store
  WHERE regexp_matches(key, '^user:\\{{[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}\\}}$')
), entry_obj AS (
  SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS is_obj FROM store_entries
), entry_chk AS (
  SELECT user_id, v,
         CASE WHEN NOT is_obj THEN 'malformed_json'
              WHEN NOT (coalesce(json_type(v, '$.userId') = 'VARCHAR', false) AND coalesce(json_type(v, '$.name') = 'VARCHAR', false)
                        AND coalesce(json_type(v, '$.email') = 'VARCHAR', false) AND coalesce(json_type(v, '$.role') = 'VARCHAR', false))
                THEN 'missing_field'
              WHEN NOT regexp_matches(json_extract_string(v, '$.userId'), '{_UUID_RE}') THEN 'bad_uuid'
              WHEN json_extract_string(v, '$.role') NOT IN ('SuperUser', 'Moderator', 'User') THEN 'unknown_role'
              WHEN lower(json_extract_string(v, '$.userId')) <> user_id THEN 'id_mismatch' END AS error
  FROM entry_obj
), entries AS (
  SELECT user_id,
         CASE WHEN error IS NULL THEN json_extract_string(v, '$.name') END AS name,
         CASE WHEN error IS NULL THEN json_extract_string(v, '$.email') END AS email,
         CASE WHEN error IS NULL THEN json_extract_string(v, '$.role') END AS role,
         error
  FROM entry_chk
), dir_users AS (SELECT user_id, name, email, role FROM entries WHERE error IS NULL)"""

ROUTED_CTE = """
routed AS (
  SELECT c.*, e.name, e.email, e.role, e.error AS failure,
         CASE WHEN e.user_id IS NULL THEN 'no_user' WHEN e.error IS NOT NULL THEN 'failure' ELSE 'enriched' END AS status,
         make_timestamp(epoch_ms(c.call_time) * 1000) AS enriched_at
  FROM calls c LEFT JOIN entries e USING (user_id)
), enriched AS (
  SELECT topic, partition, "offset", api_version, user_id, method, path, name, email, role, enriched_at
  FROM routed WHERE status = 'enriched'
)"""


def _str_ok(path: str) -> str:
    return f"coalesce(json_type(txt, '{path}') = 'VARCHAR', false)"


def _parsed_cte(keep_unmatched: bool) -> str:
    ev = " AND ".join(_str_ok(f"$.apiUsageEvent.{f}") for f in ("apiVersion", "userId", "method", "path"))
    us = " AND ".join(_str_ok(f"$.user.{f}") for f in ("userId", "name", "email", "role"))
    user_obj = "coalesce(json_type(txt, '$.user') = 'OBJECT', false)"
    user_none = "coalesce(json_type(txt, '$.user'), 'NULL') = 'NULL'"
    user_ok = f"(({user_obj} AND {us}) OR {user_none})" if keep_unmatched else f"({user_obj} AND {us})"
    ts_kind = "json_type(txt, '$.timestamp')"
    ts_val = (f"CASE WHEN {ts_kind} IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.timestamp') AS BIGINT) "
              f"WHEN {ts_kind} = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.timestamp'), '[0-9]+') "
              f"THEN try_cast(json_extract_string(txt, '$.timestamp') AS BIGINT) END")
    return f"""
enr_msg AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
         "timestamp" AT TIME ZONE 'UTC' AS "timestamp", key, try(decode(value)) AS raw_txt
  FROM enriched_messages
), enr_json AS (
  SELECT *, CASE WHEN json_valid(raw_txt) THEN raw_txt END AS txt FROM enr_msg
), enr_kind AS (
  SELECT *, coalesce(json_type(txt) = 'OBJECT', false) AS is_obj,
         {ts_val} AS ts_ms,
         ({user_obj} AND {us}) AS has_user
  FROM enr_json
), enr_chk AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed_json'
         WHEN NOT (coalesce(json_type(txt, '$.apiUsageEvent') = 'OBJECT', false) AND {ev} AND {user_ok} AND ts_ms IS NOT NULL)
           THEN 'missing_field'
         WHEN NOT regexp_matches(json_extract_string(txt, '$.apiUsageEvent.userId'), '{_UUID_RE}')
              OR (has_user AND NOT regexp_matches(json_extract_string(txt, '$.user.userId'), '{_UUID_RE}')) THEN 'bad_uuid'
         WHEN json_extract_string(txt, '$.apiUsageEvent.method') NOT IN ('Get', 'Post', 'Put', 'Patch') THEN 'unknown_method'
         WHEN has_user AND json_extract_string(txt, '$.user.role') NOT IN ('SuperUser', 'Moderator', 'User') THEN 'unknown_role'
    END AS error
  FROM enr_kind
), parsed AS (
  SELECT topic, partition, "offset", "timestamp", key,
    CASE WHEN error IS NULL THEN json_extract_string(txt, '$.apiUsageEvent.apiVersion') END AS api_version,
    CASE WHEN error IS NULL THEN lower(json_extract_string(txt, '$.apiUsageEvent.userId')) END AS user_id,
    CASE WHEN error IS NULL THEN json_extract_string(txt, '$.apiUsageEvent.method') END AS method,
    CASE WHEN error IS NULL THEN json_extract_string(txt, '$.apiUsageEvent.path') END AS path,
    CASE WHEN error IS NULL AND has_user THEN lower(json_extract_string(txt, '$.user.userId')) END AS user_user_id,
    CASE WHEN error IS NULL AND has_user THEN json_extract_string(txt, '$.user.name') END AS name,
    CASE WHEN error IS NULL AND has_user THEN json_extract_string(txt, '$.user.email') END AS email,
    CASE WHEN error IS NULL AND has_user THEN json_extract_string(txt, '$.user.role') END AS role,
    CASE WHEN error IS NULL THEN make_timestamp(ts_ms * 1000) END AS enriched_at,
    error
  FROM enr_chk
), pvalid AS (SELECT * FROM parsed WHERE error IS NULL)"""


PARSED_CTE = _parsed_cte(False)
PARSED_KEEP_CTE = _parsed_cte(True)

_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'
LINES_CTE = f"""
up_lines AS (
  SELECT upload_file, line_no, file_modified AT TIME ZONE 'UTC' AS file_modified, regexp_replace(line, '\\r$', '') AS ln
  FROM user_uploads WHERE line_no <> 1
), up_split AS (
  SELECT *, regexp_full_match(ln, '(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*') AS wf,
         list_transform(regexp_extract_all(',' || ln, ',({_CSV_FIELD})', 1),
           lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM up_lines WHERE ln <> ''
), up_chk AS (
  SELECT *, CASE WHEN NOT wf OR len(f) <> 4 THEN 'malformed_row'
                 WHEN NOT regexp_matches(f[1], '{_UUID_RE}') THEN 'bad_uuid'
                 WHEN f[4] NOT IN ('SuperUser', 'Moderator', 'User') THEN 'unknown_role' END AS error
  FROM up_split
), lines AS (
  SELECT upload_file, line_no, file_modified,
         CASE WHEN error IS NULL THEN lower(f[1]) END AS user_id,
         CASE WHEN error IS NULL THEN f[2] END AS name,
         CASE WHEN error IS NULL THEN f[3] END AS email,
         CASE WHEN error IS NULL THEN f[4] END AS role,
         error
  FROM up_chk
), vlines AS (SELECT * FROM lines WHERE error IS NULL)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


def _merged(lines: str) -> str:
    """insert_if_absent over the given valid-line relation."""
    return f"""
firsts AS (
  SELECT user_id, arg_min(struct_pack(name := name, email := email, role := role),
                          struct_pack(m := file_modified, f := upload_file, n := line_no)) AS kept
  FROM {lines} GROUP BY user_id
), merged AS (
  SELECT user_id, name, email, role, 'store' AS source FROM dir_users
  UNION ALL
  SELECT user_id, kept.name, kept.email, kept.role, 'upload' FROM firsts
  WHERE user_id NOT IN (SELECT user_id FROM entries)
)"""


DECODE_FRAMES = _with(DECODED_CTE) + """
SELECT topic, partition, "offset", api_version, user_id, method, path, call_time, error FROM decoded"""

FRAME_ERROR_SUMMARY = _with(DECODED_CTE) + """
SELECT topic, error, count(*) AS frames, min(call_time) AS first_seen, max(call_time) AS last_seen
FROM decoded WHERE error IS NOT NULL GROUP BY ALL"""

TAP_EVENTS = _with(DECODED_CTE) + """
SELECT topic, partition, "offset",
       'Original message: KV{' || coalesce(decode(key), 'null') || ', ApiUsageEvent(' || api_version || ',' || user_id
       || ',' || method || ',' || path || ')}' AS line
FROM calls"""

USERS_FROM_KV = _with(ENTRIES_CTE) + "SELECT * FROM entries"

DIRECTORY_QUALITY = _with(ENTRIES_CTE) + """
SELECT 'directory' AS kind, coalesce(error, 'valid') AS status, count(*) AS keys FROM entries GROUP BY ALL
UNION ALL
SELECT split_part(key, ':', 1), 'other', count(*) FROM user_store
WHERE NOT regexp_matches(key, '^user:\\{[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\}$')
GROUP BY ALL"""

ENRICH_EVENTS = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + "SELECT * FROM enriched"

UNMATCHED_EVENTS = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT topic, partition, "offset", api_version, user_id, method, path, call_time FROM routed WHERE status = 'no_user'"""

ROUTE_EVENTS = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT topic, partition, "offset", user_id, status, failure FROM routed"""

ENRICH_KEEP_UNMATCHED = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT topic, partition, "offset", api_version, user_id, method, path, name, email, role, enriched_at
FROM routed WHERE status IN ('enriched', 'no_user')"""

FILTER_ROLE = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + "SELECT * FROM enriched WHERE role = 'User'"

ROUTE_OUTCOME_COUNTS = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT topic, date_trunc('hour', call_time) AS hour, outcome, count(*) AS messages FROM (
  SELECT topic, call_time, 'rejected' AS outcome FROM decoded WHERE error IS NOT NULL
  UNION ALL SELECT topic, call_time, status FROM routed) GROUP BY ALL"""

DIRECTORY_FAILURE_IMPACT = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT user_id, failure AS error, count(*) AS calls, min(call_time) AS first_call, max(call_time) AS last_call
FROM routed WHERE status = 'failure' GROUP BY ALL"""

FRAME_ALERTS = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT make_timestamp(epoch_us(enriched_at) // 30000000 * 30000000) AS window_start,
       make_timestamp(epoch_us(enriched_at) // 30000000 * 30000000 + 30000000) AS window_end,
       user_id, count(*) AS calls
FROM enriched GROUP BY ALL HAVING count(*) > 5"""

MONITOR_LIVE = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
, arrivals AS (
  SELECT topic, partition, "offset",
         max(call_time) OVER (PARTITION BY topic, partition ORDER BY "offset") AS arrived_at FROM decoded
)
SELECT make_timestamp(epoch_us(enriched_at) // 30000000 * 30000000) AS window_start,
       make_timestamp(epoch_us(enriched_at) // 30000000 * 30000000 + 30000000) AS window_end,
       user_id, count(*) AS calls
FROM enriched JOIN arrivals USING (topic, partition, "offset")
WHERE epoch_us(arrived_at) < epoch_us(enriched_at) // 30000000 * 30000000 + 40000000
GROUP BY ALL HAVING count(*) > 5"""

DISTINCT_USERS_PER_HOUR = _with(DECODED_CTE) + """
SELECT api_version, date_trunc('hour', call_time) AS hour, count(DISTINCT user_id) AS users, count(*) AS calls
FROM calls GROUP BY ALL"""

METHOD_PATH_USAGE = _with(DECODED_CTE) + """
SELECT api_version, method, path, count(*) AS calls, count(DISTINCT user_id) AS users FROM calls GROUP BY ALL"""

USER_CALL_TOTALS = _with(DECODED_CTE, ENTRIES_CTE) + """
SELECT user_id, count(*) AS calls, count(*) FILTER (WHERE api_version = 'api-v1') AS v1_calls,
       count(*) FILTER (WHERE api_version = 'api-v2') AS v2_calls,
       user_id IN (SELECT user_id FROM dir_users) AS known
FROM calls GROUP BY user_id"""

PATH_ANOMALIES = _with(DECODED_CTE) + """
SELECT user_id, kind, count(*) AS calls FROM (
  SELECT user_id, 'empty' AS kind FROM calls WHERE octet_length(path_bytes) = 0
  UNION ALL SELECT user_id, 'invalid_utf8' FROM calls WHERE try(decode(path_bytes)) IS NULL
  UNION ALL SELECT user_id, 'long' FROM calls WHERE octet_length(path_bytes) > 1000) GROUP BY ALL"""

NEW_USERS_PER_DAY = _with(DECODED_CTE, ENTRIES_CTE) + """
SELECT CAST(first AS DATE) AS day, count(*) AS new_users,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM dir_users)) AS known
FROM (SELECT user_id, min(call_time) AT TIME ZONE 'UTC' AS first FROM calls GROUP BY user_id) GROUP BY ALL"""

CALLS_BY_ROLE_HOUR = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT date_trunc('hour', enriched_at) AS hour, role, api_version, count(*) AS calls, count(DISTINCT user_id) AS users
FROM enriched GROUP BY ALL"""

VERSION_USAGE_BY_USER = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT user_id, count(*) FILTER (WHERE api_version = 'api-v1') AS v1_calls,
       count(*) FILTER (WHERE api_version = 'api-v2') AS v2_calls,
       (count(*) FILTER (WHERE api_version = 'api-v1'))::DOUBLE / count(*) AS v1_share,
       max(enriched_at) FILTER (WHERE api_version = 'api-v1') AS last_v1_call
FROM enriched GROUP BY user_id"""

TOP_USERS_PER_DAY = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT day, rank, user_id, calls FROM (
  SELECT day, user_id, calls, row_number() OVER (PARTITION BY day ORDER BY calls DESC, user_id) AS rank
  FROM (SELECT CAST(enriched_at AS DATE) AS day, user_id, count(*) AS calls FROM enriched GROUP BY ALL))
WHERE rank <= 10"""

UNKNOWN_USER_REPORT = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE, LINES_CTE) + """
SELECT user_id, count(*) AS calls, min(call_time) AS first_call, max(call_time) AS last_call,
       count(DISTINCT api_version) AS versions, user_id IN (SELECT user_id FROM vlines) AS uploaded
FROM routed WHERE status = 'no_user' GROUP BY user_id"""

ENRICHED_FROM_JSON = _with(PARSED_CTE) + """
SELECT topic, partition, "offset", api_version, user_id, method, path, user_user_id, name, email, role, enriched_at, error
FROM parsed"""

USER_KEY_NAME = _with(PARSED_KEEP_CTE) + """
SELECT topic, partition, "offset", user_id, CASE WHEN user_user_id IS NULL THEN 'Unknown' ELSE name END AS name, enriched_at
FROM pvalid"""

TAIL_ENRICHED = _with(PARSED_KEEP_CTE) + """
SELECT topic, partition, "offset",
       CASE WHEN error IS NULL THEN 'Key: ' || coalesce(decode(key), 'null') || ', Value: ApiUsageEvent(' || api_version
            || ',' || user_id || ',' || method || ',' || path || ')' END AS line, error
FROM parsed"""

ENRICHED_ERROR_SUMMARY = _with(PARSED_CTE) + """
SELECT date_trunc('hour', "timestamp") AS hour, error, count(*) AS messages FROM parsed WHERE error IS NOT NULL GROUP BY ALL"""

_WINDOWS = """
SELECT make_timestamp(epoch_us({t}) // 30000000 * 30000000) AS window_start,
       make_timestamp(epoch_us({t}) // 30000000 * 30000000 + 30000000) AS window_end,
       user_id, count(*) AS calls{extra}
FROM {src} GROUP BY ALL"""

COUNT_PER_USER = _with(PARSED_CTE) + _WINDOWS.format(t="enriched_at", src="pvalid", extra="")
RATE_ALERTS = COUNT_PER_USER + " HAVING count(*) > 5"
RATE_ALERTS_BY_ROLE = _with(PARSED_CTE) + _WINDOWS.format(
    t="enriched_at", src="(SELECT * FROM pvalid WHERE role = 'User')", extra="") + " HAVING count(*) > 5"
RATE_ALERTS_READ_TIME = _with(PARSED_CTE) + _WINDOWS.format(t='"timestamp"', src="pvalid", extra="") + " HAVING count(*) > 5"
RATE_ALERTS_WITH_UNMATCHED = _with(PARSED_KEEP_CTE) + _WINDOWS.format(
    t="enriched_at", src="pvalid", extra=", count(*) FILTER (WHERE user_user_id IS NULL) AS unmatched") + " HAVING count(*) > 5"

WRITE_ALERTS = _with(PARSED_CTE) + """
SELECT window_start, user_id, 'User ID: ' || user_id || ', Count: ' || calls AS line FROM (""" + _WINDOWS.format(
    t="enriched_at", src="pvalid", extra="") + " HAVING count(*) > 5)"

ALERTS_PER_HOUR = _with(PARSED_CTE) + """
SELECT date_trunc('hour', window_start) AS hour, count(*) AS alerts, count(DISTINCT user_id) AS users, max(calls) AS max_calls
FROM (""" + _WINDOWS.format(t="enriched_at", src="pvalid", extra="") + " HAVING count(*) > 5) GROUP BY ALL"

ALERTS_WITH_USER = _with(PARSED_CTE, ENTRIES_CTE) + """
SELECT a.*, u.name, u.email, u.role FROM (""" + _WINDOWS.format(
    t="enriched_at", src="pvalid", extra="") + " HAVING count(*) > 5) a LEFT JOIN dir_users u USING (user_id)"

PEAK_WINDOW_PER_USER = _with(PARSED_CTE) + """
SELECT user_id, max(calls) AS peak_calls, arg_min(window_start, struct_pack(c := -calls, s := window_start)) AS peak_window_start,
       count(*) AS windows, sum(calls) AS calls
FROM (""" + _WINDOWS.format(t="enriched_at", src="pvalid", extra="") + ") GROUP BY user_id"

ALERT_EPISODES = _with(PARSED_CTE) + """
SELECT user_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       sum(calls) AS calls, max(calls) AS peak_calls
FROM (SELECT *, epoch(window_start) // 30 - row_number() OVER (PARTITION BY user_id ORDER BY window_start) AS grp
      FROM (""" + _WINDOWS.format(t="enriched_at", src="pvalid", extra="") + """ HAVING count(*) > 5))
GROUP BY user_id, grp"""

USER_BASELINE_ALERTS = _with(PARSED_CTE) + """
, w AS (""" + _WINDOWS.format(t="enriched_at", src="pvalid", extra="") + """)
, s AS (SELECT user_id, avg(calls) + 3 * stddev_pop(calls) AS baseline FROM w GROUP BY user_id HAVING count(*) >= 10)
SELECT w.window_start, w.user_id, w.calls, s.baseline FROM w JOIN s USING (user_id)
WHERE w.calls > greatest(5, s.baseline)"""

LATE_MESSAGES = _with(PARSED_CTE) + """
SELECT date_trunc('hour', make_timestamp(epoch_us(enriched_at) // 30000000 * 30000000)) AS hour,
       count(*) AS late_messages, count(DISTINCT user_id) AS users,
       max((epoch_us("timestamp") - epoch_us(enriched_at)) / 1e6) AS max_delay_seconds
FROM pvalid
WHERE epoch_us("timestamp") >= epoch_us(enriched_at) // 30000000 * 30000000 + 40000000
GROUP BY ALL"""

ARRIVAL_DELAY_STATS = _with(PARSED_KEEP_CTE) + """
SELECT date_trunc('hour', enriched_at) AS hour, count(*) AS messages,
       quantile_disc(d, 0.5) AS p50_ms, quantile_disc(d, 0.99) AS p99_ms, max(d) AS max_ms
FROM (SELECT enriched_at, epoch_ms("timestamp") - epoch_ms(enriched_at) AS d FROM pvalid) GROUP BY ALL"""

STALE_ENRICHMENT = _with(PARSED_CTE, ENTRIES_CTE) + """
SELECT topic, partition, "offset", user_id, changed FROM (
  SELECT p.topic, p.partition, p."offset", p.user_id,
         list_filter([CASE WHEN p.name <> u.name THEN 'name' END, CASE WHEN p.email <> u.email THEN 'email' END,
                      CASE WHEN p.role <> u.role THEN 'role' END], lambda x: x IS NOT NULL) AS changed
  FROM pvalid p JOIN dir_users u USING (user_id)) WHERE len(changed) > 0"""

READ_USERS_CSV = _with(LINES_CTE) + """
SELECT upload_file, line_no, user_id, name, email, role, error FROM lines"""

UPLOAD_FILE_STATUS = _with(LINES_CTE) + """
SELECT f.upload_file, f.file_modified, coalesce(s.lines, 0) AS lines, coalesce(s.bad_lines, 0) AS bad_lines,
       coalesce(s.bad_lines, 0) = 0 AS accepted, s.first_error_line, s.first_error
FROM (SELECT upload_file, max(file_modified) AT TIME ZONE 'UTC' AS file_modified FROM user_uploads GROUP BY ALL) f
LEFT JOIN (SELECT upload_file, count(*) AS lines, count(error) AS bad_lines,
                  min(line_no) FILTER (WHERE error IS NOT NULL) AS first_error_line,
                  arg_min(error, line_no) FILTER (WHERE error IS NOT NULL) AS first_error
           FROM lines GROUP BY ALL) s USING (upload_file)"""

INSERT_IF_ABSENT = _with(LINES_CTE, ENTRIES_CTE, _merged("vlines")) + "SELECT * FROM merged"

LOAD_USERS = _with(LINES_CTE, ENTRIES_CTE, """
accepted AS (SELECT * FROM vlines WHERE upload_file NOT IN (SELECT upload_file FROM lines WHERE error IS NOT NULL))""",
                   _merged("accepted")) + "SELECT * FROM merged"

LOAD_REPORT = _with(LINES_CTE, ENTRIES_CTE) + """
SELECT upload_file, line_no, user_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM entries)
             AND row_number() OVER (PARTITION BY user_id ORDER BY file_modified, upload_file, line_no) = 1
            THEN 'uploaded' ELSE 'already_exists' END AS outcome
FROM vlines"""

DIRECTORY_ROLE_COUNTS = _with(LINES_CTE, ENTRIES_CTE, _merged("vlines")) + """
SELECT r.role, count(m.user_id) AS users, count(m.user_id) FILTER (WHERE m.source = 'upload') AS uploaded
FROM (VALUES ('SuperUser'), ('Moderator'), ('User')) r(role) LEFT JOIN merged m USING (role) GROUP BY r.role"""

UPLOAD_CONFLICTS = _with(LINES_CTE, ENTRIES_CTE, _merged("vlines")) + """
, t AS (SELECT user_id, name, email, role, 1 AS line, false AS stored FROM vlines
        UNION ALL SELECT user_id, name, email, role, 0, true FROM dir_users WHERE user_id IN (SELECT user_id FROM vlines))
SELECT s.*, m.name AS kept_name, m.email AS kept_email, m.role AS kept_role FROM (
  SELECT user_id, count(DISTINCT (name, email, role)) AS variants, sum(line) AS lines, bool_or(stored) AS stored
  FROM t GROUP BY user_id HAVING count(DISTINCT (name, email, role)) >= 2) s LEFT JOIN merged m USING (user_id)"""

OFFSET_RESETS = """
SELECT group_id, topic, partition, committed_at, next_offset, previous_offset, previous_offset - next_offset AS rewind FROM (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, next_offset) AS previous_offset
  FROM (SELECT DISTINCT group_id, topic, partition, committed_at AT TIME ZONE 'UTC' AS committed_at, next_offset
        FROM consumer_commits))
WHERE next_offset < previous_offset"""

CONSUMER_LAG = """
WITH latest AS (
  SELECT group_id, topic, partition,
         arg_max(next_offset, struct_pack(c := committed_at, o := next_offset)) AS committed_offset,
         max(committed_at) AT TIME ZONE 'UTC' AS committed_at
  FROM consumer_commits GROUP BY ALL
), ends AS (
  SELECT topic, partition, max("offset") + 1 AS log_end FROM (
    SELECT topic, partition, "offset" FROM api_frames WHERE topic IN ('api-v1', 'api-v2')
    UNION ALL SELECT topic, partition, "offset" FROM enriched_messages) GROUP BY ALL
)
SELECT l.group_id, l.topic, l.partition, l.committed_offset, l.committed_at, e.log_end, e.log_end - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e USING (topic, partition)"""

_ALL_MESSAGES = """(SELECT topic, partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", value FROM api_frames
  UNION ALL SELECT topic, partition, "offset", "timestamp" AT TIME ZONE 'UTC', value FROM enriched_messages)"""

OFFSET_GAPS = f"""
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing FROM (
  SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
  FROM (SELECT DISTINCT topic, partition, "offset" FROM {_ALL_MESSAGES}))
WHERE "offset" > prev + 1"""

DUPLICATE_MESSAGES = f"""
SELECT topic, rows, messages, rows - messages AS repeated_rows, null_values, distinct_values,
       messages - null_values - distinct_values AS repeated_values FROM (
  SELECT topic, sum(copies) AS rows, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
         count(DISTINCT value) AS distinct_values
  FROM (SELECT topic, partition, "offset", count(*) AS copies, any_value(value) AS value FROM {_ALL_MESSAGES} GROUP BY ALL)
  GROUP BY topic)"""

HOURLY_TOPIC_VOLUME = f"""
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS messages,
       sum(coalesce(octet_length(value), 0)) AS bytes, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM {_ALL_MESSAGES}) GROUP BY ALL"""

OUT_OF_ORDER_FRAMES = """
SELECT topic, partition, "offset", "timestamp", (epoch_us(m) - epoch_us("timestamp")) / 1e6 AS lag_seconds FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
               "timestamp" AT TIME ZONE 'UTC' AS "timestamp" FROM api_frames))
WHERE epoch_us(m) - epoch_us("timestamp") > 60000000"""

ENCODE_FRAMES = _with(DECODED_CTE) + """
SELECT api_version AS topic, partition, "offset",
       unhex(replace(user_id, '-', '')) || unhex(CASE method WHEN 'Get' THEN '01' WHEN 'Post' THEN '02'
                                                 WHEN 'Put' THEN '03' ELSE '04' END) || encode(path) AS value
FROM calls"""


def _csv_field(x: str) -> str:
    return f"""CASE WHEN regexp_matches({x}, '[,"\\r\\n]') THEN '"' || replace({x}, '"', '""') || '"' ELSE {x} END"""


USERS_TO_CSV = _with(ENTRIES_CTE) + f"""
SELECT user_id, {_csv_field('user_id')} || ',' || {_csv_field('name')} || ',' || {_csv_field('email')} || ','
       || {_csv_field('role')} AS line
FROM dir_users"""

USERS_TO_KV = _with(ENTRIES_CTE) + """
SELECT 'user:{' || user_id || '}' AS key,
       json_object('userId', user_id, 'name', name, 'email', email, 'role', role)::VARCHAR AS value
FROM dir_users"""

ENRICHED_TO_JSON = _with(PARSED_CTE) + """
SELECT topic, partition, "offset",
       json_object('apiUsageEvent', json_object('apiVersion', api_version, 'userId', user_id, 'method', method, 'path', path),
                   'user', json_object('userId', user_user_id, 'name', name, 'email', email, 'role', role),
                   'timestamp', epoch_ms(enriched_at))::VARCHAR AS value
FROM pvalid"""

ENRICH_BACKFILL = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT topic, partition, "offset",
       json_object('apiUsageEvent', json_object('apiVersion', api_version, 'userId', user_id, 'method', method, 'path', path),
                   'user', json_object('userId', user_id, 'name', name, 'email', email, 'role', role),
                   'timestamp', epoch_ms(enriched_at))::VARCHAR AS value
FROM enriched"""

READ_DIRECTORY = _with(DECODED_CTE, ENTRIES_CTE) + """
SELECT * FROM dir_users WHERE user_id IN (SELECT user_id FROM calls)"""

WRITE_DIRECTORY = _with(LINES_CTE, ENTRIES_CTE, _merged("vlines")) + "SELECT user_id, name, email, role FROM merged"

REPROCESS_UNMATCHED = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE, LINES_CTE, """
accepted AS (SELECT * FROM vlines WHERE upload_file NOT IN (SELECT upload_file FROM lines WHERE error IS NOT NULL))""",
                            _merged("accepted")) + """
SELECT r.topic, r.partition, r."offset", r.user_id, m.name, m.email, m.role, r.enriched_at
FROM routed r JOIN merged m USING (user_id) WHERE r.status = 'no_user'"""

RESUME_ENRICHMENT = _with(DECODED_CTE, ENTRIES_CTE) + """
, points AS (
  SELECT topic, partition, arg_max(next_offset, struct_pack(c := committed_at, o := next_offset)) AS resume_offset
  FROM consumer_commits WHERE group_id = 'api-enricher' GROUP BY ALL
), outcomes AS (
  SELECT d.topic, d.partition, d."offset",
         CASE WHEN d.error IS NOT NULL THEN 'rejected' WHEN e.user_id IS NULL THEN 'no_user'
              WHEN e.error IS NOT NULL THEN 'failure' ELSE 'enriched' END AS outcome
  FROM decoded d LEFT JOIN entries e USING (user_id)
), parts AS (SELECT DISTINCT topic, partition FROM api_frames WHERE topic IN ('api-v1', 'api-v2'))
SELECT p.topic, p.partition, pt.resume_offset,
       count(o.outcome) AS messages,
       count(*) FILTER (WHERE o.outcome = 'enriched') AS enriched,
       count(*) FILTER (WHERE o.outcome = 'no_user') AS no_user,
       count(*) FILTER (WHERE o.outcome = 'failure') AS failure,
       count(*) FILTER (WHERE o.outcome = 'rejected') AS rejected
FROM parts p LEFT JOIN points pt USING (topic, partition)
LEFT JOIN outcomes o ON o.topic = p.topic AND o.partition = p.partition
     AND (pt.resume_offset IS NULL OR o."offset" >= pt.resume_offset)
GROUP BY ALL"""

# Streams replayed to the end give the batch results.
ENRICH_STREAM = ENRICH_EVENTS
LOAD_USERS_STREAM = LOAD_USERS
TAIL_ENRICHED_STREAM = TAIL_ENRICHED

STREAM_ROUTE_COUNTS = _with(DECODED_CTE, ENTRIES_CTE, ROUTED_CTE) + """
SELECT topic, outcome, count(*) AS messages FROM (
  SELECT topic, 'rejected' AS outcome FROM decoded WHERE error IS NOT NULL
  UNION ALL SELECT topic, status FROM routed) GROUP BY ALL"""

RATE_ALERTS_STREAM = _with(PARSED_CTE) + _WINDOWS.format(
    t="enriched_at",
    src="""(SELECT * FROM pvalid
            WHERE epoch_us("timestamp") < epoch_us(enriched_at) // 30000000 * 30000000 + 40000000)""",
    extra="") + " HAVING count(*) > 5"

UPLOAD_FILE_ADDITIONS = _with(LINES_CTE, ENTRIES_CTE, """
accepted AS (SELECT * FROM vlines WHERE upload_file NOT IN (SELECT upload_file FROM lines WHERE error IS NOT NULL))""",
                              _merged("accepted")) + """
, winners AS (
  SELECT user_id, arg_min(upload_file, struct_pack(m := file_modified, f := upload_file, n := line_no)) AS upload_file
  FROM accepted GROUP BY user_id
)
SELECT f.upload_file, f.file_modified, coalesce(s.bad_lines, 0) = 0 AS accepted, coalesce(s.lines, 0) AS lines,
       coalesce(s.bad_lines, 0) AS bad_lines,
       (SELECT count(*) FROM winners w JOIN merged m USING (user_id)
        WHERE m.source = 'upload' AND w.upload_file = f.upload_file) AS added
FROM (SELECT upload_file, max(file_modified) AT TIME ZONE 'UTC' AS file_modified FROM user_uploads GROUP BY ALL) f
LEFT JOIN (SELECT upload_file, count(*) AS lines, count(error) AS bad_lines FROM lines GROUP BY ALL) s USING (upload_file)"""
