"""Schemas, value domains and defaults shared by every job."""

from pyspark.sql import types as T

# HTTP method names by their one-byte code in a call frame (1-4).
METHOD_CODES = {1: "Get", 2: "Post", 3: "Put", 4: "Patch"}
METHODS = tuple(METHOD_CODES.values())

# Directory roles, matched exactly and case-sensitively.
ROLES = ("SuperUser", "Moderator", "User")

# Raw API topics read by the enricher.
API_TOPICS = ("api-v1", "api-v2")

# Header line of a user upload file.
CSV_HEADER = "UUID,Name,Email,Role"

# A canonical UUID in either case, and its lower-case directory form.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
LOWER_UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
DIRECTORY_KEY_PATTERN = r"^user:\{(" + LOWER_UUID + r")\}\z"

# Rate alert defaults: more than THRESHOLD calls in one WINDOW_SECONDS tumbling window.
WINDOW_SECONDS = 30
THRESHOLD = 5

# Schema of a broker message as dumped from a topic.
RAW_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

USER_STORE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

USER_UPLOADS = T.StructType([
    T.StructField("upload_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
])

CONSUMER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

USER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
])

MESSAGE_KEY = ["topic", "partition", "offset"]
