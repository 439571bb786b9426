"""Typed schemas of the catalog tables, the logs and the JSON documents.

Flags are TINYINT (1, 0 or NULL, where NULL is neither), keys BIGINT and
times TIMESTAMP_NTZ holding UTC.  Every reader applies one of these schemas so
that no job depends on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("is_valid", T.ByteType()),
    T.StructField("current_run_finished", T.ByteType()),
    T.StructField("video_count", T.IntegerType()),
    T.StructField("unsorted_count", T.IntegerType()),
    T.StructField("very_good_unused", T.IntegerType()),
    T.StructField("good_unused", T.IntegerType()),
    T.StructField("last_used_at", T.TimestampNTZType()),
])

VIDEOS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("init_ytdlp", T.ByteType()),
    T.StructField("id_zeitpunkt_ytdlp", T.TimestampNTZType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("upload_date", T.DateType()),
    T.StructField("description", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("mode1", T.ByteType()),
    T.StructField("mode2", T.ByteType()),
    T.StructField("is_transformed", T.ByteType()),
    T.StructField("used_count", T.IntegerType()),
    T.StructField("last_used", T.TimestampNTZType()),
    T.StructField("is_valid", T.ByteType()),
    T.StructField("is_physical", T.ByteType()),
])

PLAYLIST_CONFIG = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("use_sehr_gut", T.ByteType()),
    T.StructField("use_gut", T.ByteType()),
    T.StructField("use_pending", T.ByteType()),
    T.StructField("use_e3_status", T.ByteType()),
    T.StructField("use_mode1", T.ByteType()),
    T.StructField("use_mode2", T.ByteType()),
    T.StructField("time_gt", T.IntegerType()),
    T.StructField("time_lt", T.IntegerType()),
    T.StructField("min_width", T.IntegerType()),
    T.StructField("only_rot", T.ByteType()),
    T.StructField("max_used", T.IntegerType()),
    T.StructField("max_per_acc", T.IntegerType()),
    T.StructField("worklist_mode", T.StringType()),
])

PLAYLIST_QUEUE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("video_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("sort_order", T.LongType()),
    T.StructField("is_processed", T.ByteType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PRESORT_QUEUE = T.StructType([
    T.StructField("queue_pos", T.LongType()),
    T.StructField("video_id", T.LongType()),
])

APPLIED_DECISIONS = T.StructType([T.StructField("seq", T.LongType())])

CURSORS = T.StructType([
    T.StructField("queue", T.StringType()),
    T.StructField("cursor", T.LongType()),
])

SIDECARS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

FEEDS = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("rating", T.StringType()),
])

DECISIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("queue", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("action", T.StringType()),
])

MEDIA_FILES = T.StructType([
    T.StructField("rel_path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])

TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "videos": VIDEOS,
    "playlist_config": PLAYLIST_CONFIG,
    "playlist_queue": PLAYLIST_QUEUE,
    "presort_queue": PRESORT_QUEUE,
    "cursors": CURSORS,
    "sidecars": SIDECARS,
    "feeds": FEEDS,
    "ratings": RATINGS,
    "decisions": DECISIONS,
    "applied_decisions": APPLIED_DECISIONS,
    "media_files": MEDIA_FILES,
    "roster_lines": TEXT_LINES,
    "archive_lines": TEXT_LINES,
}

# Fields of a sidecar record that the catalog uses; others are ignored.  All are
# read as text, so that no value's type makes a record unreadable.
SIDECAR_JSON = T.StructType([T.StructField(name, T.StringType()) for name in (
    "id", "uploader", "uploader_id", "duration", "width", "height", "view_count", "description", "upload_date")])

FORMAT = T.StructType([
    T.StructField("format_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("vcodec", T.StringType()),
    T.StructField("acodec", T.StringType()),
    T.StructField("ext", T.StringType()),
])

FEED_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("webpage_url", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("formats", T.ArrayType(FORMAT)),
])

# A saved account listing.  A document without ``entries`` is itself one
# entry, so the entry fields are declared at the top level as well.
FEED_JSON = T.StructType(
    [T.StructField("entries", T.ArrayType(FEED_ENTRY)), T.StructField("uploader", T.StringType())]
    + list(FEED_ENTRY.fields)
)

VIDEO_COLUMNS = [f.name for f in VIDEOS.fields]
ACCOUNT_COLUMNS = [f.name for f in ACCOUNTS.fields]
