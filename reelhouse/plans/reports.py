"""Report queries over a catalog location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import reports
from reelhouse.plans.sqlparts import ACCOUNT_DIRECTORY, OWNED_VIDEOS
from reelhouse.sources.tables import read_table


def account_counts(spark: SparkSession, location: str) -> DataFrame:
    return reports.account_counts(read_table(spark, location, "accounts"))


def video_stats(spark: SparkSession, location: str) -> DataFrame:
    return reports.video_stats(read_table(spark, location, "accounts"), read_table(spark, location, "videos"))


def account_counters(spark: SparkSession, location: str) -> DataFrame:
    return reports.account_counters(read_table(spark, location, "accounts"),
                                    read_table(spark, location, "videos"))


def top_accounts(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    return reports.top_accounts(read_table(spark, location, "accounts"),
                                read_table(spark, location, "videos"), k)


def top_backlog(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    return reports.top_backlog(read_table(spark, location, "accounts"),
                               read_table(spark, location, "videos"), k)


def video_counts(spark: SparkSession, location: str) -> DataFrame:
    return reports.video_counts(read_table(spark, location, "videos"), read_table(spark, location, "accounts"))


def status_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return reports.status_breakdown(read_table(spark, location, "videos"))


def orphan_videos(spark: SparkSession, location: str) -> DataFrame:
    return reports.orphan_videos(read_table(spark, location, "videos"), read_table(spark, location, "accounts"))


def queue_share(spark: SparkSession, location: str) -> DataFrame:
    return reports.queue_share(read_table(spark, location, "accounts"),
                               read_table(spark, location, "playlist_queue"))


def recent_activity(spark: SparkSession, location: str, as_of: dt.date = dt.date(2026, 12, 31),
                    days: int = 7) -> DataFrame:
    return reports.recent_activity(read_table(spark, location, "videos"), as_of, days)


def storage_usage(spark: SparkSession, location: str) -> DataFrame:
    return reports.storage_usage(read_table(spark, location, "media_files"))


def reconcile_files(spark: SparkSession, location: str) -> DataFrame:
    return reports.reconcile_files(read_table(spark, location, "videos"),
                                   read_table(spark, location, "media_files"))


def orphan_media_files(spark: SparkSession, location: str) -> DataFrame:
    return reports.orphan_media_files(read_table(spark, location, "media_files"),
                                      read_table(spark, location, "videos"))


def mark_missing_files(spark: SparkSession, location: str) -> DataFrame:
    return reports.mark_missing_files(read_table(spark, location, "videos"),
                                      read_table(spark, location, "media_files"))


# Reference SQL (DuckDB) of each report, over the catalog tables as views.
ACCOUNT_COUNTS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE is_valid = 1) AS active,
       count(*) FILTER (WHERE is_valid = 0) AS blocked
FROM accounts
"""

VIDEO_STATS_SQL = f"""
WITH {ACCOUNT_DIRECTORY}, {OWNED_VIDEOS},
agg AS (
  SELECT owner_id, count(*) AS total_videos,
         count(*) FILTER (WHERE status = 'sehr_gut') AS sehr_gut_count,
         count(*) FILTER (WHERE status = 'gut') AS gut_count,
         count(*) FILTER (WHERE status = 'e3') AS e3_count,
         count(*) FILTER (WHERE status = 'pending') AS pending_count,
         count(*) FILTER (WHERE status = 'unbrauchbar') AS unbrauchbar_count,
         round(avg(used_count), 4) AS avg_usage, max(last_used) AS last_activity,
         sum(is_transformed) AS transformed_count
  FROM owned WHERE owner_id IS NOT NULL GROUP BY owner_id)
SELECT a.account_id, a.username, a.is_valid,
       coalesce(g.total_videos, 0), coalesce(g.sehr_gut_count, 0), coalesce(g.gut_count, 0),
       coalesce(g.e3_count, 0), coalesce(g.pending_count, 0), coalesce(g.unbrauchbar_count, 0),
       g.avg_usage, g.last_activity, g.transformed_count
FROM accounts a LEFT JOIN agg g ON g.owner_id = a.account_id
"""

ACCOUNT_COUNTERS_SQL = f"""
WITH {ACCOUNT_DIRECTORY}, {OWNED_VIDEOS},
agg AS (SELECT owner_id, count(*) AS vc, count(*) FILTER (WHERE status = 'pending') AS uc
        FROM owned WHERE owner_id IS NOT NULL GROUP BY owner_id)
SELECT a.account_id, a.username, a.is_valid, a.current_run_finished,
       coalesce(g.vc, 0) AS video_count, coalesce(g.uc, 0) AS unsorted_count,
       a.very_good_unused, a.good_unused, a.last_used_at
FROM accounts a LEFT JOIN agg g ON g.owner_id = a.account_id
"""

TOP_ACCOUNTS_SQL = f"""
WITH {ACCOUNT_DIRECTORY}, {OWNED_VIDEOS},
agg AS (SELECT owner_id, count(*) AS n FROM owned WHERE owner_id IS NOT NULL GROUP BY owner_id),
ranked AS (
  SELECT a.username, coalesce(g.n, 0) AS video_count,
         row_number() OVER (ORDER BY coalesce(g.n, 0) DESC, a.username) AS rank
  FROM accounts a LEFT JOIN agg g ON g.owner_id = a.account_id WHERE a.is_valid = 1)
SELECT rank, username, video_count FROM ranked WHERE rank <= 5
"""

TOP_BACKLOG_SQL = f"""
WITH {ACCOUNT_DIRECTORY}, {OWNED_VIDEOS},
agg AS (SELECT owner_id, count(*) AS n FROM owned
        WHERE owner_id IS NOT NULL AND status = 'pending' AND is_physical = 1 GROUP BY owner_id),
ranked AS (
  SELECT a.username, g.n AS backlog, row_number() OVER (ORDER BY g.n DESC, a.username) AS rank
  FROM accounts a JOIN agg g ON g.owner_id = a.account_id WHERE a.is_valid = 1 AND g.n > 0)
SELECT rank, username, backlog FROM ranked WHERE rank <= 10
"""

VIDEO_COUNTS_SQL = f"""
WITH {ACCOUNT_DIRECTORY}, {OWNED_VIDEOS}
SELECT count(*) AS total,
       count(*) FILTER (WHERE is_physical = 1) AS physical,
       count(*) FILTER (WHERE status = 'pending' AND is_physical = 1 AND owner_valid = 1) AS pending_valid,
       count(*) FILTER (WHERE status = 'pending' AND owner_valid = 0) AS pending_blocked,
       count(*) FILTER (WHERE status = 'pending') AS pending_all,
       count(*) FILTER (WHERE status = 'sehr_gut') AS sehr_gut,
       count(*) FILTER (WHERE status = 'gut') AS gut,
       count(*) FILTER (WHERE status = 'e3') AS e3,
       count(*) FILTER (WHERE status = 'unbrauchbar') AS unbrauchbar
FROM owned
"""

STATUS_BREAKDOWN_SQL = """
SELECT status, count(*) AS n, sum(count(*)) OVER () AS total
FROM videos WHERE status IS NOT NULL AND status <> 'pending' GROUP BY status
"""

ORPHAN_VIDEOS_SQL = """
SELECT id, video_id, account, status, is_physical FROM videos v
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE lower(rtrim(a.username)) = lower(rtrim(v.account)))
"""

QUEUE_SHARE_SQL = """
SELECT a.account_id, a.username, count(q.id) AS queued_count
FROM accounts a LEFT JOIN playlist_queue q ON q.account_id = a.account_id
GROUP BY a.account_id, a.username
"""

RECENT_ACTIVITY_SQL = """
SELECT DATE '2026-12-31' AS as_of,
       count(*) FILTER (WHERE CAST(id_zeitpunkt_ytdlp AS DATE) >= DATE '2026-12-24') AS synced,
       CAST(NULL AS BIGINT) AS classified,
       count(*) FILTER (WHERE CAST(last_used AS DATE) >= DATE '2026-12-24') AS used
FROM videos
"""

STORAGE_USAGE_SQL = """
SELECT count(*) FILTER (WHERE ends_with(rel_path, '.mp4')) AS mp4_files,
       count(*) FILTER (WHERE ends_with(rel_path, '.info.json')) AS json_files,
       count(*) FILTER (WHERE NOT ends_with(rel_path, '.mp4') AND NOT ends_with(rel_path, '.info.json')) AS other_files,
       coalesce(sum(length), 0) AS total_bytes
FROM media_files
"""

RECONCILE_FILES_SQL = """
WITH checked AS (
  SELECT v.id, v.rel_path,
         EXISTS (SELECT 1 FROM media_files m WHERE m.rel_path = v.rel_path) AS found
  FROM videos v WHERE v.is_physical = 1 AND (v.rel_path IS NULL OR v.rel_path <> ''))
SELECT id, rel_path, found,
       count(*) FILTER (WHERE found) OVER () AS found_total,
       count(*) FILTER (WHERE NOT found) OVER () AS missing_total
FROM checked
"""

ORPHAN_MEDIA_FILES_SQL = """
WITH listed AS (
  SELECT rel_path, regexp_replace(string_split(rel_path, '/')[-1], '(\\.info\\.json|\\.mp4)$', '') AS video_id,
         length
  FROM media_files WHERE ends_with(rel_path, '.mp4') OR ends_with(rel_path, '.info.json'))
SELECT * FROM listed WHERE video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL)
"""

MARK_MISSING_FILES_SQL = """
WITH missing AS (
  SELECT v.id FROM videos v WHERE v.is_physical = 1 AND (v.rel_path IS NULL OR v.rel_path <> '')
    AND NOT EXISTS (SELECT 1 FROM media_files m WHERE m.rel_path = v.rel_path))
SELECT id, init_ytdlp, id_zeitpunkt_ytdlp, video_id, duration, width, height, view_count, upload_date,
       description, rel_path, account, added_at, status, mode1, mode2, is_transformed, used_count, last_used,
       is_valid, CASE WHEN id IN (SELECT id FROM missing) THEN 0 ELSE is_physical END AS is_physical
FROM videos
"""
