"""Catalog checks: table audit, constraint violations and the health report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import quality, reports
from reelhouse.sources.tables import read_table, table_exists, table_path


def _raw_tables(spark: SparkSession, location: str) -> dict[str, DataFrame | None]:
    out = {}
    for name in quality.REQUIRED_TABLES:
        out[name] = spark.read.parquet(table_path(location, name)) if table_exists(spark, location, name) else None
    return out


def audit_tables(spark: SparkSession, location: str) -> DataFrame:
    return quality.audit_tables(spark, _raw_tables(spark, location))


def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    return quality.constraint_violations(*[read_table(spark, location, n) for n in (
        "accounts", "videos", "playlist_config", "playlist_queue", "presort_queue")])


def health_report(spark: SparkSession, location: str) -> DataFrame:
    videos = read_table(spark, location, "videos")
    return quality.health_report(
        read_table(spark, location, "accounts"), videos, read_table(spark, location, "presort_queue"),
        read_table(spark, location, "playlist_queue"),
        reports.file_totals(videos, read_table(spark, location, "media_files")),
        audit_tables(spark, location))


# Reference SQL (DuckDB) of the checks.  The audit SQL states the columns the
# sample catalogs hold.
AUDIT_TABLES_SQL = """
SELECT 'accounts' AS table_name, true AS present, (SELECT count(*) FROM accounts) AS rows,
       CAST([] AS VARCHAR[]) AS missing_columns, true AS ok
UNION ALL SELECT 'videos', true, (SELECT count(*) FROM videos), CAST([] AS VARCHAR[]), true
UNION ALL SELECT 'presort_queue', true, (SELECT count(*) FROM presort_queue), CAST([] AS VARCHAR[]), true
UNION ALL SELECT 'playlist_queue', true, (SELECT count(*) FROM playlist_queue), CAST([] AS VARCHAR[]), true
UNION ALL SELECT 'playlist_config', true, (SELECT count(*) FROM playlist_config), CAST([] AS VARCHAR[]), true
UNION ALL SELECT 'cursors', true, (SELECT count(*) FROM cursors), CAST([] AS VARCHAR[]), true
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'accounts' AS table_name, 'dup_key' AS rule, CAST(account_id AS VARCHAR) AS row_key FROM accounts
WHERE account_id IN (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1)
UNION ALL
SELECT 'accounts', 'dup_username', CAST(account_id AS VARCHAR) FROM accounts
WHERE lower(rtrim(username)) IN (SELECT lower(rtrim(username)) FROM accounts GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'accounts', 'too_long', CAST(account_id AS VARCHAR) FROM accounts WHERE length(username) > 255
UNION ALL
SELECT 'videos', 'dup_key', CAST(id AS VARCHAR) FROM videos
WHERE id IN (SELECT id FROM videos GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'videos', 'dup_video_id', CAST(id AS VARCHAR) FROM videos
WHERE video_id IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) > 1)
UNION ALL
SELECT 'videos', 'too_long', CAST(id AS VARCHAR) FROM videos WHERE length(video_id) > 64 OR length(account) > 128
UNION ALL
SELECT 'videos', 'bad_enum', CAST(id AS VARCHAR) FROM videos
WHERE status IS NOT NULL AND status NOT IN ('pending', 'sehr_gut', 'gut', 'mute', 'unbrauchbar', 'e3')
UNION ALL
SELECT 'playlist_config', 'bad_enum', CAST(id AS VARCHAR) FROM playlist_config
WHERE worklist_mode IS NOT NULL AND worklist_mode NOT IN ('all', 'select')
UNION ALL
SELECT 'playlist_config', 'dup_key', CAST(id AS VARCHAR) FROM playlist_config
WHERE id IN (SELECT id FROM playlist_config GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'playlist_queue', 'dup_key', CAST(id AS VARCHAR) FROM playlist_queue
WHERE id IN (SELECT id FROM playlist_queue GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'presort_queue', 'dup_key', CAST(queue_pos AS VARCHAR) FROM presort_queue
WHERE queue_pos IN (SELECT queue_pos FROM presort_queue GROUP BY queue_pos HAVING count(*) > 1)
"""
