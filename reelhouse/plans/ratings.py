"""Live-rating queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import ratings as ops
from reelhouse.sources.tables import read_table


def apply_ratings(spark: SparkSession, location: str) -> DataFrame:
    return ops.apply_ratings(read_table(spark, location, "videos"), read_table(spark, location, "ratings"))


def rating_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return ops.rating_outcomes(read_table(spark, location, "ratings"))


# Reference SQL (DuckDB) of the rating queries.
RATING_OUTCOMES_SQL = """
SELECT DISTINCT seq, video_id, page_url,
       CASE WHEN rating IN ('sehr_gut', 'gut', 'e3') THEN 'downloading'
            WHEN rating = 'unbrauchbar' THEN 'ignored' ELSE 'skipped' END AS outcome,
       coalesce(rating IN ('sehr_gut', 'gut', 'e3'), false) AS fetch
FROM ratings
"""

APPLY_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings
           WHERE rating IN ('sehr_gut', 'gut', 'e3', 'unbrauchbar') AND video_id IS NOT NULL),
e AS (SELECT video_id, arg_max(rating, seq) AS rating, min(seq) AS first_seq FROM r GROUP BY video_id),
f AS (SELECT e.*, r.account, r.ts FROM e JOIN r ON r.seq = e.first_seq),
fresh AS (SELECT * FROM f WHERE video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL))
SELECT v.id, v.init_ytdlp, v.id_zeitpunkt_ytdlp, v.video_id, v.duration, v.width, v.height, v.view_count,
       v.upload_date, v.description, v.rel_path, v.account, v.added_at, coalesce(e.rating, v.status) AS status,
       v.mode1, v.mode2, v.is_transformed, v.used_count, v.last_used, v.is_valid, v.is_physical
FROM videos v LEFT JOIN e ON e.video_id = v.video_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM videos) + row_number() OVER (ORDER BY first_seq),
       1, NULL, video_id, 0, 0, 0, 0, NULL, NULL, NULL, account, ts, rating, 0, 0, 0, 0, NULL, 0, 0
FROM fresh
"""
