"""Browsing queries, player labels, duration percentiles and rating prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import browse as ops
from reelhouse.operators import predict
from reelhouse.sources.tables import read_table


def _videos(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "videos")


def browse_items(spark: SparkSession, location: str, status: str = "sehr_gut,gut,e3",
                 mode: str = "any") -> DataFrame:
    return ops.browse(_videos(spark, location), status, mode)


def shuffle_sample(spark: SparkSession, location: str, n: int = ops.PAGE_SIZE, seed: int = 0) -> DataFrame:
    return ops.shuffle_sample(browse_items(spark, location), n, seed)


def item_links(spark: SparkSession, location: str) -> DataFrame:
    return ops.item_links(_videos(spark, location))


def item_labels(spark: SparkSession, location: str) -> DataFrame:
    return ops.item_labels(_videos(spark, location))


def duration_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return ops.duration_quantiles(_videos(spark, location))


def predict_rating(spark: SparkSession, location: str, seed: int = 0) -> DataFrame:
    return predict.predict_rating(_videos(spark, location), seed)


# Reference SQL (DuckDB) of the browsing queries.
BROWSE_ITEMS_SQL = """
SELECT id, video_id, account, status, mode1, mode2, rel_path, duration, width, height FROM videos
WHERE is_physical = 1 AND status IN ('sehr_gut', 'gut', 'e3')
"""

SHUFFLE_SAMPLE_SQL = """
SELECT id, video_id, account, status, mode1, mode2, rel_path, duration, width, height,
       CAST(row_number() OVER (ORDER BY md5('0:' || CAST(id AS VARCHAR)), id) AS INTEGER) AS pos
FROM videos WHERE is_physical = 1 AND status IN ('sehr_gut', 'gut', 'e3')
ORDER BY pos LIMIT 200
"""

ITEM_LINKS_SQL = """
SELECT id, 'https://www.tiktok.com/@' || account || '/video/' || video_id AS page_url,
       CASE WHEN starts_with(rel_path, 'VIDEOS/') THEN '/videos/' || substr(rel_path, 8)
            ELSE '/' || rel_path END AS playback_url
FROM videos
"""

ITEM_LABELS_SQL = """
SELECT id,
       CASE WHEN coalesce(mode1 <> 0, false) AND coalesce(mode2 <> 0, false) THEN '[M1,M2]'
            WHEN coalesce(mode1 <> 0, false) THEN '[M1]' WHEN coalesce(mode2 <> 0, false) THEN '[M2]'
            ELSE '' END AS flags,
       upper(status) || ' | ' || CAST(duration AS VARCHAR) || 's | ' || CAST(width AS VARCHAR) || 'x'
         || CAST(height AS VARCHAR) AS meta,
       CASE WHEN length(description) <= 30 THEN description ELSE substr(description, 1, 30) || '...' END AS short_desc
FROM videos
"""
