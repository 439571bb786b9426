"""Finding catalog items again whose media file was moved or whose folder was renamed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.paths import base_name


def moved_items(videos: DataFrame, files: DataFrame) -> DataFrame:
    """``id, old_path, new_path`` of the physical items whose path is not listed
    while a file with their name is: the one with the smallest path."""
    astray = (videos.where((F.col("is_physical") == 1) & (F.col("video_id") != ""))
              .select("id", "video_id", F.col("rel_path").alias("old_path"))
              .join(files.select(F.col("rel_path").alias("_listed")), F.col("old_path") == F.col("_listed"), "left_anti"))
    places = (files.where(F.col("rel_path").endswith(".mp4")).groupBy(base_name("rel_path").alias("_name"))
              .agg(F.min("rel_path").alias("new_path")))
    return astray.join(places, F.concat("video_id", F.lit(".mp4")) == F.col("_name")).select("id", "old_path", "new_path")


def with_new_paths(rows: DataFrame, moved: DataFrame, key: str) -> DataFrame:
    """``rows`` with the new ``rel_path`` of the moved items that ``key`` names."""
    places = moved.select(F.col("id").alias("_mid"), "new_path")
    return rows.join(places, F.col(key) == F.col("_mid"), "left") \
        .withColumn("rel_path", F.coalesce("new_path", "rel_path")).select(*rows.columns)
