"""The stored queues as the review and playlist screens show them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.accounts import account_directory
from reelhouse.functions.names import name_key


def queue_items(presort_queue: DataFrame, playlist_queue: DataFrame, videos: DataFrame,
                accounts: DataFrame) -> DataFrame:
    """Item details per position of both queues.

    Review rows keep only items of active accounts and add ``upload_date``
    and ``view_count``; playlist rows do not check the account and add
    ``used_count`` and ``status``.  Positions whose item is missing drop out;
    gaps stay.
    """
    active = account_directory(accounts).where(F.col("is_valid") == 1).select(
        F.col("name_key").alias("_ak"))
    v = videos.select(F.col("id").alias("_id"), "rel_path", "account", "description", "upload_date",
                      "view_count", "used_count", "status")
    review = (presort_queue.join(v, F.col("video_id") == F.col("_id"))
              .join(active, name_key("account") == F.col("_ak"), "left_semi")
              .select(F.lit("presort").alias("queue"), F.col("queue_pos").alias("pos"),
                      F.col("_id").alias("id"), "rel_path", "account", "description", "upload_date",
                      "view_count", F.lit(None).cast("int").alias("used_count"),
                      F.lit(None).cast("string").alias("status")))
    playlist = (playlist_queue.select("video_id", "sort_order")
                .join(v, F.col("video_id") == F.col("_id"))
                .select(F.lit("playlist").alias("queue"), F.col("sort_order").alias("pos"),
                        F.col("_id").alias("id"), "rel_path", "account", "description",
                        F.lit(None).cast("date").alias("upload_date"),
                        F.lit(None).cast("long").alias("view_count"), "used_count", "status"))
    return review.unionByName(playlist)


def next_in_queue(items: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per queue, the first shown position at or after its cursor (ties by id)."""
    at = items.join(F.broadcast(cursors), "queue").where(F.col("pos") >= F.col("cursor"))
    first = at.groupBy("queue", "cursor").agg(
        F.min_by(F.struct("pos", "id", "rel_path"), F.struct("pos", "id")).alias("n"))
    return first.select("queue", "cursor", "n.pos", "n.id", "n.rel_path")


def queue_progress(presort_queue: DataFrame, playlist_queue: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per queue: cursor, size and positions remaining from the cursor (counted)."""
    rows = presort_queue.select(F.lit("presort").alias("queue"), F.col("queue_pos").alias("pos")) \
        .unionByName(playlist_queue.select(F.lit("playlist").alias("queue"), F.col("sort_order").alias("pos")))
    joined = rows.join(F.broadcast(cursors), "queue")
    counts = joined.groupBy("queue").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(F.col("pos") >= F.col("cursor")).alias("remaining"))
    return cursors.join(counts, "queue", "left").select(
        "queue", "cursor",
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.coalesce("remaining", F.lit(0)).cast("long").alias("remaining"))
