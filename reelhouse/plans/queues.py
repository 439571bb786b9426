"""Queue queries and the queue rebuild job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators import queues
from reelhouse.session import output_folder
from reelhouse.sources.tables import read_cursors, read_table, table_exists, write_table
from reelhouse.sources.exports import write_m3u

PLAYLIST_SCHEMA = T.StructType([
    T.StructField("video_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("sort_order", T.LongType()),
])


def load_playlist_config(spark: SparkSession, location: str,
                         config_id: int = 1) -> queues.PlaylistConfig | None:
    """The settings row ``config_id`` (the key is unique, so at most one row
    reaches the driver), or ``None`` when there is no such row."""
    rows = (read_table(spark, location, "playlist_config")
            .where(F.col("id") == config_id).limit(2).collect())
    if not rows:
        return None
    return queues.PlaylistConfig.from_row(rows[0])


def build_playlist(spark: SparkSession, location: str, seed: int = 0,
                   config_id: int = 1) -> DataFrame:
    """The playlist under settings row ``config_id``; no row, no playlist."""
    config = load_playlist_config(spark, location, config_id)
    if config is None:
        return spark.createDataFrame([], PLAYLIST_SCHEMA)
    return queues.build_playlist(
        read_table(spark, location, "videos"), read_table(spark, location, "accounts"), config, seed)


def build_playlist_by_config(spark: SparkSession, location: str, seed: int = 0) -> DataFrame:
    """One playlist per stored settings row."""
    configs = read_table(spark, location, "playlist_config")
    return queues.build_playlists_by_config(
        read_table(spark, location, "videos"), read_table(spark, location, "accounts"),
        configs, seed)


def build_review_queue(spark: SparkSession, location: str, seed: int = 0) -> DataFrame:
    """The review queue of pending items of active accounts."""
    return queues.build_review_queue(
        read_table(spark, location, "videos"), read_table(spark, location, "accounts"), seed)


def playlist_table(playlist: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """A new playlist in the form of the stored ``playlist_queue``, created at ``as_of`` (now by default)."""
    created = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return playlist.select(
        F.col("sort_order").alias("id"), "video_id", "account_id", "rel_path", "sort_order",
        F.lit(0).cast("tinyint").alias("is_processed"),
        F.lit(created).cast("timestamp_ntz").alias("created_at"),
    )


def rebuild_playlist(spark: SparkSession, location: str, out: str | None = None, seed: int = 0,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Job: write the new playlist queue (replacing the old one), reset the
    playlist cursor to 1 and export the queue as an M3U file.

    Writes ``<out>/playlist_queue.parquet``, ``<out>/cursors.parquet`` and
    ``<out>/playlist.m3u`` (``out`` is a new folder by default).  Returns the
    written queue with the accounts' names.
    """
    out = out or output_folder(spark, "playlist")
    playlist = build_playlist(spark, location, seed)
    write_table(playlist_table(playlist, as_of), out, "playlist_queue")
    written = read_table(spark, out, "playlist_queue")
    write_table(reset_cursors(spark, location, ["playlist"]), out, "cursors")
    write_m3u(written, "sort_order", f"{out}/playlist.m3u")
    names = read_table(spark, location, "accounts").select("account_id", "username")
    return written.join(names, "account_id").select("video_id", "account_id", "username", "rel_path", "sort_order")


def reset_cursors(spark: SparkSession, location: str, reset: list[str]) -> DataFrame:
    """Both queues' cursors with the ``reset`` queues at 1; the others keep
    their stored cursor (1 when the catalog has no cursors table)."""
    stored = (read_cursors(spark, location) if table_exists(spark, location, "cursors")
              else spark.createDataFrame([], "queue string, cursor bigint"))
    both = spark.createDataFrame([("presort",), ("playlist",)], "queue string")
    kept = both.join(stored.groupBy("queue").agg(F.max("cursor").alias("_c")), "queue", "left")
    return kept.select("queue", F.when(F.col("queue").isin(*reset), F.lit(1))
                       .otherwise(F.coalesce("_c", F.lit(1))).cast("long").alias("cursor"))


def rebuild_review_queue(spark: SparkSession, location: str, out: str | None = None, seed: int = 0) -> DataFrame:
    """Job: write the new review queue (replacing the old one) and reset the
    review cursor to 1.  ``out`` is a new folder by default."""
    out = out or output_folder(spark, "review")
    queue = build_review_queue(spark, location, seed).select("queue_pos", "video_id")
    write_table(queue, out, "presort_queue")
    write_table(reset_cursors(spark, location, ["presort"]), out, "cursors")
    return read_table(spark, out, "presort_queue").select("video_id", "queue_pos")


# Reference SQL of the review queue, seed 0.
BUILD_REVIEW_QUEUE_SQL = """
WITH acc AS (
  SELECT nk, account_id, username, is_valid FROM (
    SELECT lower(rtrim(username)) AS nk, account_id, username, is_valid,
           row_number() OVER (PARTITION BY lower(rtrim(username)) ORDER BY account_id) AS rn
    FROM accounts) WHERE rn = 1),
items AS (
  SELECT v.id, a.account_id, a.username,
         row_number() OVER (PARTITION BY a.account_id
                            ORDER BY v.id_zeitpunkt_ytdlp ASC NULLS FIRST, v.id) AS rnd
  FROM videos v JOIN acc a ON lower(rtrim(v.account)) = a.nk
  WHERE a.is_valid = 1 AND v.is_physical = 1 AND v.status = 'pending')
SELECT id AS video_id,
       row_number() OVER (ORDER BY rnd, md5('0:' || username), account_id) AS queue_pos
FROM items
"""
