"""Starting review and playlist sessions, and checking that their queues take turns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key
from reelhouse.operators import queues
from reelhouse.operators.accounts import account_directory, attach_accounts
from reelhouse.plans.queues import build_playlist, build_review_queue, playlist_table
from reelhouse.session import output_folder
from reelhouse.sources.exports import write_json
from reelhouse.sources.tables import read_cursors, read_table, write_table

# Each queue's table and the column that holds its positions.
QUEUES = {"presort": ("presort_queue", "queue_pos"), "playlist": ("playlist_queue", "sort_order")}


def resume_queues(spark: SparkSession, location: str, out: str | None = None, seed: int = 0) -> DataFrame:
    """Job: start a review and a playlist session where the last ones stopped.

    A queue with rows at or after its stored cursor goes on from there.  One that
    is used up is built anew, with its cursor at 1.  Writes both queues, their
    ``cursors`` and a ``report`` of sizes and remaining rows to ``out`` (a new
    folder by default).  Returns ``queue, mode, pos, id, rel_path``: what each
    session can show, that is items whose media file is in place, and for review
    only those of active accounts.
    """
    out = out or output_folder(spark, "sessions")
    stored = {r["queue"]: r["cursor"] for r in
              read_cursors(spark, location).where(F.col("queue").isin(*QUEUES)).groupBy("queue").agg(F.max("cursor").alias("cursor")).collect()}
    videos, accounts = read_table(spark, location, "videos"), read_table(spark, location, "accounts")
    files = read_table(spark, location, "media_files").select("rel_path")
    active = account_directory(accounts).where("is_valid = 1").select(F.col("name_key").alias("owner"))
    items = videos.select("id", "rel_path", name_key("account").alias("owner")).join(files, "rel_path", "left_semi")
    modes, shown, sizes = [], [], []
    for queue, (table, place) in QUEUES.items():
        rows, cursor = read_table(spark, location, table), stored.get(queue) or 1
        mode = "continue" if rows.where(F.col(place) >= cursor).limit(1).count() else "rebuild"
        if mode == "rebuild":
            cursor = 1
            rows = (build_review_queue(spark, location, seed).select("queue_pos", "video_id") if queue == "presort"
                    else playlist_table(build_playlist(spark, location, seed)))
        write_table(rows, out, table)
        started = read_table(spark, out, table)
        own = items if queue == "playlist" else items.join(active, "owner", "left_semi")
        shown.append(started.where(F.col(place) >= cursor).select("video_id", F.col(place).alias("pos"))
                     .join(own, F.col("video_id") == F.col("id"))
                     .select(F.lit(queue).alias("queue"), F.lit(mode).alias("mode"), "pos", "id", "rel_path"))
        sizes.append(started.agg(F.count(F.lit(1)).alias("size")).withColumn("queue", F.lit(queue)))
        modes.append((queue, mode, cursor))
    state = spark.createDataFrame(modes, "queue string, mode string, current_pos long")
    write_table(state.select("queue", "current_pos"), out, "cursors")
    session = shown[0].unionByName(shown[1])
    left = session.groupBy("queue").agg(F.count(F.lit(1)).alias("remaining"))
    write_json(state.join(sizes[0].unionByName(sizes[1]), "queue").join(left, "queue", "left")
               .withColumn("remaining", F.coalesce("remaining", F.lit(0))), f"{out}/report")
    return session


def queue_fairness(spark: SparkSession, location: str, seed: int = 0) -> DataFrame:
    """Per rebuilt queue and account, the spread of its positions and how many come out of turn (none should)."""
    accounts = read_table(spark, location, "accounts")
    review = build_review_queue(spark, location, seed).join(
        read_table(spark, location, "videos").select(F.col("id").alias("video_id"), "account"), "video_id")
    rows = (attach_accounts(review, accounts).select(F.lit("presort").alias("queue"), F.col("queue_pos").alias("pos"), F.col("acc_account_id").alias("account_id"))
            .unionByName(build_playlist(spark, location, seed).select(F.lit("playlist").alias("queue"), F.col("sort_order").alias("pos"), "account_id")))
    return queues.turn_taking(rows).join(accounts.select("account_id", "username"), "account_id").select(
        "queue", "account_id", "username", "items", "first_pos", "last_pos", "max_gap", "out_of_turn")


# Reference SQL (DuckDB) of the sessions where both stored queues go on from their cursors.
CONTINUED_SESSIONS_SQL = """
WITH q AS (SELECT 'presort' AS queue, queue_pos AS pos, video_id FROM presort_queue
           UNION ALL SELECT 'playlist', sort_order, video_id FROM playlist_queue),
acc AS (SELECT lower(rtrim(username)) AS nk, arg_min(coalesce(is_valid, -1), account_id) AS valid FROM accounts GROUP BY 1)
SELECT q.queue, 'continue' AS mode, q.pos, v.id, v.rel_path
FROM q JOIN videos v ON v.id = q.video_id JOIN (SELECT DISTINCT rel_path FROM media_files) m ON m.rel_path = v.rel_path
LEFT JOIN cursors c ON c.queue = q.queue LEFT JOIN acc ON acc.nk = lower(rtrim(v.account))
WHERE q.pos >= coalesce(c.current_pos, 1) AND (q.queue = 'playlist' OR acc.valid = 1)
"""
