"""The nightly job that brings a stored catalog up to date with the decision log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import catch_up, decisions as ops
from reelhouse.plans.decisions import DECISION_ROWS, select_videos
from reelhouse.session import output_folder
from reelhouse.sources.tables import read_cursors, read_table, write_table


def apply_new_decisions(spark: SparkSession, location: str, out: str | None = None, log: str | None = None) -> DataFrame:
    """Job: apply the logged decisions that the catalog at ``location`` does not hold yet.

    The log is read from ``log`` (``location`` itself by default).  Writes
    ``videos``, ``accounts``, both queues, ``cursors`` and the grown ledger
    ``applied_decisions`` to ``out`` (a new folder by default) and returns the
    new videos.  ``out`` is a catalog like the one read: running the job on it
    with the same log changes nothing.  Decisions may arrive late; they never
    replace the effect of newer ones.
    """
    out = out or output_folder(spark, "catch-up")
    videos, accounts, presort, playlist, ledger = (
        read_table(spark, location, name)
        for name in ("videos", "accounts", "presort_queue", "playlist_queue", "applied_decisions"))
    decisions = read_table(spark, log or location, "decisions")
    fresh = catch_up.new_seqs(decisions, ledger)
    write_table(ops.apply_effects(videos, catch_up.new_effects(decisions, fresh)), out, "videos")

    # Presses count over the whole log, so a late one can shift which of the later ones confirm.
    blocks = ops.confirmed_blocks(decisions, videos)
    write_table(ops.block_accounts(accounts, catch_up.only(blocks, fresh)), out, "accounts")
    gone = ops.cascaded_items(accounts, read_table(spark, out, "accounts"), videos)
    write_table(ops.without_items(presort, gone), out, "presort_queue")
    write_table(ops.without_items(playlist, gone), out, "playlist_queue")
    moved = catch_up.moved_cursors(read_cursors(spark, location), decisions, blocks, fresh, presort, playlist)
    write_table(moved.select("queue", F.col("cursor").alias("current_pos")), out, "cursors")
    write_table(ledger.unionByName(fresh), out, "applied_decisions")
    return read_table(spark, out, "videos")


# Reference SQL (DuckDB) for the new videos table.
APPLY_NEW_DECISIONS_SQL = f"""
WITH {DECISION_ROWS},
n AS (SELECT d.*, a.seq IS NULL AS fresh FROM d LEFT JOIN applied_decisions a ON a.seq = d.seq),
r AS (SELECT id, arg_max(action, seq) AS rating, arg_max(fresh, seq) AS fresh FROM n
      WHERE queue = 'presort' AND action IN ('sehr_gut', 'gut', 'e3', 'unbrauchbar') GROUP BY id),
u AS (SELECT id, count(*) FILTER (WHERE fresh) AS uses, arg_max(ts, seq) AS ts, arg_max(fresh, seq) AS fresh FROM n
      WHERE queue = 'playlist' AND action IN ('pick', 'pass') GROUP BY id),
t AS (SELECT id, count(*) FILTER (WHERE action = 'toggle_mode1') AS k1, count(*) FILTER (WHERE action = 'toggle_mode2') AS k2,
             count(*) FILTER (WHERE action IN ('rotate_left', 'rotate_right')) AS turns FROM n WHERE fresh GROUP BY id)
SELECT {select_videos(
    status="CASE WHEN r.fresh THEN r.rating ELSE v.status END AS status",
    mode1="CAST(CASE WHEN coalesce(t.k1, 0) = 0 THEN v.mode1 ELSE (t.k1 + coalesce(v.mode1 = 1, false)::INT) % 2 END AS TINYINT) AS mode1",
    mode2="CAST(CASE WHEN coalesce(t.k2, 0) = 0 THEN v.mode2 ELSE (t.k2 + coalesce(v.mode2 = 1, false)::INT) % 2 END AS TINYINT) AS mode2",
    is_transformed="CAST(CASE WHEN t.turns > 0 THEN 1 ELSE v.is_transformed END AS TINYINT) AS is_transformed",
    used_count="CAST(v.used_count + coalesce(u.uses, 0) AS INT) AS used_count",
    last_used="CASE WHEN u.fresh THEN u.ts ELSE v.last_used END AS last_used").replace("id,", "v.id,", 1)}
FROM videos v LEFT JOIN r ON r.id = v.id LEFT JOIN u ON u.id = v.id LEFT JOIN t ON t.id = v.id
"""
