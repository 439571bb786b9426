"""Bringing both rating logs, all key presses and all records together for the live database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import catch_up, decisions as ops, ingest, ratings
from reelhouse.operators.write_back import changed_rows
from reelhouse.plans.ratings import APPLY_RATINGS_SQL
from reelhouse.session import output_folder
from reelhouse.sources.exports import write_json
from reelhouse.sources.tables import read_table, write_table


def settle_ratings(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Job: write ``videos`` with the rating given last to each item, live or in
    a review, to ``out`` (a new folder by default)."""
    out = out or output_folder(spark, "settled")
    write_table(ratings.settle_ratings(*(read_table(spark, location, name) for name in ("videos", "ratings", "decisions"))),
                out, "videos")
    return read_table(spark, out, "videos")


def write_back_changes(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Job: list the rows that the live database must insert or update, and no others.

    Applies the decisions that the catalog does not hold yet, the ratings of both
    logs and then all sidecar records.  Writes to ``out`` (a new folder by
    default): ``changes`` (whole new rows with ``op`` and ``changed``),
    ``account_changes`` (accounts to add or to block), ``rejects`` and the grown
    ledger ``applied_decisions``.  Returns ``id, video_id, op, changed``.
    """
    out = out or output_folder(spark, "write-back")
    videos, accounts, sidecars, log, ledger = (
        read_table(spark, location, name) for name in ("videos", "accounts", "sidecars", "decisions", "applied_decisions"))
    fresh = catch_up.new_seqs(log, ledger)
    pressed = ops.apply_effects(videos, catch_up.new_effects(log, fresh), ratings=False)
    # The merge reads its input several times, so the rated catalog is written first.
    write_table(ratings.settle_ratings(pressed, read_table(spark, location, "ratings"), log), f"{out}/_stages", "rated")
    records, rejects = ingest.sort_records(sidecars)
    after = ingest.upsert_videos(read_table(spark, f"{out}/_stages", "rated", "videos"), records)
    changes = write_table(changed_rows(videos, after, "id"), out, "changes")

    blocks = catch_up.only(ops.confirmed_blocks(log, videos), fresh)
    known = ops.block_accounts(ingest.register_accounts(accounts, records), blocks)
    write_table(changed_rows(accounts, known, "account_id"), out, "account_changes")
    write_json(rejects, f"{out}/rejects")
    write_table(ledger.unionByName(fresh), out, "applied_decisions")
    return spark.read.parquet(changes).select("id", "video_id", "op", "changed")


# Reference SQL (DuckDB) for the settled videos.
SETTLE_RATINGS_SQL = f"""
WITH a AS ({APPLY_RATINGS_SQL}),
l AS (SELECT video_id, arg_max(rating, seq) AS rating, arg_max(ts, seq) AS ts FROM ratings
      WHERE rating IN ('sehr_gut', 'gut', 'e3', 'unbrauchbar') GROUP BY video_id),
d AS (SELECT id, arg_max(action, seq) AS rating, arg_max(ts, seq) AS ts FROM decisions
      WHERE queue = 'presort' AND action IN ('sehr_gut', 'gut', 'e3', 'unbrauchbar') GROUP BY id)
SELECT a.* REPLACE (CASE WHEN v.id IS NULL OR d.id IS NULL OR l.ts > d.ts THEN a.status ELSE d.rating END AS status)
FROM a LEFT JOIN videos v ON v.id = a.id LEFT JOIN l ON l.video_id = a.video_id LEFT JOIN d ON d.id = a.id
"""
