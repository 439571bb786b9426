"""The daily curation run: one job from raw inputs to fresh queues and a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import decisions, ingest, quality, queues, ratings, reports
from reelhouse.plans.queues import load_playlist_config
from reelhouse.session import output_folder
from reelhouse.sources.exports import write_json, write_m3u
from reelhouse.sources.tables import read_table, write_table


def daily_curation_run(spark: SparkSession, location: str, out: str | None = None, seed: int = 0) -> DataFrame:
    """Ingest sidecars, register uploaders, apply live ratings and the
    decision log, rebuild both queues, export the playlist and report health.

    Every stage writes its tables under ``out`` (a fresh folder in the
    session's checkpoint folder when not given) and the next stage reads
    them back, so a lost executor never recomputes earlier stages.  Writes
    ``videos``, ``accounts``, ``presort_queue``, ``playlist_queue``,
    ``playlist_config``, ``cursors``, ``playlist.m3u``, ``rejects`` and
    ``health``; returns the health report of the new catalog.
    """
    out = out or output_folder(spark, "daily")
    stage = f"{out}/_stages"
    videos = read_table(spark, location, "videos")
    accounts = read_table(spark, location, "accounts")

    # 1. Live ratings first (they may create stubs), then the sidecar records.
    rated = ratings.apply_ratings(videos, read_table(spark, location, "ratings"))
    write_table(rated, stage, "rated")
    records, rejects = ingest.sort_records(read_table(spark, location, "sidecars"))
    write_json(rejects, f"{out}/rejects")
    write_table(ingest.upsert_videos(read_table(spark, stage, "rated", "videos"), records),
                stage, "synced")
    write_table(ingest.register_accounts(accounts, records), stage, "registered")
    synced = read_table(spark, stage, "synced", "videos")
    registered = read_table(spark, stage, "registered", "accounts")

    # 2. The decision log: effects on items, confirmed blocks on accounts.
    log = read_table(spark, location, "decisions")
    write_table(decisions.apply_decisions(synced, log), out, "videos")
    blocks = decisions.confirmed_blocks(log, synced)
    write_table(decisions.block_accounts(registered, blocks), out, "accounts")
    new_videos = read_table(spark, out, "videos")
    new_accounts = read_table(spark, out, "accounts")

    # 3. Rebuild both queues from the new catalog and reset both cursors.
    config = load_playlist_config(spark, location)
    write_table(read_table(spark, location, "playlist_config"), out, "playlist_config")
    if config is not None:
        playlist = queues.build_playlist(new_videos, new_accounts, config, seed)
    else:
        playlist = spark.createDataFrame([], "video_id bigint, account_id bigint, username string, "
                                             "rel_path string, sort_order bigint")
    write_table(playlist.select(
        F.col("sort_order").alias("id"), "video_id", "account_id", "rel_path", "sort_order",
        F.lit(0).cast("tinyint").alias("is_processed"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at")), out, "playlist_queue")
    write_table(queues.build_review_queue(new_videos, new_accounts, seed).select("queue_pos", "video_id"),
                out, "presort_queue")
    write_table(spark.createDataFrame([("presort", 1), ("playlist", 1)], "queue string, cursor bigint"),
                out, "cursors")
    write_m3u(read_table(spark, out, "playlist_queue"), "sort_order", f"{out}/playlist.m3u")

    # 4. Health of the new catalog.
    tables = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in quality.REQUIRED_TABLES}
    health = quality.health_report(
        new_accounts, new_videos, read_table(spark, out, "presort_queue"),
        read_table(spark, out, "playlist_queue"),
        reports.file_totals(new_videos, read_table(spark, location, "media_files")),
        quality.audit_tables(spark, tables))
    write_json(health, f"{out}/health")
    return spark.read.schema(health.schema).json(f"{out}/health")
