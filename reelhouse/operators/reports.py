"""Catalog reports: counts per account and status, top lists and file checks.

Per-account figures aggregate the catalog per matching name first (partial
aggregation absorbs a hot account before any shuffle) and only then join the
small per-name result to the accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key
from reelhouse.operators.accounts import account_directory
from reelhouse.operators.numbering import materialize


def _count_if(cond) -> F.Column:
    return F.count_if(cond)


def per_name(videos: DataFrame, *aggs) -> DataFrame:
    """Aggregate catalog rows per matching account name (``name_key``)."""
    return videos.groupBy(name_key("account").alias("name_key")).agg(*aggs)


def per_account(videos: DataFrame, accounts: DataFrame, *aggs) -> DataFrame:
    """Aggregates per ``account_id`` for the account that owns each item
    (orphans drop out); one row per owning account."""
    directory = account_directory(accounts).select("name_key", "account_id")
    return per_name(videos, *aggs).join(directory, "name_key").drop("name_key")


def account_counts(accounts: DataFrame) -> DataFrame:
    """One row: all accounts, active ones (``is_valid = 1``) and blocked ones (0)."""
    return accounts.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("is_valid") == 1).alias("active"),
        _count_if(F.col("is_valid") == 0).alias("blocked"),
    )


def video_stats(accounts: DataFrame, videos: DataFrame) -> DataFrame:
    """Per account: item counts by status, average usage, last use, transformed items."""
    counts = per_account(
        videos, accounts,
        F.count(F.lit(1)).alias("total_videos"),
        _count_if(F.col("status") == "sehr_gut").alias("sehr_gut_count"),
        _count_if(F.col("status") == "gut").alias("gut_count"),
        _count_if(F.col("status") == "e3").alias("e3_count"),
        _count_if(F.col("status") == "pending").alias("pending_count"),
        _count_if(F.col("status") == "unbrauchbar").alias("unbrauchbar_count"),
        F.avg("used_count").alias("avg_usage"),
        F.max("last_used").alias("last_activity"),
        F.sum("is_transformed").alias("transformed_count"),
    )
    zero = ["total_videos", "sehr_gut_count", "gut_count", "e3_count", "pending_count",
            "unbrauchbar_count"]
    joined = accounts.select("account_id", "username", "is_valid").join(counts, "account_id", "left")
    return joined.select(
        "account_id", "username", "is_valid",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero],
        F.round(F.col("avg_usage"), 4).alias("avg_usage"),
        "last_activity",
        F.col("transformed_count").cast("long").alias("transformed_count"),
    )


def account_counters(accounts: DataFrame, videos: DataFrame) -> DataFrame:
    """Accounts with ``video_count`` and ``unsorted_count`` recomputed from the catalog."""
    counts = per_account(
        videos, accounts,
        F.count(F.lit(1)).alias("_vc"),
        _count_if(F.col("status") == "pending").alias("_uc"),
    )
    joined = accounts.join(counts, "account_id", "left")
    return joined.select(
        "account_id", "username", "is_valid", "current_run_finished",
        F.coalesce("_vc", F.lit(0)).cast("int").alias("video_count"),
        F.coalesce("_uc", F.lit(0)).cast("int").alias("unsorted_count"),
        "very_good_unused", "good_unused", "last_used_at",
    )


def _top(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rank rows by ``value`` descending, then ``username``; keep ranks 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only k rows per partition move.
    """
    top = df.orderBy(F.col(value).desc(), F.col("username").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col("username").asc()))
    return top.select(rank.cast("int").alias("rank"), "username", value)


def top_accounts(accounts: DataFrame, videos: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` active accounts with the most catalog items (0 allowed)."""
    counts = per_account(videos, accounts, F.count(F.lit(1)).alias("_n"))
    active = accounts.where(F.col("is_valid") == 1).select("account_id", "username")
    ranked = active.join(counts, "account_id", "left").select(
        "username", F.coalesce("_n", F.lit(0)).cast("long").alias("video_count"))
    return _top(ranked, "video_count", k)


def top_backlog(accounts: DataFrame, videos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` active accounts with the most pending, physical items."""
    pending = videos.where((F.col("status") == "pending") & (F.col("is_physical") == 1))
    counts = per_account(pending, accounts, F.count(F.lit(1)).alias("backlog"))
    active = accounts.where(F.col("is_valid") == 1).select("account_id", "username")
    ranked = active.join(counts, "account_id").where(F.col("backlog") > 0)
    return _top(ranked.select("username", F.col("backlog").cast("long").alias("backlog")), "backlog", k)


def video_counts(videos: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row of catalog totals: all, physical, pending by account state, each rating."""
    pending = F.col("status") == "pending"
    names = per_name(
        videos,
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("is_physical") == 1).alias("physical"),
        _count_if(pending & (F.col("is_physical") == 1)).alias("pending_phys"),
        _count_if(pending).alias("pending_all"),
        *[_count_if(F.col("status") == s).alias(s) for s in ("sehr_gut", "gut", "e3", "unbrauchbar")],
    )
    directory = account_directory(accounts).select("name_key", "is_valid")
    joined = names.join(directory, "name_key", "left")
    return joined.agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        F.coalesce(F.sum("physical"), F.lit(0)).alias("physical"),
        F.coalesce(F.sum(F.when(F.col("is_valid") == 1, F.col("pending_phys"))), F.lit(0)).alias("pending_valid"),
        F.coalesce(F.sum(F.when(F.col("is_valid") == 0, F.col("pending_all"))), F.lit(0)).alias("pending_blocked"),
        F.coalesce(F.sum("pending_all"), F.lit(0)).alias("pending_all"),
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in ("sehr_gut", "gut", "e3", "unbrauchbar")],
    ).select(*[F.col(c).cast("long") for c in (
        "total", "physical", "pending_valid", "pending_blocked", "pending_all",
        "sehr_gut", "gut", "e3", "unbrauchbar")])


def status_breakdown(videos: DataFrame) -> DataFrame:
    """Count per non-NULL status other than pending, with their total in every row."""
    counts = (videos.where(F.col("status").isNotNull() & (F.col("status") != "pending"))
              .groupBy("status").agg(F.count(F.lit(1)).alias("n")))
    # One row per distinct status: a handful of rows in one window partition.
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy()).cast("long"))


def orphan_videos(videos: DataFrame, accounts: DataFrame) -> DataFrame:
    """Items whose account name matches no account (a NULL name is an orphan)."""
    names = accounts.select(name_key("username").alias("_nk")).distinct()
    return (videos.select("id", "video_id", "account", "status", "is_physical")
            .join(names, name_key("account") == F.col("_nk"), "left_anti"))


def queue_share(accounts: DataFrame, playlist_queue: DataFrame) -> DataFrame:
    """Per account, how many playlist positions it holds (0 when none)."""
    counts = playlist_queue.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    return accounts.select("account_id", "username").join(counts, "account_id", "left").select(
        "account_id", "username", F.coalesce("_n", F.lit(0)).cast("long").alias("queued_count"))


def recent_activity(videos: DataFrame, as_of: dt.date = dt.date(2026, 12, 31), days: int = 7) -> DataFrame:
    """Items synced and used on dates ``>= as_of - days`` (no upper bound).

    ``classified`` is NULL: the catalog stores no classification time.
    """
    start = F.date_sub(F.lit(as_of), days)
    return videos.agg(
        F.lit(as_of).alias("as_of"),
        _count_if(F.to_date("id_zeitpunkt_ytdlp") >= start).alias("synced"),
        F.lit(None).cast("long").alias("classified"),
        _count_if(F.to_date("last_used") >= start).alias("used"),
    )


def storage_usage(files: DataFrame) -> DataFrame:
    """Number of ``.mp4`` and ``.info.json`` files, other files, and total bytes."""
    mp4 = F.col("rel_path").endswith(".mp4")
    js = F.col("rel_path").endswith(".info.json")
    return files.agg(
        _count_if(mp4).alias("mp4_files"),
        _count_if(js).alias("json_files"),
        _count_if(~mp4 & ~js).alias("other_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def _checked_files(videos: DataFrame, files: DataFrame) -> DataFrame:
    items = videos.where((F.col("is_physical") == 1)
                         & (F.col("rel_path").isNull() | (F.col("rel_path") != "")))
    listed = files.select(F.col("rel_path").alias("_p")).distinct().withColumn("_hit", F.lit(True))
    checked = items.select("id", "rel_path").join(listed, F.col("rel_path") == F.col("_p"), "left")
    return checked.select("id", "rel_path", F.coalesce("_hit", F.lit(False)).alias("found"))


def file_totals(videos: DataFrame, files: DataFrame) -> DataFrame:
    """One row: physical items found and missing in the media listing."""
    return _checked_files(videos, files).agg(_count_if(F.col("found")).alias("found_total"),
                                              _count_if(~F.col("found")).alias("missing_total"))


def reconcile_files(videos: DataFrame, files: DataFrame) -> DataFrame:
    """Every physical item (non-empty path) marked found or missing in the listing.

    The listing is joined on the exact path (a shuffle join of two large
    tables) once and checkpointed; the totals come from a one-row aggregate
    broadcast back to the rows instead of a window over all rows.
    """
    # The join is written once; rows and totals both read it.
    checked = materialize(_checked_files(videos, files))
    totals = checked.agg(_count_if(F.col("found")).alias("found_total"),
                         _count_if(~F.col("found")).alias("missing_total"))
    return checked.crossJoin(F.broadcast(totals))


def orphan_media_files(files: DataFrame, videos: DataFrame) -> DataFrame:
    """Media and sidecar files whose item the catalog does not know.

    The item's external id is the file's base name without ``.mp4`` or
    ``.info.json``; other files (partial downloads, images) are not
    considered.  Returns ``rel_path, video_id, length``.
    """
    name = F.substring_index(F.col("rel_path"), "/", -1)
    media = F.col("rel_path").endswith(".mp4") | F.col("rel_path").endswith(".info.json")
    ids = F.regexp_replace(name, r"(\.info\.json|\.mp4)$", "")
    listed = files.where(media).select("rel_path", ids.alias("video_id"), "length")
    known = videos.where(F.col("video_id").isNotNull()).select(F.col("video_id").alias("_kv"))
    return listed.join(known, F.col("video_id") == F.col("_kv"), "left_anti")


def mark_missing_files(videos: DataFrame, files: DataFrame) -> DataFrame:
    """The catalog with every physical item whose media file is not listed
    (empty paths skipped) set to ``is_physical = 0``."""
    missing = _checked_files(videos, files).where(~F.col("found")).select(F.col("id").alias("_mid"))
    joined = videos.join(missing, F.col("id") == F.col("_mid"), "left")
    return joined.withColumn(
        "is_physical", F.when(F.col("_mid").isNotNull(), F.lit(0).cast("tinyint")).otherwise(F.col("is_physical"))
    ).select(*videos.columns)
