"""Ingest: raw sidecar metadata records into the catalog.

A sidecar record is one JSON object per media file.  Ingest parses the bodies
with an explicit schema, quarantines records it cannot use (with a reason),
normalizes the rest into catalog fields, registers unknown uploaders as
accounts and merges the records into the catalog by external id.

Records of one item are ordered by ``modified_at``, then ``file_path``, then
``body``.  The first record of an item gives its fixed fields, the last one
its changing fields (view count, description, sync time), so a batch gives
the same catalog as applying its records one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions.dates import minute_number, upload_date, whole_seconds
from reelhouse.functions.names import name_key
from reelhouse.functions.paths import media_path
from reelhouse.operators.numbering import global_rank, materialize

RECORD_ORDER = ("modified_at", "file_path", "body")


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def parse_sidecars(sidecars: DataFrame) -> DataFrame:
    """Sidecar rows with the parsed body as struct column ``j``, NULL when the
    body is not exactly one JSON object.

    The body is parsed as the first item of a list that ends with a mark: text
    after the object breaks the list, and a second object moves the mark.
    """
    item = T.StructType([*schemas.SIDECAR_JSON.fields, T.StructField("_end", T.StringType())])
    items = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"_end":"1"}]')), T.ArrayType(item), {"allowSingleQuotes": "false"})
    # Filters on a generated column stay above the parse, so each body is parsed once.
    parsed = sidecars.select("*", F.explode_outer(F.array(items)).alias("_items"))
    whole = (F.size("_items") == 2) & (F.get("_items", F.lit(1))["_end"] == "1")
    return parsed.withColumn("j", F.when(whole, F.get("_items", F.lit(0)))).drop("_items")


def _reason() -> Column:
    j = F.col("j")
    no_id = ~_nonempty(j["id"])
    no_uploader = ~_nonempty(j["uploader"]) & ~_nonempty(j["uploader_id"])
    return (F.when(j.isNull(), "bad_json").when(no_id, "no_id").when(no_uploader, "no_uploader"))


def classify_sidecars(sidecars: DataFrame) -> DataFrame:
    """Parsed sidecar rows with ``reason`` (NULL for accepted records)."""
    return parse_sidecars(sidecars).withColumn("reason", _reason())


def sidecar_rejects(sidecars: DataFrame) -> DataFrame:
    """Records that cannot be ingested: ``file_path, modified_at, reason``."""
    return classify_sidecars(sidecars).where(F.col("reason").isNotNull()) \
        .select("file_path", "modified_at", "reason")


def _number(text: Column, kind: str) -> Column:
    """The number written in ``text``; 0 when there is none or ``kind`` cannot hold it."""
    return F.coalesce(text.try_cast("double").try_cast(kind), F.lit(0).cast(kind))


def _account(j: Column) -> Column:
    return F.when(_nonempty(j["uploader"]), j["uploader"]).otherwise(j["uploader_id"])


def _normalized_columns(keep_body: bool) -> list[Column]:
    j = F.col("j")
    account = _account(j)
    cols = [
        F.col("file_path"),
        F.col("modified_at"),
        j["id"].alias("video_id"),
        account.alias("account"),
        _number(F.round(j["duration"].try_cast("double")), "int").alias("duration"),
        _number(j["width"], "int").alias("width"),
        _number(j["height"], "int").alias("height"),
        _number(j["view_count"], "long").alias("view_count"),
        F.coalesce(j["description"], F.lit("")).alias("description"),
        upload_date(j["upload_date"]).alias("upload_date"),
        media_path(account, j["id"]).alias("rel_path"),
    ]
    if keep_body:
        cols.append(F.col("body"))
    return cols


def accepted_records(classified: DataFrame, keep_body: bool = False) -> DataFrame:
    """Normalized records of already classified rows (``classify_sidecars``)."""
    return classified.where(F.col("reason").isNull()).select(*_normalized_columns(keep_body))


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected rows of already classified rows: ``file_path, modified_at, reason``."""
    return classified.where(F.col("reason").isNotNull()).select("file_path", "modified_at", "reason")


def uploader_records(classified: DataFrame) -> DataFrame:
    """The first accepted record of each pair of uploader name and id: struct
    ``j`` with both, ``account`` and the record's place in the order.

    Account registration and alias links need no more of the records, so they
    can share this small table instead of parsing the bodies twice.
    """
    first = F.min(F.struct(*RECORD_ORDER)).alias("r")
    pairs = classified.where(F.col("reason").isNull()).groupBy("j.uploader", "j.uploader_id").agg(first)
    return pairs.select(F.struct("uploader", "uploader_id").alias("j"), "r.*") \
        .withColumn("account", _account(F.col("j")))


def normalize_sidecars(sidecars: DataFrame, keep_body: bool = False) -> DataFrame:
    """Accepted records as typed catalog fields, one row per accepted row.

    ``account`` is ``uploader`` when non-empty, else ``uploader_id``;
    ``duration`` is rounded half away from zero; numbers that are missing,
    unreadable or too large for their column are 0 and a missing description is ``''``; ``upload_date`` is NULL unless a real
    ``yyyyMMdd`` date; ``rel_path`` is ``VIDEOS/<account>/<video_id>.mp4``.
    With ``keep_body`` the raw body stays as the last tie-break of the order.
    """
    return classify_sidecars(sidecars).where(F.col("reason").isNull()) \
        .select(*_normalized_columns(keep_body))


def sort_records(sidecars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted records (typed fields and ``body``) and rejected ones
    (``file_path, modified_at, reason``) of ``sidecars``.

    For jobs that use both or read the records more than once: bodies are
    read and parsed once, and the typed outcome is stored.
    """
    typed = materialize(classify_sidecars(sidecars).select("reason", *_normalized_columns(keep_body=True)))
    return typed.where(F.col("reason").isNull()).drop("reason"), rejected_records(typed)


def first_and_last(records: DataFrame, key: str) -> DataFrame:
    """Per ``key``: struct ``first`` and ``last`` record by ``RECORD_ORDER``.

    ``min_by``/``max_by`` are partial aggregates, so a key with many
    records is combined on the map side.
    """
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    rec = F.struct(*[F.col(c) for c in records.columns])
    return records.groupBy(key).agg(F.min_by(rec, order).alias("first"), F.max_by(rec, order).alias("last"))


def _arrival_bucket(ts: Column) -> Column:
    """The second of arrival: files copied in one go share few minutes, which would leave few buckets."""
    return F.coalesce(minute_number(ts) * 60 + F.second(ts), F.lit(-1))


def upsert_videos(videos: DataFrame, records: DataFrame, backfill: bool = True) -> DataFrame:
    """Merge normalized records (with ``body``) into the catalog by exact ``video_id``.

    Known ids: ``view_count``, ``description`` and ``id_zeitpunkt_ytdlp``
    come from the last record and ``is_physical`` becomes 1; with
    ``backfill``, a row whose ``rel_path`` is NULL (a stub made by a live
    rating) also takes path, duration, size and date from the first record.
    New ids: one row each, numbered after ``max(videos.id)`` in the order of
    their first records, as pending, physical items.  ``records`` are read
    once: their first and last one per item are stored before the merge.
    """
    return merge_items(videos, materialize(first_and_last(records, "video_id")), backfill)


def merge_items(videos: DataFrame, per_item: DataFrame, backfill: bool = True) -> DataFrame:
    """Merge per-item ``first``/``last`` records (``first_and_last``) into the catalog.

    When ``per_item`` has a ``new_id`` column (ids given at first sight by a
    stream), new rows take it; otherwise they are numbered after
    ``max(videos.id)`` by first record.
    """
    known_ids = videos.where(F.col("video_id").isNotNull()).select(F.col("video_id").alias("_kv"))
    fresh = per_item.join(known_ids, F.col("video_id") == F.col("_kv"), "left_anti")
    matched = per_item.select(F.col("video_id").alias("_mv"), "first", "last")

    # Updates of known rows.
    joined = videos.join(matched, F.col("video_id") == F.col("_mv"), "left")
    hit = F.col("_mv").isNotNull()
    fill = hit & F.col("rel_path").isNull() if backfill else F.lit(False)
    updates = {
        "view_count": F.when(hit, F.col("last.view_count")),
        "description": F.when(hit, F.col("last.description")),
        "id_zeitpunkt_ytdlp": F.when(hit, whole_seconds(F.col("last.modified_at"))),
        "is_physical": F.when(hit, F.lit(1)),
        "rel_path": F.when(fill, F.col("first.rel_path")),
        "duration": F.when(fill, F.col("first.duration")),
        "width": F.when(fill, F.col("first.width")),
        "height": F.when(fill, F.col("first.height")),
        "upload_date": F.when(fill, F.col("first.upload_date")),
    }
    cols = []
    for f in schemas.VIDEOS.fields:
        if f.name in updates:
            cond = fill if f.name in ("rel_path", "duration", "width", "height", "upload_date") else hit
            cols.append(F.when(cond, updates[f.name]).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    updated = joined.select(*cols)

    # New rows, numbered by first record unless ids are given.
    if "new_id" in per_item.columns:
        ranked = fresh.withColumn("_new_id", F.col("new_id"))
    else:
        base = videos.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
        first_ts = F.col("first.modified_at")
        ranked = global_rank(
            fresh, [first_ts, F.col("first.file_path"), F.col("first.body")], _arrival_bucket(first_ts), "_rank")
        ranked = ranked.crossJoin(F.broadcast(base)).withColumn("_new_id", F.col("_base") + F.col("_rank"))
    zero = F.lit(0).cast("tinyint")
    new_rows = ranked.select(
        F.col("_new_id").alias("id"),
        F.lit(1).cast("tinyint").alias("init_ytdlp"),
        whole_seconds(F.col("last.modified_at")).alias("id_zeitpunkt_ytdlp"),
        F.col("video_id"),
        F.col("first.duration").alias("duration"),
        F.col("first.width").alias("width"),
        F.col("first.height").alias("height"),
        F.col("last.view_count").alias("view_count"),
        F.col("first.upload_date").alias("upload_date"),
        F.col("last.description").alias("description"),
        F.col("first.rel_path").alias("rel_path"),
        F.col("first.account").alias("account"),
        whole_seconds(F.col("first.modified_at")).alias("added_at"),
        F.lit("pending").alias("status"),
        zero.alias("mode1"), zero.alias("mode2"), zero.alias("is_transformed"),
        F.lit(0).alias("used_count"),
        F.lit(None).cast("timestamp_ntz").alias("last_used"),
        zero.alias("is_valid"),
        F.lit(1).cast("tinyint").alias("is_physical"),
    )
    return updated.unionByName(
        new_rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.VIDEOS.fields]))


def register_accounts(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Accounts plus one active account per uploader name not yet known.

    Names match ignoring case and trailing spaces.  A new account is spelled
    as in its name's first record and numbered after ``max(account_id)`` in
    the order of those first records.  Known accounts never change.
    """
    names = records.select("account", *RECORD_ORDER).withColumn("name_key", name_key("account"))
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    firsts = names.groupBy("name_key").agg(
        F.min_by(F.struct("account", *RECORD_ORDER), order).alias("first"))
    known = accounts.select(name_key("username").alias("_k")).distinct()
    fresh = materialize(firsts.join(known, F.col("name_key") == F.col("_k"), "left_anti"))
    base = accounts.agg(F.coalesce(F.max("account_id"), F.lit(0)).alias("_base"))
    first_ts = F.col("first.modified_at")
    ranked = global_rank(
        fresh, [first_ts, F.col("first.file_path"), F.col("first.body")], _arrival_bucket(first_ts), "_rank")
    zero_b = F.lit(0).cast("tinyint")
    new_rows = ranked.crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("_rank")).alias("account_id"),
        F.col("first.account").alias("username"),
        F.lit(1).cast("tinyint").alias("is_valid"),
        zero_b.alias("current_run_finished"),
        F.lit(0).alias("video_count"), F.lit(0).alias("unsorted_count"),
        F.lit(0).alias("very_good_unused"), F.lit(0).alias("good_unused"),
        F.lit(None).cast("timestamp_ntz").alias("last_used_at"),
    )
    return accounts.unionByName(
        new_rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ACCOUNTS.fields]))


def ingest_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: catalog size after, items added, items with status pending."""
    b = before.agg(F.count(F.lit(1)).alias("_before"))
    a = after.agg(F.count(F.lit(1)).alias("total_videos"),
                  F.count_if(F.col("status") == "pending").alias("to_classify"))
    return a.crossJoin(b).select(
        "total_videos", (F.col("total_videos") - F.col("_before")).alias("new_this_run"), "to_classify")


def planned_summary(videos: DataFrame, records: DataFrame) -> DataFrame:
    """``ingest_summary`` of merging ``records`` into ``videos``, without
    building the merged catalog.

    A merge never changes the status of a known row and adds one pending row
    per accepted external id the catalog lacks, so counting those ids (a
    distinct set anti-joined with the catalog's ids) gives the same figures.
    """
    known = videos.where(F.col("video_id").isNotNull()).select(F.col("video_id").alias("_kv"))
    fresh = records.select("video_id").distinct().join(known, F.col("video_id") == F.col("_kv"), "left_anti")
    added = fresh.agg(F.count(F.lit(1)).alias("new_this_run"))
    before = videos.agg(F.count(F.lit(1)).alias("_before"),
                        F.count_if(F.col("status") == "pending").alias("_pending"))
    return before.crossJoin(added).select(
        (F.col("_before") + F.col("new_this_run")).alias("total_videos"),
        F.col("new_this_run"),
        (F.col("_pending") + F.col("new_this_run")).alias("to_classify"))
