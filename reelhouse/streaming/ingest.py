"""Streaming ingest of sidecar records, alone or together with live ratings.

State per external id: the first and last accepted sidecar record (by
``modified_at``, ``file_path``, ``body``), the first and last valid rating
(by ``seq``) and, for ids the base catalog does not hold, an id given at
first sight above every id present before the stream.  The catalog equals
applying the ratings and then the records to the base catalog in one batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelhouse import schemas
from reelhouse.functions.names import name_key
from reelhouse.operators import ingest, ratings
from reelhouse.operators.numbering import global_rank
from reelhouse.session import checkpoint_dir
from reelhouse.sources.tables import read_table, table_exists, table_path, write_table
from reelhouse.streaming.state import VersionedState

RECORD = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("upload_date", T.DateType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("body", T.StringType()),
])
RATING_LAST = T.StructType([T.StructField("seq", T.LongType()), T.StructField("rating", T.StringType())])
RATING_FIRST = T.StructType([T.StructField("seq", T.LongType()), T.StructField("account", T.StringType()),
                             T.StructField("ts", T.TimestampNTZType())])
ITEM_STATE = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("first", RECORD),
    T.StructField("last", RECORD),
    T.StructField("rlast", RATING_LAST),
    T.StructField("rfirst", RATING_FIRST),
    T.StructField("new_id", T.LongType()),
])
NAME_STATE = T.StructType([
    T.StructField("name_key", T.StringType()),
    T.StructField("first", T.StructType([
        T.StructField("account", T.StringType()), T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("file_path", T.StringType()), T.StructField("body", T.StringType())])),
    T.StructField("account_id", T.LongType()),
])
REQUESTED = T.StructType([T.StructField("seq", T.LongType())])
# A row of the combined input: a sidecar file version or a live rating.
EVENT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("rating", T.StringType()),
])


# Hash buckets that spread the numbering of new keys over many tasks.  Ids of
# new keys are only required to be distinct and above the base, so the
# numbering need not follow a global order.
SPREAD_BUCKETS = 4096


def _spread(c: str):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(SPREAD_BUCKETS))


def _record_order(c: str):
    """Order key of a record column; NULL when the row carries no record, so
    that ``min_by``/``max_by`` skip it."""
    return F.when(F.col(c).isNotNull(),
                  F.struct(F.col(f"{c}.modified_at"), F.col(f"{c}.file_path"), F.col(f"{c}.body")))


def _merge_items(prev: DataFrame, batch: DataFrame) -> DataFrame:
    """Order-independent merge of per-id state rows."""
    both = prev.unionByName(batch)
    return both.groupBy("video_id").agg(
        F.min_by("first", _record_order("first")).alias("first"),
        F.max_by("last", _record_order("last")).alias("last"),
        F.max_by("rlast", F.col("rlast.seq")).alias("rlast"),
        F.min_by("rfirst", F.col("rfirst.seq")).alias("rfirst"),
        F.max("new_id").alias("new_id"),
    )


# Ids that one batch may give; batch ``n`` starts after ``n`` times as many.
BATCH_IDS = 1 << 32


def _give_ids(merged: DataFrame, key: str, column: str, top: int, batch_id: int) -> DataFrame:
    """Give ids in ``column`` to the keys first seen in this batch, above ``top``
    and every id given before.  Keys that the base tables know get one too and
    never use it, so no batch has to read those tables."""
    need = global_rank(merged.where(F.col(column).isNull()), [key], _spread(key), "_rank")
    given = need.withColumn(column, F.lit(top + batch_id * BATCH_IDS) + F.col("_rank")).select(*merged.columns)
    return merged.where(F.col(column).isNotNull()).unionByName(given)


def _merge_names(prev: DataFrame, batch_records: DataFrame) -> DataFrame:
    order = F.struct("first.modified_at", "first.file_path", "first.body")
    batch = batch_records.select(
        name_key("account").alias("name_key"),
        F.struct("account", "modified_at", "file_path", "body").alias("first"),
        F.lit(None).cast("long").alias("account_id"))
    return prev.unionByName(batch).groupBy("name_key").agg(
        F.min_by("first", order).alias("first"), F.max("account_id").alias("account_id"))


class CatalogStream:
    """State and batch logic shared by the sidecar and rating streams."""

    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark = spark
        self.base = base
        self.state = VersionedState(spark, root)
        self.root = root

    @cached_property
    def _top_ids(self) -> tuple[int, int]:
        """The largest item and account id of the base tables, which do not change under a stream."""
        return tuple(read_table(self.spark, self.base, name).agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
                     for name, key in (("videos", "id"), ("accounts", "account_id")))

    def _request_fetches(self, rates: DataFrame, batch_id: int) -> None:
        """Write the batch's fetch requests: one per rating, though it may be delivered again in a later batch."""
        wanted = ratings.rating_outcomes(rates).where("fetch").persist()
        sent = self.state.current("requested", REQUESTED, ["seq"], before=batch_id, only=wanted)
        self.state.write_log(wanted.join(sent, "seq", "left_anti"), "fetch_requests", batch_id)
        self.state.write(wanted.select("seq"), "requested", REQUESTED, ["seq"], batch_id)
        wanted.unpersist()

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of ``EVENT`` rows into the state."""
        spark = self.spark
        events = events.persist()
        side = events.where(F.col("kind") == "sidecar").select("file_path", "modified_at", "body")
        rates = events.where(F.col("kind") == "rating").select(
            "seq", "ts", "video_id", "account", "page_url", "rating")

        classified = ingest.classify_sidecars(side).persist()
        self.state.write_log(ingest.rejected_records(classified), "rejects", batch_id)
        self._request_fetches(rates, batch_id)

        records = ingest.accepted_records(classified, keep_body=True)
        per_item = ingest.first_and_last(records, "video_id").select(
            "video_id", F.col("first").cast(RECORD).alias("first"), F.col("last").cast(RECORD).alias("last"),
            F.lit(None).cast(RATING_LAST).alias("rlast"), F.lit(None).cast(RATING_FIRST).alias("rfirst"),
            F.lit(None).cast("long").alias("new_id"))
        effects = ratings.rating_effects(rates).select(
            "video_id", F.lit(None).cast(RECORD).alias("first"), F.lit(None).cast(RECORD).alias("last"),
            F.struct(F.col("last_seq").alias("seq"), "rating").cast(RATING_LAST).alias("rlast"),
            F.col("first").cast(RATING_FIRST).alias("rfirst"), F.lit(None).cast("long").alias("new_id"))
        touched = per_item.unionByName(effects).persist()

        # Only the state rows of ids this batch touched are read and rewritten.
        prev = self.state.current("items", ITEM_STATE, ["video_id"], before=batch_id, only=touched)
        merged = _merge_items(prev, touched).persist()
        top_item, top_account = self._top_ids
        self.state.write(_give_ids(merged, "video_id", "new_id", top_item, batch_id), "items", ITEM_STATE, ["video_id"], batch_id)

        batch_names = records.select(name_key("account").alias("name_key"))
        names_prev = self.state.current("names", NAME_STATE, ["name_key"], before=batch_id, only=batch_names)
        names = _give_ids(_merge_names(names_prev, records), "name_key", "account_id", top_account, batch_id)
        self.state.write(names, "names", NAME_STATE, ["name_key"], batch_id)
        for df in (merged, touched, classified, events):
            df.unpersist()

    def catalog(self) -> DataFrame:
        """The catalog: base catalog with all processed ratings, then records."""
        base_videos = read_table(self.spark, self.base, "videos")
        items = self.state.current("items", ITEM_STATE, ["video_id"])
        rated = items.where(F.col("rlast").isNotNull()).select(
            "video_id", F.col("rlast.rating").alias("rating"), F.col("rfirst").alias("first"), "new_id")
        with_ratings = ratings.merge_rating_effects(base_videos, rated)
        synced = items.where(F.col("first").isNotNull()).select("video_id", "first", "last", "new_id")
        return ingest.merge_items(with_ratings, synced, backfill=True)

    def accounts(self) -> DataFrame:
        """Base accounts plus every uploader registered by the stream."""
        base_accounts = read_table(self.spark, self.base, "accounts")
        known = base_accounts.select(name_key("username").alias("name_key"))
        names = self.state.current("names", NAME_STATE, ["name_key"]).join(known, "name_key", "left_anti")
        zero = F.lit(0)
        new = names.select(
            "account_id", F.col("first.account").alias("username"), F.lit(1).alias("is_valid"),
            zero.alias("current_run_finished"), zero.alias("video_count"), zero.alias("unsorted_count"),
            zero.alias("very_good_unused"), zero.alias("good_unused"),
            F.lit(None).cast("timestamp_ntz").alias("last_used_at"))
        return base_accounts.unionByName(
            new.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ACCOUNTS.fields]))

    def publish(self) -> str:
        """Write the catalog after the last batch as ``videos`` and ``accounts``
        tables in a folder of its own, and return that folder."""
        return publish(self.state, "items", {"videos": self.catalog, "accounts": self.accounts})


def publish(state: VersionedState, name: str, tables: dict[str, Callable[[], DataFrame]]) -> str:
    """Write ``tables`` as they stand after the last batch of state ``name``,
    unless an earlier run has; ``_complete`` marks a whole folder."""
    out = f"{state.root}/catalog/after-batch={state.last_batch(name)}"
    if not table_exists(state.spark, out, "_complete"):
        for table, rows in tables.items():
            write_table(rows(), out, table, mode="overwrite")
        write_table(state.spark.range(1), out, "_complete", mode="overwrite")
    return out


def table_stream(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` (a Parquet file or folder of files)."""
    path = table_path(location, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def sidecar_events(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.lit("sidecar").alias("kind"), "file_path", "modified_at", "body",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT.fields[4:]])


def rating_events(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.lit("rating").alias("kind"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT.fields[1:4]],
        "seq", "ts", "video_id", "account", "page_url", "rating")


def start(job: CatalogStream, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = events.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_stream_ingest(spark: SparkSession, base: str, source: str, root: str | None = None,
                      with_ratings: bool = False, max_files: int | None = None) -> CatalogStream:
    """Process every file now in ``source`` (``sidecars`` and, with
    ``with_ratings``, ``ratings``) against the catalog at ``base``; resumes
    from ``root`` when it holds an earlier run.  Writes the new ``videos`` and
    ``accounts`` tables at the end.  Returns the job, whose ``catalog()`` and
    ``accounts()`` give the results and ``publish()`` the tables' folder."""
    root = root or f"{checkpoint_dir(spark).rstrip('/')}/stream-{uuid.uuid4().hex}"
    job = CatalogStream(spark, base, root)
    events = sidecar_events(table_stream(spark, source, "sidecars", max_files))
    if with_ratings:
        events = events.unionByName(rating_events(table_stream(spark, source, "ratings", max_files)))
    query = start(job, events, f"{root}/_checkpoint")
    query.awaitTermination()
    job.publish()
    return job


CATALOG_COLUMNS = [f.name for f in schemas.VIDEOS.fields if f.name != "id"]


def stream_ingest_sidecars(spark: SparkSession, location: str) -> DataFrame:
    """Catalog items (with an external id) after streaming every sidecar record."""
    job = run_stream_ingest(spark, location, location)
    return read_table(spark, job.publish(), "videos").where(F.col("video_id").isNotNull()).select(*CATALOG_COLUMNS)


def stream_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Catalog items (with an external id) after streaming ratings and sidecars together."""
    job = run_stream_ingest(spark, location, location, with_ratings=True)
    return read_table(spark, job.publish(), "videos").where(F.col("video_id").isNotNull()).select(*CATALOG_COLUMNS)


def _reference_sql():
    from reelhouse.plans.ingest import _UPSERT
    from reelhouse.plans.ratings import APPLY_RATINGS_SQL
    cols = ", ".join(CATALOG_COLUMNS)
    ingest_only = f"WITH {_UPSERT} SELECT {cols} FROM after WHERE video_id IS NOT NULL"
    rated = _UPSERT.replace("FROM videos", "FROM rated")
    with_ratings = f"WITH rated AS ({APPLY_RATINGS_SQL}), {rated} SELECT {cols} FROM after WHERE video_id IS NOT NULL"
    return ingest_only, with_ratings


# Reference SQL (DuckDB): the streamed catalog equals the batch merge (ids
# aside), and with ratings it equals ratings first, then the records.
STREAM_INGEST_SIDECARS_SQL, STREAM_RATINGS_SQL = _reference_sql()
