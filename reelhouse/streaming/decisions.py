"""Streaming application of the review and playlist decision log.

Copies of a ``seq`` are dropped by the stream's own de-duplication state (no
watermark: a seq never expires), so a toggle or a use counts once however
often it is delivered.  The state holds per-item effects (last rating by
seq, toggle and use counts, last use, rotation), every block press (their
numbering per session depends on the full order, so presses arriving late
still confirm the right ones) and, per queue, the last advancing decision.
The catalog, accounts, queues and cursors are derived from the base tables
and that state, and equal applying the whole log in one batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators import decisions as ops
from reelhouse.session import checkpoint_dir
from reelhouse.sources.tables import read_table
from reelhouse.streaming.ingest import publish, table_stream
from reelhouse.streaming.state import VersionedState

EFFECTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("rating_seq", T.LongType()),
    T.StructField("toggles1", T.LongType()),
    T.StructField("toggles2", T.LongType()),
    T.StructField("uses", T.LongType()),
    T.StructField("last_use_ts", T.TimestampNTZType()),
    T.StructField("last_use_seq", T.LongType()),
    T.StructField("rotated", T.BooleanType()),
])
BLOCKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("queue", T.StringType()),
])
MOVES = T.StructType([
    T.StructField("queue", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.LongType()),
])


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class DecisionStream:
    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark = spark
        self.base = base
        self.state = VersionedState(spark, root)

    def _queues(self):
        return (read_table(self.spark, self.base, "presort_queue"),
                read_table(self.spark, self.base, "playlist_queue"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        presort, playlist = self._queues()
        fresh = _conform(ops.decision_effects(batch), EFFECTS).persist()
        prev = self.state.current("effects", EFFECTS, ["id"], before=batch_id, only=fresh)
        effects = ops.merge_effects(prev.unionByName(fresh))
        self.state.write(effects, "effects", EFFECTS, ["id"], batch_id)
        self.state.write(ops.block_presses(batch), "blocks", BLOCKS, ["seq"], batch_id)
        moves = self.state.current("moves", MOVES, ["queue"], before=batch_id).unionByName(
            _conform(ops.last_positions(ops.advancing_moves(batch), presort, playlist), MOVES))
        moves = moves.groupBy("queue").agg(F.max("seq").alias("seq"), F.max_by("pos", "seq").alias("pos"))
        self.state.write(moves, "moves", MOVES, ["queue"], batch_id)
        fresh.unpersist()
        batch.unpersist()

    def videos(self) -> DataFrame:
        base = read_table(self.spark, self.base, "videos")
        return ops.apply_effects(base, self.state.current("effects", EFFECTS, ["id"]))

    def confirmed(self) -> DataFrame:
        return ops.confirm_presses(self.state.current("blocks", BLOCKS, ["seq"]),
                                   read_table(self.spark, self.base, "videos"))

    def accounts(self) -> DataFrame:
        return ops.block_accounts(read_table(self.spark, self.base, "accounts"), self.confirmed())

    def publish(self) -> str:
        """Write the catalog after the last batch (``videos``, ``accounts``, both
        queues and ``cursors``) in a folder of its own, and return that folder."""
        presort, playlist = self._queues()
        gone = ops.cascaded_items(read_table(self.spark, self.base, "accounts"), self.accounts(),
                                  read_table(self.spark, self.base, "videos"))
        return publish(self.state, "effects", {
            "videos": self.videos, "accounts": self.accounts, "cursors": self.cursors,
            "presort_queue": lambda: ops.without_items(presort, gone),
            "playlist_queue": lambda: ops.without_items(playlist, gone)})

    def queues(self) -> DataFrame:
        presort, playlist = self._queues()
        return ops.cascade_block(read_table(self.spark, self.base, "accounts"), self.accounts(),
                                 read_table(self.spark, self.base, "videos"), presort, playlist)

    def cursors(self) -> DataFrame:
        presort, playlist = self._queues()
        block_moves = ops.last_positions(self.confirmed().select("seq", "queue", "id"), presort, playlist)
        return ops.cursors_from(self.state.current("moves", MOVES, ["queue"]).unionByName(
            _conform(block_moves, MOVES)), self.spark)


def run_stream_decisions(spark: SparkSession, base: str, source: str, root: str | None = None,
                         max_files: int | None = None) -> DecisionStream:
    """Apply every decision file now in ``source`` to the catalog at ``base``,
    resuming from ``root`` when it holds an earlier run, and write the new catalog."""
    root = root or f"{checkpoint_dir(spark).rstrip('/')}/decisions-{uuid.uuid4().hex}"
    job = DecisionStream(spark, base, root)
    events = table_stream(spark, source, "decisions", max_files).dropDuplicates(["seq"])
    query = (events.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    job.publish()
    return job


def stream_decisions(spark: SparkSession, location: str) -> DataFrame:
    """The catalog after streaming the whole decision log."""
    return read_table(spark, run_stream_decisions(spark, location, location).publish(), "videos")


def _reference_sql():
    from reelhouse.plans.decisions import APPLY_DECISION_LOG_SQL
    return APPLY_DECISION_LOG_SQL


# Reference SQL (DuckDB): the streamed catalog equals applying the whole log.
STREAM_DECISIONS_SQL = _reference_sql()
