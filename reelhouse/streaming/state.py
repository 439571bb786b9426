"""Keyed state tables for ``foreachBatch`` sinks, whose batches cost what they touch.

State ``name`` is a set of rows keyed by some columns.  Micro-batch ``n`` writes
the rows of the keys it touched as run ``n-n``, in parts by the keys' hash, so a
later batch reads only the parts that hold its own keys.  Runs are merged like
the digits of a counter: every ``fan_in`` runs of one size make one of the next,
so few runs exist at any time and each row is rewritten a few times at most,
however large the state grows.  A run counts once Spark has written its
``_SUCCESS`` marker; replaying batch ``n`` rewrites the same run from the same
earlier ones, so a batch applied twice changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAN_IN = 8
PARTS = 16


class VersionedState:
    def __init__(self, spark: SparkSession, root: str, fan_in: int | None = None, parts: int = PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fan_in = FAN_IN if fan_in is None else fan_in
        self.parts = parts
        # Runs written by this object, and those of them that a merged run has replaced.
        self._written: set[str] = set()
        self._replaced: dict[str, int] = {}

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str, first: int, last: int) -> str:
        return os.path.join(self.root, name, f"run={first}-{last}")

    def _runs(self, name: str, before: int | None = None) -> list[tuple[int, int]]:
        """The fewest whole runs that cover all batches below ``before``, oldest first."""
        folder, fs = self._fs(os.path.join(self.root, name))
        reach: dict[int, int] = {}
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            base = status.getPath().getName()
            marker, _ = self._fs(os.path.join(status.getPath().toString(), "_SUCCESS"))
            if base.startswith("run=") and fs.exists(marker):
                first, last = map(int, base.removeprefix("run=").split("-"))
                if before is None or last < before:
                    reach[first] = max(last, reach.get(first, last))
        chosen, covered = [], -1
        for first in sorted(reach):
            if first > covered:
                chosen.append((first, reach[first]))
                covered = reach[first]
        return chosen

    def _part(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.parts)).cast("int")

    def _newest(self, name: str, schema: T.StructType, keys: Sequence[str], runs: list[tuple[int, int]],
                only: DataFrame | None = None) -> DataFrame:
        """The newest row per key in ``runs``; with ``only``, just for the keys of that frame."""
        if not runs:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
        rows = None
        for first, last in runs:
            run = self.spark.read.schema(stored).parquet(self._path(name, first, last)).withColumn("_run", F.lit(first))
            rows = run if rows is None else rows.unionByName(run)
        if only is not None:
            wanted = only.select(*keys).distinct()
            touched = [r[0] for r in wanted.select(self._part(keys)).distinct().collect()]
            rows = rows.where(F.col("part").isin(touched)).join(wanted, list(keys), "left_semi")
        values = [f.name for f in schema.fields if f.name not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_run")).alias("_row"))
        return newest.select(*[F.col(f.name) if f.name in keys else F.col(f"_row.{f.name}") for f in schema.fields])

    def current(self, name: str, schema: T.StructType, keys: Sequence[str], before: int | None = None,
                only: DataFrame | None = None) -> DataFrame:
        """The newest row per key below batch ``before`` (all batches when
        ``None``); with ``only``, just the keys present in that frame, read from their parts alone."""
        return self._newest(name, schema, keys, self._runs(name, before), only)

    def last_batch(self, name: str) -> int:
        """The newest batch that wrote state ``name``, -1 before the first."""
        runs = self._runs(name)
        return runs[-1][1] if runs else -1

    def _write_run(self, rows: DataFrame, name: str, keys: Sequence[str], first: int, last: int) -> None:
        path = self._path(name, first, last)
        rows.withColumn("part", self._part(keys)).repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)
        self._written.add(path)

    def write(self, changed: DataFrame, name: str, schema: T.StructType, keys: Sequence[str],
              batch_id: int) -> None:
        """Write the rows of the keys that batch ``batch_id`` touched, and merge
        runs where their number is full."""
        self._drop_replaced(name, batch_id)
        self._write_run(changed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), name, keys, batch_id, batch_id)
        size = self.fan_in
        while self.fan_in > 1 and (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            merged = [run for run in self._runs(name, batch_id + 1) if run[0] >= first]
            if len(merged) > 1:
                self._write_run(self._newest(name, schema, keys, merged), name, keys, first, batch_id)
                self._replaced |= {self._path(name, *run): batch_id for run in merged}
            size *= self.fan_in

    def _drop_replaced(self, name: str, batch_id: int) -> None:
        """Remove runs of this object that an earlier batch merged into a larger
        one.  Spark replays no batch before the current one, so nothing reads them again."""
        for path, since in list(self._replaced.items()):
            if since < batch_id and path in self._written and path.startswith(os.path.join(self.root, name, "")):
                folder, fs = self._fs(path)
                fs.delete(folder, True)
                self._written.discard(path)
                del self._replaced[path]

    def write_log(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a per-batch side output (quarantine, fetch requests)."""
        df.write.mode("overwrite").parquet(os.path.join(self.root, name, f"batch={batch_id}"))
