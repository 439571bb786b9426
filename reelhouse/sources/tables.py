"""Typed access to catalog tables stored as Parquet.

A catalog location is a folder holding one ``<name>.parquet`` entry per table
(a single file or a folder of part files).  Readers cast every column to the
declared schema, so downstream code can rely on the types; the casts are
no-ops on well-typed files and do not block filter pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str, kind: str | None = None) -> DataFrame:
    """Read table ``name`` from ``location`` with the declared column types of
    table ``kind`` (``name`` itself by default)."""
    kind = kind or name
    path = table_path(location, name)
    schema = schemas.TABLES[kind]
    raw = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in stored:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif stored[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_cursors(spark: SparkSession, location: str) -> DataFrame:
    """``queue, cursor`` as stored: where each queue is resumed, under either of the column's names."""
    stored = spark.read.parquet(table_path(location, "cursors"))
    at = "current_pos" if "current_pos" in stored.columns else "cursor"
    return stored.select("queue", F.col(at).cast("long").alias("cursor"))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the schema of table ``name``."""
    schema = schemas.TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, location: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as table ``name`` under ``location`` and return the path.

    Jobs write to a fresh location, never over the table they read.
    """
    path = table_path(location, name)
    df.write.mode(mode).parquet(path)
    return path


def table_exists(spark: SparkSession, location: str, name: str) -> bool:
    """True when ``<location>/<name>.parquet`` exists on the job's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(location, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


# Column defaults of the catalog tables, used when a written table lacks a
# column (numbers 0, validity 1, status pending, ...).
DEFAULTS = {
    "accounts": {"is_valid": 1, "current_run_finished": 0, "video_count": 0, "unsorted_count": 0,
                 "very_good_unused": 0, "good_unused": 0},
    "videos": {"init_ytdlp": 0, "duration": 0, "width": 0, "height": 0, "view_count": 0,
               "status": "pending", "mode1": 0, "mode2": 0, "is_transformed": 0, "used_count": 0,
               "is_valid": 0, "is_physical": 1},
    "playlist_config": {"id": 1, "use_sehr_gut": 1, "use_gut": 1, "use_pending": 0, "use_e3_status": 0,
                        "max_used": 0, "max_per_acc": 2, "worklist_mode": "select"},
    "playlist_queue": {"sort_order": 0, "is_processed": 0},
    "cursors": {"cursor": 1},
}


def with_defaults(df: DataFrame, name: str) -> DataFrame:
    """``df`` in the schema of table ``name``; absent columns take their default (else NULL)."""
    schema = schemas.TABLES[name]
    defaults = DEFAULTS.get(name, {})
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def write_catalog(tables: dict[str, DataFrame], location: str) -> None:
    """Write catalog tables to a new ``location``, each in its declared schema."""
    for name, df in tables.items():
        write_table(with_defaults(df, name), location, name)


def import_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                key: str = "id", partitions: int = 64) -> DataFrame:
    """Read a catalog table from an existing SQL database in parallel ranges of ``key``.

    The key's bounds are read first; Spark then issues ``partitions`` range
    queries.  The result is cast to the declared schema of ``table``.
    """
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).first()
    lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
    raw = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                          numPartitions=partitions, properties=properties)
    return with_defaults(raw, table) if table in schemas.TABLES else raw
