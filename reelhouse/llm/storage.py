"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = "1000"
BLOCK_ROWS = 256


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later reads neither repeat
    its work nor depend on the executors that did it.

    Python functions in its plan get small batches, since rows may hold long texts.
    """
    conf, folder = df.sparkSession.conf, fresh_folder(df.sparkSession, name)
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, TEXTS_PER_BATCH)
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        conf.set(BATCH_ROWS, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fold_columns(df: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` of ``df``, and all others inside one column ``others``,
    where their names cannot clash with any that an operator adds."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, F.struct(*others or [F.lit(0).alias("none")]).alias("others"))


def unfold_columns(df: DataFrame, columns: list[str], *added: Column) -> DataFrame:
    """The ``columns`` that ``df`` had before ``fold_columns``, and those ``added``."""
    folded = df.schema["others"].dataType.names
    return df.select(*[F.col("others")[c].alias(c) if c in folded else F.col(c) for c in columns], *added)


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df``, written once, with a number in ``_row`` that no other row has."""
    return stage(df.withColumn("_row", F.monotonically_increasing_id()), "rows")


def join_by_row(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The ``rows`` (made by ``with_row_keys``) that ``values`` names in ``_row``, with its ``column``.

    ``values`` has each row once and no NULL.  Its numbers are packed by blocks
    of neighbouring rows into a few bytes a row, small enough for Spark to send
    them to the texts for a long time, instead of shuffling the texts to them.
    """
    place = F.pmod("_row", F.lit(BLOCK_ROWS)).cast("short")
    entries = F.sort_array(F.collect_list(F.struct(place.alias("place"), F.col(column).alias("value"))))
    packed = stage(values.groupBy(F.floor(F.col("_row") / BLOCK_ROWS).alias("_block")).agg(F.map_from_entries(entries).alias("_packed")), "packed")
    return (rows.join(packed, F.floor(F.col("_row") / BLOCK_ROWS) == F.col("_block"))
            .withColumn(column, F.col("_packed")[place]).where(F.col(column).isNotNull()).drop("_block", "_packed"))


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path on it."""
    address = re.sub("^file:/+", "file:///", folder)
    return fs.FileSystem.from_uri(address if ":/" in address else f"file://{address}")


def write_file(folder: str, name: str, parts: Iterable[bytes]) -> None:
    """Write a file that appears under ``name`` only when it is whole, so that
    tasks may run again or twice at once."""
    store, root = open_folder(folder)
    store.create_dir(root)
    draft = f"{root}/_{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    store.move(draft, f"{root}/{name}")
