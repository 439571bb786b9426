"""Text exports: M3U playlists, skip lists and JSON records."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.files import open_store

# Folder names of column values, as Spark reads them back: these characters as %XX, and a name for no value.
SPECIAL = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_m3u(items: DataFrame, order_col: str, path: str, path_col: str = "rel_path") -> None:
    """Write one M3U playlist: one path per line, no header, in ``order_col``
    order; NULL paths are skipped.

    Lines are range-partitioned and sorted in parallel.  Adaptive execution
    keeps a list of ordinary size in one part file; the parts of a larger one,
    joined in name order (``hadoop fs -getmerge``), are the playlist.
    """
    (items.where(F.col(path_col).isNotNull())
     .repartitionByRange(order_col)
     .sortWithinPartitions(order_col)
     .select(F.col(path_col).alias("value"))
     .write.mode("errorifexists").text(path))


def write_m3u_per_group(lines: DataFrame, group_col: str, order_col: str, path: str,
                        line_col: str = "line") -> None:
    """Write one M3U file per ``group_col`` value (a folder ``<group_col>=<v>``
    each), lines in ``order_col`` order.  Groups are written in parallel."""
    _write_per_group(lines, group_col, path, line_col, order_col)


def write_lines_per_group(lines: DataFrame, group_col: str, path: str, line_col: str = "line") -> None:
    """Write one text file per ``group_col`` value, in parallel."""
    _write_per_group(lines, group_col, path, line_col)


def _write_per_group(lines: DataFrame, group_col: str, path: str, line_col: str, *order: str) -> None:
    """Write the folders that ``partitionBy(group_col).text(path)`` would, one file each.

    Most groups are short, so the time goes into creating files.  Tasks put each
    file in its place themselves, which leaves no list of files for a final
    commit, and their number is fixed, as merging them by size would leave one.
    """
    spark = lines.sparkSession
    store, root = open_store(path)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(path)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for group, members in groupby(rows, itemgetter(0)):
            folder = f"{root}/{group_col}={SPECIAL.sub(lambda c: f'%{ord(c[0]):02X}', group)}"
            store.create_dir(folder)
            # The file appears under its name when it is whole, so tasks may run twice.
            draft = f"{folder}/_{uuid.uuid4().hex}"
            with store.open_output_stream(draft, buffer_size=1 << 16) as out:
                for _, line in members:
                    out.write((line or b"") + b"\n")
            store.move(draft, f"{folder}/part-00000.txt")
        yield pa.record_batch([pa.array([], pa.int64())], ["n"])

    group = F.col(group_col).cast("string")
    named = lines.select(F.when(group != "", group).otherwise(NO_VALUE).alias("_group"), F.col(line_col).cast("binary").alias("_line"), *order)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    (named.repartition(tasks, "_group").sortWithinPartitions("_group", *order).select("_group", "_line")
     .mapInArrow(write, "n long").count())
    store.create_dir(root)
    store.open_output_stream(f"{root}/_SUCCESS").close()


def write_json(result: DataFrame, path: str) -> None:
    """Write result rows as JSON records, keeping NULL fields."""
    result.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
