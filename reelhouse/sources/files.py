"""Reading the media library folder itself: sidecar files and the file listing.

Both readers return the shape of the stored tables (``sidecars`` and
``media_files``), so every ingest and file check also runs on a live folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.paths import relative_to_library
from reelhouse.operators.numbering import materialize

# The scheme and host in front of a path, such as ``file:``, ``file://`` or ``hdfs://host:8020``.
STORE = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address (``file:``, ``hdfs:``, ``s3:``, ...), and the folder's path on it."""
    address = re.sub("^file:/+", "file:///", folder.rstrip("/"))
    return fs.FileSystem.from_uri(address) if re.match(STORE, address) else (fs.LocalFileSystem(), address)


BATCH_FILES = 10_000
LISTING = "path string, length long, modified_at timestamp_ntz"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: ``path`` (without scheme and host), ``length``, ``modified_at``.

    Tasks list the uploaders' folders side by side.  Unlike Spark's own file
    sources this keeps empty files and names that start with ``_`` or ``.``.
    The listing is written once, so that all its readers see the same files.
    """
    def entries(folder: str, recursive: bool) -> list[fs.FileInfo]:
        return open_store(root)[0].get_file_info(fs.FileSelector(folder, recursive=recursive, allow_not_found=True))

    def rows(infos: Iterable[fs.FileInfo]) -> pa.RecordBatch:
        files = [(i.path, i.size, i.mtime_ns and i.mtime_ns // 1000) for i in infos if i.type == fs.FileType.File]
        return pa.record_batch([pa.array([f[k] for f in files], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.timestamp("us")))],
                               ["path", "length", "modified_at"])

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[fs.FileInfo] = []
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                held += entries(folder, recursive=True)
                if len(held) >= BATCH_FILES:
                    yield rows(held)
                    held = []
        yield rows(held)

    top = entries(open_store(root)[1], recursive=False)
    folders = [(i.path,) for i in top if i.type == fs.FileType.Directory]
    loose = [(i.path, i.size, i.mtime and i.mtime.replace(tzinfo=None)) for i in top if i.type == fs.FileType.File]
    found = spark.createDataFrame(folders, "path string").repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(inside, LISTING)
    return materialize(found.unionByName(spark.createDataFrame(loose, LISTING)))


def _bodies(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_store(root)[0]
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part, texts = batch.slice(first, 1000), []
                for path in part.column("path").to_pylist():
                    try:
                        with store.open_input_file(path) as file:
                            texts.append(file.read().decode("utf-8", "replace"))
                    except FileNotFoundError:
                        texts.append(None)
                yield pa.record_batch([part.column("path"), part.column("modified_at"), pa.array(texts, pa.string())],
                                      ["file_path", "modified_at", "body"])
    return run


def read_sidecar_files(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """One row per ``*.info.json`` file below ``root``: ``file_path, modified_at, body``.

    ``files`` is a listing by ``list_files`` that was made before.  Each file is
    read whole as one text value, undecodable bytes replaced; parsing happens in
    the ingest operators.  Files removed since the listing are left out.
    ``file_path`` has no scheme or host.
    """
    found = (files or list_files(spark, root)).where(F.col("path").endswith(".info.json"))
    # One uploader may hold most files, so they are dealt anew; paths are short, so tasks are not merged by size.
    dealt = found.select("path", "modified_at").repartition(4 * spark.sparkContext.defaultParallelism, "path")
    return dealt.mapInArrow(_bodies(root), "file_path string, modified_at timestamp_ntz, body string").where("body is not null")


def scan_files(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """Listing of the library folder: ``rel_path`` (relative to the root's
    parent, ``VIDEOS/...``), ``length`` and ``modified_at``, empty files included."""
    return (files or list_files(spark, root)).select(
        relative_to_library("path", open_store(root)[1]).alias("rel_path"), "length", "modified_at")


def read_feed_files(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Saved account listings stored as JSON files: ``account, fetched_at, body``.

    The listed account is the document's ``uploader`` (else its ``id``), the
    fetch time the file's modification time.
    """
    raw = spark.read.option("wholetext", True).text(f"{root.rstrip('/')}/{pattern}")
    head = F.from_json("value", "uploader string, id string")
    return raw.select(
        F.coalesce(head["uploader"], head["id"]).alias("account"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )
