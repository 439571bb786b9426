"""Count the tokens of documents in flat files that have no index.

A file is a row of token ids of one width; a separator id ends each document.
Files are read in blocks by byte range, each block is searched at once, and a
prefix scan over one small row per block joins the documents that cross blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import open_folder, stage

BLOCK_BYTES = 8 << 20


def _search(folder: str, separator: int, dtype: str, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        width = np.dtype(dtype).itemsize
        for batch in batches:
            for name, number in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                with store.open_input_file(f"{root}/{name}") as file:
                    tokens = np.frombuffer(file.read_at(block, number * block), dtype=np.uint8)
                tokens = tokens[:len(tokens) // width * width].view(dtype)
                ends = np.flatnonzero(tokens == separator)
                head = int(ends[0]) if len(ends) else len(tokens)
                tail = len(tokens) - int(ends[-1]) - 1 if len(ends) else len(tokens)
                yield pa.record_batch(
                    [pa.array([name]), pa.array([number]), pa.array([len(ends)]), pa.array([head]), pa.array([tail]),
                     pa.array([np.diff(ends) - 1], pa.list_(pa.int64()))], ["file", "block", "ends", "head", "tail", "inner"])
    return run


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "uint16", block: int = BLOCK_BYTES,
                 pattern: str = "*.bin") -> DataFrame:
    """``file, document, n_tokens`` for every document of the files in ``folder``.

    ``document`` numbers a file's documents from 0; separators are not counted.
    Two separators in a row enclose an empty document.  Tokens after the last
    separator are one more document, and an incomplete last id is ignored.
    Empty files have no documents.
    """
    if block % np.dtype(dtype).itemsize:
        raise ValueError("a block must hold whole ids")
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "length").where("length > 0")
    blocks = (files.select(F.element_at(F.split("path", "/"), -1).alias("file"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block))).alias("block"))
              .repartition("file", "block"))
    found = stage(blocks.mapInArrow(_search(folder, separator, dtype, block),
                                    "file string, block long, ends long, head long, tail long, inner array<long>"), "blocks")
    # What is open at a block's start: the tails since the last block that had a separator.
    so_far = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    run = found.select("file", "block", "ends", "head", "tail", F.coalesce(F.sum("ends").over(so_far), F.lit(0)).alias("document"),
                       F.coalesce(F.max(F.when(F.col("ends") > 0, F.col("block"))).over(so_far), F.lit(-1)).alias("since"),
                       F.coalesce(F.sum("tail").over(so_far), F.lit(0)).alias("tails"))
    at_last = Window.partitionBy("file", "since").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first(F.struct("block", "tails")).over(at_last)
    # All blocks with the same `since` count their open tokens from the first of them.
    before = F.lag("tail").over(Window.partitionBy("file").orderBy("block"))
    opened = (run.withColumn("before", F.coalesce(before, F.lit(0)))
              .withColumn("carried", F.col("tails") - first["tails"] + F.first("before").over(at_last)))
    crossing = opened.where("ends > 0").select("file", "document", (F.col("carried") + F.col("head")).alias("n_tokens"))
    inner = (opened.select("file", "block", "document").join(found.where("ends > 1").select("file", "block", "inner"), ["file", "block"])
             .select("file", "document", F.posexplode("inner").alias("at", "n_tokens"))
             .select("file", (F.col("document") + F.col("at") + 1).alias("document"), "n_tokens"))
    last = (opened.groupBy("file").agg(F.max_by(F.struct(
        (F.col("document") + F.col("ends")).alias("document"),
        F.when(F.col("ends") > 0, F.col("tail")).otherwise(F.col("carried") + F.col("tail")).alias("n_tokens")), "block").alias("x"))
        .select("file", "x.document", "x.n_tokens").where("n_tokens > 0"))
    return crossing.unionByName(inner).unionByName(last)
