"""Approximate nearest neighbours by cosine: a forest of hash prefixes.

Every tree gives each vector a long string of bits, one per random hyperplane,
and keeps them in a sorted array.  A query descends to the entries with which it
shares the longest prefix, then all trees ascend together, one bit at a time,
until they offer enough candidates, whose cosines are computed exactly.

The index is dealt into shards by id, each with its own forest, and queries
into blocks.  Every block meets every shard, so no task grows with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.sources.tables import table_path

TREES, BITS = 12, 24
SHARD_ROWS, BLOCK_ROWS = 2_048, 2_048
# Candidates that the trees together offer a query, as a multiple of the shard's rows.
# Vectors without clear clusters need many; see the recall test.
OFFERED = 1.5


def bit_strings(vectors: np.ndarray, seed: int) -> np.ndarray:
    """``TREES`` rows of one ``BITS``-bit code per vector."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).normal(size=(vectors.shape[1], TREES * BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def prefix_candidates(index: np.ndarray, queries: np.ndarray, offered: int) -> list[np.ndarray]:
    """For each query the rows of ``index`` that share its deepest prefixes with
    at least ``offered`` entries over all trees (all rows if there are fewer)."""
    order = np.argsort(index, axis=1, kind="stable")
    depths = np.arange(BITS + 1, dtype=np.int64)  # bits given up
    low = queries[:, :, None] >> depths << depths
    bounds = np.stack([np.stack([np.searchsorted(codes, low[t]), np.searchsorted(codes, low[t] + (1 << depths))])
                       for t, codes in enumerate(np.take_along_axis(index, order, axis=1))])
    total = (bounds[:, 1] - bounds[:, 0]).sum(axis=0)
    level = np.minimum((total < offered).sum(axis=1), BITS)
    return [np.unique(np.concatenate([order[t, bounds[t, 0, q, d]:bounds[t, 1, q, d]] for t in range(len(order))]))
            for q, d in enumerate(level)]


def _search(count: int, offered: float, seed: int):
    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        # A power of two scales exactly and keeps squares within range.
        values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
        return ids, values

    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(index) and len(queries):
            ids, vectors = matrix(index)
            names, asked = matrix(queries)
            norms, own = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, asked))
            picks = prefix_candidates(bit_strings(vectors, seed), bit_strings(asked, seed), int(offered * len(ids)) + count)
            for q, pick in enumerate(picks):
                pick = pick[ids[pick] != names[q]]
                score = (vectors[pick] * asked[q]).sum(axis=1) / (norms[pick] * own[q])
                best = np.lexsort((ids[pick], -score))[:count]
                found.append((np.full(len(best), names[q]), ids[pick][best], score[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))
    return run


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, offered: float = OFFERED, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest found for each query.

    Both tables have ``vec_id`` and ``embedding``.  Ties go to the smaller id.
    NULL and zero vectors, those with NULL or non-finite components, and rows
    without an id take no part; vectors meet only those of their own dimension,
    and never one of their own id.  Rows repeated in both columns count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        sound = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector")).distinct()

    index, asked = usable(vectors), usable(queries)
    shards, blocks = index.count() // SHARD_ROWS + 1, asked.count() // BLOCK_ROWS + 1
    def deal(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn("size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))))
    keys = ["size", "shard", "block"]
    found = (deal(index, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(deal(asked, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInArrow(_search(count, offered, seed), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest among all embeddings for each whose id is divisible by 50."""
    vectors = spark.read.parquet(table_path(location, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
