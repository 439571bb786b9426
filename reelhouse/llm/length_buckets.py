"""Pack documents into token-budget batches of similar length.

Every batch is padded to the upper bound of its length bucket.  The bounds come
from dynamic programming over the histogram of all lengths, which has at most
``max_length`` rows at every corpus size, and give the least padding that so
many buckets can have.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.tokens import token_counts
from reelhouse.operators.numbering import rank_within
from reelhouse.sources.tables import table_path

PART_ROWS = 4_000


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` ascend and are distinct; ``counts`` says how many items have each.
    """
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate(([0], np.cumsum(counts))).astype(np.float64)
    # cost[j]: the least padded size of the first j lengths; the same for every bucket added.
    cost = np.concatenate(([0.0], before[1:] * lengths))
    choices = []
    for _ in range(min(buckets, n) - 1):
        chosen, next_cost = np.zeros(n + 1, dtype=np.int64), cost.copy()
        for j in range(1, n + 1):
            split = cost[:j] + (before[j] - before[:j]) * lengths[j - 1]
            chosen[j] = int(split.argmin())
            next_cost[j] = split[chosen[j]]
        choices.append(chosen)
        cost = next_cost
    bounds, j = [int(lengths[-1])], n
    for chosen in reversed(choices):
        j = chosen[j]
        if j == 0:
            break
        bounds.append(int(lengths[j - 1]))
    return sorted(set(bounds))


def pack_by_length(docs: DataFrame, length: str, batch_tokens: int = 65_536, max_length: int = 8_192,
                   buckets: int = 16) -> DataFrame:
    """``doc_id, piece, start, n_tokens, padded_to, batch, place`` for every row of ``docs``.

    Documents longer than ``max_length`` are cut into pieces; ``start`` is a
    piece's first token.  ``batch`` numbers the batches of one length bucket
    from 0 and ``place`` the rows within a batch; a batch's rows times
    ``padded_to`` never exceed ``batch_tokens``.  Documents without tokens (or
    with a NULL length) stay as one row in no batch.  Repeated rows are packed
    each on its own.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must hold at least one piece of max_length tokens")
    size = F.coalesce(F.col(length), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(size / max_length) - 1, F.lit(0)).cast("long")
    pieces = stage(docs.select("doc_id", size.alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
                   .select("doc_id", "piece", (F.col("piece") * max_length).alias("start"),
                           F.least(F.col("size") - F.col("piece") * max_length, F.lit(max_length)).alias("n_tokens")), "pieces")
    histogram = pieces.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()
    counts = np.array([r["count"] for r in histogram], dtype=np.int64)
    bounds = best_bounds(np.array([r["n_tokens"] for r in histogram], dtype=np.int64), counts, buckets)
    padded = F.array_min(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<long>"), lambda b: b >= F.col("n_tokens")))
    # A bucket may hold most rows, so it is numbered in parts by hash.
    parts = int(counts.sum()) // PART_ROWS + 1
    order = F.xxhash64("doc_id", "piece")
    placed = stage(pieces.where("n_tokens > 0").withColumn("padded_to", padded).withColumn("_order", order)
                   .withColumn("_part", F.pmod("_order", F.lit(parts))), "placed")
    ranked = rank_within(placed, ["padded_to"], ["_order"], ["_part"], "_rank")
    per_batch = F.floor(F.lit(batch_tokens) / F.col("padded_to"))
    batched = ranked.select("doc_id", "piece", "start", "n_tokens", "padded_to",
                            F.floor((F.col("_rank") - 1) / per_batch).alias("batch"),
                            F.pmod(F.col("_rank") - 1, per_batch).cast("int").alias("place"))
    nothing = pieces.where("n_tokens = 0").select("doc_id", "piece", "start", "n_tokens", F.lit(None).cast("long").alias("padded_to"),
                                                  F.lit(None).cast("long").alias("batch"), F.lit(None).cast("int").alias("place"))
    return batched.unionByName(nothing)


def pack_tokens(docs: DataFrame, **options: int) -> DataFrame:
    """``pack_by_length`` with the number of the tokenizer's tokens as the length."""
    return pack_by_length(token_counts(docs), "tokens", **options)


def pack_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents packed by their number of tokens into batches of 65,536."""
    return pack_tokens(spark.read.parquet(table_path(location, "documents")))
