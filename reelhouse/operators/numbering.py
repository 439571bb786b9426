"""Exact, gapless numbering without single-partition windows.

A window with no ``partitionBy`` (or one whose partition is a hot key) runs in
one task.  The helpers here number rows exactly as such a window would, but
split the work: rows are grouped into small buckets that respect the order,
bucket sizes are counted (a partial aggregate), offsets are running sums over
the small count table, and each row's number is its bucket offset plus its
``row_number`` inside the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it back.

    The numbering helpers read their input several times (counts, offsets,
    rows); without this, every read would recompute the input's joins and
    windows, because the branches prune different columns and Spark cannot
    reuse their shuffles.
    """
    from reelhouse.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rounds per block in the two-level running sum: the top level has one row per
# block, each block's running sum is one window partition of this many rows.
PREFIX_BLOCK = 4096


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def exclusive_prefix_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                         partition_cols: Sequence[str] = (), block: int = PREFIX_BLOCK) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows with a smaller ``order_col``
    (within the same ``partition_cols``).

    ``df`` has one row per non-negative integral ``order_col`` (per
    partition).  The sum is computed in two levels (blocks of ``block``
    consecutive values, then within each block), so no task sees more than
    ``block`` rows or the number of blocks.
    """
    parts = list(partition_cols)
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    totals = d.groupBy(*parts, "_blk").agg(F.sum(value_col).alias("_bt"))
    before_block = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    if parts:
        before_block = before_block.partitionBy(*parts)
    block_off = totals.select(*parts, "_blk",
                              F.coalesce(F.sum("_bt").over(before_block), F.lit(0)).alias("_boff"))
    before_row = (Window.partitionBy(*parts, "_blk").orderBy(order_col)
                  .rowsBetween(Window.unboundedPreceding, -1))
    inner = d.withColumn("_ioff", F.coalesce(F.sum(value_col).over(before_row), F.lit(0)))
    return (
        inner.join(block_off, [*parts, "_blk"])
        .withColumn(out_col, (F.col("_boff") + F.col("_ioff")).cast("long"))
        .drop("_blk", "_boff", "_ioff")
    )


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
                          partition_cols: Sequence[str] = (), block: int = PREFIX_BLOCK) -> DataFrame:
    """Add ``out_col`` = the largest ``value_col`` over rows with a smaller
    ``order_col`` (within the same ``partition_cols``), NULL where there is none.

    ``order_col`` is integral and unique per partition.  As for the running sum,
    each block of ``block`` consecutive values is one window partition, and the
    blocks' own maxima are few.
    """
    parts = list(partition_cols)
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    tops = d.groupBy(*parts, "_blk").agg(F.max(value_col).alias("_top"))
    earlier = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = tops.select(*parts, "_blk", F.max("_top").over(earlier).alias("_before"))
    inside = Window.partitionBy(*parts, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (d.withColumn("_inside", F.max(value_col).over(inside)).join(before, [*parts, "_blk"])
            .withColumn(out_col, F.greatest("_inside", "_before")).drop("_blk", "_inside", "_before"))


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                bucket_cols: Sequence[Column | str], out_col: str) -> DataFrame:
    """Add ``out_col`` = ``row_number()`` within ``group_cols`` by ``order_cols``.

    ``bucket_cols`` must never decrease along the order inside a group (for
    example a day of the sort timestamp); they split a hot group into many
    window partitions.  The result equals the plain window's numbering.
    """
    bnames = [f"_rb{i}" for i in range(len(bucket_cols))]
    d = df.select("*", *[c.alias(n) for c, n in zip(_cols(bucket_cols), bnames)])
    keys = list(group_cols) + bnames
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*group_cols).orderBy(*bnames)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys).orderBy(*_cols(order_cols))
    # Bucket values may be NULL (for example the day of a missing time), so
    # the offsets are joined back null-safely.
    offsets = offsets.select(*[F.col(k).alias(f"_o{k}") for k in keys], "_off")
    on = [F.col(k).eqNullSafe(F.col(f"_o{k}")) for k in keys]
    return (
        d.join(offsets, on)
        .drop(*[f"_o{k}" for k in keys])
        .withColumn(out_col, (F.col("_off") + F.row_number().over(inside)).cast("long"))
        .drop(*bnames, "_off")
    )


def number_by_rounds(df: DataFrame, round_col: str, key_col: str, out_col: str,
                     tiebreak: Sequence[Column | str] = (), bucket_chars: int = 2,
                     partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col`` numbering all rows 1..N by ``(round_col, key_col, *tiebreak)``.

    ``key_col`` is a hex hash (an account's shuffle key), so its first
    ``bucket_chars`` characters spread each round over ``16**bucket_chars``
    buckets.  The count table has at most that many rows per round; the
    running sum over rounds is two-level.  Equals
    ``row_number().over(Window.partitionBy(*partition_cols)
    .orderBy(round_col, key_col, *tiebreak))``.
    """
    parts = list(partition_cols)
    d = df.withColumn("_b", F.substring(F.col(key_col), 1, bucket_chars))
    counts = d.groupBy(*parts, round_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*parts, round_col).agg(F.sum("_n").alias("_rs"))
    round_off = (exclusive_prefix_sum(sizes, round_col, "_rs", "_roff", partition_cols=parts)
                 .select(*parts, round_col, "_roff"))
    earlier = (Window.partitionBy(*parts, round_col).orderBy("_b")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (
        counts.select(*parts, round_col, "_b",
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_boff"))
        .join(round_off, [*parts, round_col])
        .select(*parts, round_col, "_b", (F.col("_roff") + F.col("_boff")).alias("_off"))
    )
    inside = Window.partitionBy(*parts, round_col, "_b").orderBy(F.col(key_col), *_cols(tiebreak))
    return (
        d.join(offsets, [*parts, round_col, "_b"])
        .withColumn(out_col, (F.col("_off") + F.row_number().over(inside)).cast("long"))
        .drop("_b", "_off")
    )


def global_rank(df: DataFrame, order_cols: Sequence[Column | str], bucket: Column, out_col: str) -> DataFrame:
    """Add ``out_col`` = ``row_number()`` over the whole DataFrame by ``order_cols``.

    ``bucket`` is a non-negative integral column that never decreases along
    the order (for example the minute of the first sort key); bucket sizes
    are counted, their running sum is two-level, and each bucket is numbered
    in its own window partition.
    """
    d = df.withColumn("_gb", bucket.cast("long"))
    counts = d.groupBy("_gb").agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_prefix_sum(counts, "_gb", "_n", "_off").select("_gb", "_off")
    inside = Window.partitionBy("_gb").orderBy(*_cols(order_cols))
    return (
        d.join(offsets, "_gb")
        .withColumn(out_col, (F.col("_off") + F.row_number().over(inside)).cast("long"))
        .drop("_gb", "_off")
    )
