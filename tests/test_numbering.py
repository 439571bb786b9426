"""The distributed numbering helpers equal plain windows, hot keys included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators import numbering


def _rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # About a third of all rows belong to one hot group.
        group = "hot" if rnd.random() < 0.34 else f"g{rnd.randrange(40)}"
        rows.append((i, group, rnd.randrange(0, 5000), rnd.choice([None, rnd.randrange(0, 50)])))
    return rows


def test_rank_within_equals_row_number(spark):
    df = spark.createDataFrame(_rows(3000, 1), "id long, grp string, v long, b long")
    order = [F.col("v"), F.col("id")]
    got = numbering.rank_within(df, ["grp"], order, [F.floor(F.col("v") / 97)], "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert got.select("id", "r").exceptAll(want.select("id", "r")).count() == 0
    # NULL bucket values are matched null-safely.
    got_null = numbering.rank_within(df, ["grp"], [F.col("b").asc_nulls_first(), F.col("id")],
                                     [F.col("b")], "r")
    want_null = df.withColumn("r", F.row_number().over(
        Window.partitionBy("grp").orderBy(F.col("b").asc_nulls_first(), F.col("id"))))
    assert got_null.select("id", "r").exceptAll(want_null.select("id", "r")).count() == 0


def test_number_by_rounds_equals_global_row_number(spark):
    rows = _rows(3000, 2)
    df = spark.createDataFrame(rows, "id long, grp string, v long, b long")
    df = df.withColumn("round", F.row_number().over(Window.partitionBy("grp").orderBy("id"))) \
        .withColumn("key", F.md5("grp"))
    got = numbering.number_by_rounds(df, "round", "key", "pos", tiebreak=["grp"])
    want = df.withColumn("pos", F.row_number().over(Window.orderBy("round", "key", "grp")))
    assert got.select("id", "pos").exceptAll(want.select("id", "pos")).count() == 0


def test_prefix_sum_across_blocks(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(1, 200)], "r long, v long")
    got = numbering.exclusive_prefix_sum(df, "r", "v", "s", block=8)
    want = {r: sum(v for rr, v in [(i, i % 7) for i in range(1, 200)] if rr < r) for r in range(1, 200)}
    assert {row.r: row.s for row in got.collect()} == want


def test_global_rank_equals_row_number(spark):
    df = spark.createDataFrame(_rows(2000, 3), "id long, grp string, v long, b long")
    got = numbering.global_rank(df, [F.col("v"), F.col("id")], F.floor(F.col("v") / 13), "r")
    want = df.withColumn("r", F.row_number().over(Window.orderBy("v", "id")))
    assert got.select("id", "r").exceptAll(want.select("id", "r")).count() == 0
