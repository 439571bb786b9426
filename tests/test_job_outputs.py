"""Jobs write their outputs even when no output folder is given."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import queues as ops
from reelhouse.plans import  roster
from reelhouse.sources.exports import write_lines_per_group, write_m3u
from reelhouse.sources.tables import read_table


def test_blocking_active_accounts_removes_their_items_from_the_queues(spark, medium, scratch):
    outcomes = roster.set_account_validity(spark, medium, valid=0, out=scratch)
    active = read_table(spark, medium, "accounts").where("is_valid = 1")
    blocked = active.join(outcomes.where("outcome = 'UPDATE'"), "account_id", "left_semi").select("account_id")
    left = read_table(spark, scratch, "playlist_queue").join(blocked, "account_id", "left_semi")
    assert blocked.count() > 0 and left.count() == 0


def test_many_settings_rows_give_the_same_items_as_the_plain_condition(spark, medium):
    # Made-up settings: 600 rows over every kind of option, some of them NULL.
    n = F.col("id")
    configs = spark.range(1, 601).select(
        n.cast("int").alias("id"), (n % 2).cast("int").alias("use_sehr_gut"), (n % 3 % 2).cast("int").alias("use_gut"),
        F.when(n % 5 == 0, 1).alias("use_pending"), F.lit(0).alias("use_e3_status"),
        (n % 7 == 0).cast("int").alias("use_mode1"), F.when(n % 11 == 0, 1).alias("use_mode2"),
        F.when(n % 4 == 0, n % 60).cast("int").alias("time_gt"), F.when(n % 6 == 0, n).cast("int").alias("time_lt"),
        F.when(n % 9 == 0, 700).alias("min_width"), F.when(n % 13 == 0, 1).alias("only_rot"),
        (n % 4).cast("int").alias("max_used"), F.lit(None).cast("int").alias("max_per_acc"),
        F.lit("select").alias("worklist_mode"))
    videos, accounts = read_table(spark, medium, "videos"), read_table(spark, medium, "accounts")
    got = {r.config_id: r.n for r in ops.build_playlists_by_config(videos, accounts, configs)
           .groupBy("config_id").agg(F.count("*").alias("n")).collect()}
    for row in configs.where("id % 97 = 5 OR id IN (60, 77, 143)").collect():
        want = ops.rank_in_account(ops.eligible(videos, accounts, ops.PlaylistConfig.from_row(row)), 999).count()
        assert got.get(row.id, 0) == want, row


def test_a_long_playlist_is_written_in_ordered_parts(spark, scratch):
    rows = spark.range(40_000).select("id", F.concat(F.lit("VIDEOS/a/"), F.col("id")).alias("rel_path"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_m3u(rows.orderBy(F.rand(1)), "id", f"{scratch}/long.m3u")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    parts = sorted(p for p in os.listdir(f"{scratch}/long.m3u") if p.startswith("part-"))
    lines = [line for p in parts for line in open(f"{scratch}/long.m3u/{p}").read().splitlines()]
    assert len(parts) > 1 and lines == [f"VIDEOS/a/{i}" for i in range(40_000)]


def test_short_lists_are_written_by_many_tasks_and_read_back(spark, scratch):
    # Made-up names with every kind of character that a folder name can't hold as it is.
    names = ["a=b/c", "50%25", "caf\N{LATIN SMALL LETTER E WITH ACUTE} #1", "tab\there", "{x}[y]^", "C:\\d?*'\"", "plain.", None]
    rows = [(name, f"line {i}" if i % 7 else "") for name in names for i in range(20)]
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("short-lists", "short lists")
    write_lines_per_group(spark.createDataFrame(rows, "account string, line string"), "account", f"{scratch}/own")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup("short-lists") for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) > spark.sparkContext.defaultParallelism
    back = spark.read.text(f"{scratch}/own").select("account", "value").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    assert len([f for _, _, files in os.walk(f"{scratch}/own") for f in files if f.endswith(".txt")]) == len(names)
    with pytest.raises(FileExistsError):
        write_lines_per_group(spark.createDataFrame(rows, "account string, line string"), "account", f"{scratch}/own")
