"""Playlists and the clean-up preview on a small made-up catalog, worked out by hand."""

import hashlib

import pytest

from reelhouse.plans import queues
from reelhouse.sources.tables import read_table, write_catalog


@pytest.fixture()
def catalog(spark, scratch):
    accounts = [(1, "Ana", 1), (2, "ana ", 1), (3, "bob", 0), (4, "cid", 1), (5, "dot", None)]
    videos = [
        (1, "ANA", "gut", 20, 0, 1), (2, "ana", "sehr_gut", 20, 0, 1),
        (3, "ana", "gut", 20, 0, 1),  # above the cap of two
        (4, "bob", "gut", 20, 0, 1),  # blocked account
        (5, "cid", "pending", 20, 0, 1), (6, "cid", "gut", 5, 0, 1), (7, "cid", "gut", None, 0, 1),
        (8, "cid ", "gut", 10, 0, 1), (9, "cid", "gut", 20, 0, 0), (10, "cid", "gut", 20, 1, 1),
        (11, "zed", "gut", 20, 0, 1),  # no such account
        (12, "bob", "pending", 20, 0, 1), (13, "BOB", "pending", 20, 0, 0), (14, "zed", "pending", 20, 0, 1),
        (15, "zed", "unbrauchbar", 20, 0, 1), (16, "ana", "unbrauchbar", 20, 0, 0), (17, "dot", "pending", 20, 0, 1),
    ]
    configs = [(1, 1, 1, 0, 10, 2), (2, 0, 0, 1, None, None)]
    location = f"{scratch}/catalog"
    write_catalog({
        "accounts": spark.createDataFrame(accounts, "account_id long, username string, is_valid int"),
        "videos": spark.createDataFrame(videos, "id long, account string, status string, duration int, used_count int, is_physical int"),
        "playlist_config": spark.createDataFrame(configs, "id int, use_sehr_gut int, use_gut int, use_pending int, time_gt int, max_per_acc int"),
    }, location)
    return location


def test_playlist(spark, catalog):
    first = sorted([("Ana", 1), ("cid", 8)], key=lambda x: hashlib.md5(f"0:{x[0]}".encode()).hexdigest())
    rows = queues.build_playlist(spark, catalog).orderBy("sort_order").collect()
    assert [(r.username, r.video_id, r.sort_order) for r in rows] == [(*first[0], 1), (*first[1], 2), ("Ana", 2, 3)]


def test_playlist_of_every_settings_row(spark, catalog):
    found = queues.build_playlist_by_config(spark, catalog).collect()
    assert sorted(r.video_id for r in found) == [1, 2, 5, 8]


def test_appended_rows_are_read(spark, catalog):
    before = read_table(spark, catalog, "videos")
    before.limit(1).write.mode("append").parquet(f"{catalog}/videos.parquet")
    assert read_table(spark, catalog, "videos").count() == 18
