"""Ratings settled across logs and the rows to write back."""

import datetime as dt
import os

from pyspark.sql import functions as F

from reelhouse.operators import ingest
from reelhouse.operators.ratings import settle_ratings
from reelhouse.plans import catch_up, write_back
from reelhouse.schemas import VIDEO_COLUMNS
from reelhouse.sources.tables import read_table, with_defaults
from tests.support import assert_same_rows


def test_settled_ratings_match_reference_sql(spark, medium, odd):
    for location in (medium, odd):
        assert_same_rows(write_back.settle_ratings(spark, location), write_back.SETTLE_RATINGS_SQL, location)


def test_later_log_wins_and_the_review_on_equal_times(spark):
    """Ratings made up for the test."""
    t = [dt.datetime(2026, 1, d) for d in range(1, 9)]
    videos = with_defaults(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "id long, video_id string"), "videos")
    live = spark.createDataFrame(
        [(1, t[5], "a", "x", "e3"), (2, t[2], "a", "x", "gut"), (3, t[4], "b", "x", "gut"), (4, t[4], "c", "x", "gut"), (5, t[1], "new", "x", "e3")],
        "seq long, ts timestamp_ntz, video_id string, account string, rating string")
    review = spark.createDataFrame(
        [(9, t[3], "presort", 1, "unbrauchbar"), (8, t[3], "presort", 2, "unbrauchbar"), (7, t[4], "presort", 3, "e3"), (6, t[7], "presort", 5, "gut")],
        "seq long, ts timestamp_ntz, queue string, id long, action string")
    # Item 1's last live rating has an older time than an earlier one, so the review is later.
    assert {r.id: r.status for r in settle_ratings(videos, live, review).collect()} == {
        1: "unbrauchbar", 2: "gut", 3: "e3", 4: "pending", 5: "e3"}


def test_changes_written_over_the_old_rows_give_the_new_catalog(spark, small, odd, scratch):
    for name, location in (("small", small), ("odd", odd)):
        out = os.path.join(scratch, name)
        listed = write_back.write_back_changes(spark, location, out)
        before = read_table(spark, location, "videos")
        pressed = catch_up.apply_new_decisions(spark, location).join(before.select("id", F.col("status").alias("_s")), "id") \
            .withColumn("status", F.col("_s")).select(*VIDEO_COLUMNS)
        settled = settle_ratings(pressed, read_table(spark, location, "ratings"), read_table(spark, location, "decisions"))
        want = ingest.upsert_videos(settled, ingest.normalize_sidecars(read_table(spark, location, "sidecars"), keep_body=True))
        changes = spark.read.parquet(f"{out}/changes.parquet")
        got = before.join(changes, "id", "left_anti").unionByName(changes.select(*VIDEO_COLUMNS))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        # No listed update equals the stored row, and every changed column is named.
        assert changes.where("op = 'update'").select(*VIDEO_COLUMNS).intersect(before).count() == 0
        assert listed.where("(op = 'insert') != (size(changed) = 0)").count() == 0
        assert spark.read.parquet(f"{out}/account_changes.parquet").where("op = 'update' AND is_valid != 0").count() == 0
