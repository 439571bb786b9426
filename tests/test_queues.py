from pyspark.sql import functions as F

from reelhouse.plans import queues as plans
from tests.support import assert_same_rows


def test_playlist_positions_are_gapless_and_capped(spark, medium):
    df = plans.build_playlist(spark, medium)
    stats = df.agg(F.count("*").alias("n"), F.min("sort_order"), F.max("sort_order"),
                   F.countDistinct("sort_order")).first()
    assert stats[0] > 0 and stats[1] == 1 and stats[2] == stats[0] == stats[3]
    assert df.groupBy("account_id").count().agg(F.max("count")).first()[0] <= 2


def test_playlist_members_do_not_depend_on_seed(spark, medium):
    a = {r.video_id for r in plans.build_playlist(spark, medium, seed=0).collect()}
    b = {r.video_id for r in plans.build_playlist(spark, medium, seed=7).collect()}
    assert a == b


def test_review_queue_matches_reference_sql(spark, medium):
    df = plans.build_review_queue(spark, medium)
    assert_same_rows(df, plans.BUILD_REVIEW_QUEUE_SQL, medium)


def test_review_queue_on_odd_rows(spark, odd):
    df = plans.build_review_queue(spark, odd)
    assert_same_rows(df, plans.BUILD_REVIEW_QUEUE_SQL, odd)


def test_rebuild_jobs_write_queue_cursor_and_export(spark, small, scratch):
    import os

    from reelhouse.sources.tables import read_cursors, read_table

    out = os.path.join(scratch, "pl")
    written = plans.rebuild_playlist(spark, small, out)
    cursors = {r.queue: r.cursor for r in read_table(spark, out, "cursors").collect()}
    # The playlist starts anew; the review queue keeps its stored cursor.
    assert cursors == {r.queue: r.cursor for r in read_cursors(spark, small).collect()} | {"playlist": 1}
    lines = [r.value for r in spark.read.text(os.path.join(out, "playlist.m3u")).collect()]
    want = [r.rel_path for r in written.where("rel_path IS NOT NULL").orderBy("sort_order").collect()]
    assert lines == want
    out2 = os.path.join(scratch, "rq")
    queue = plans.rebuild_review_queue(spark, small, out2)
    assert queue.count() == plans.build_review_queue(spark, small).count()
