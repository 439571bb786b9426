import os

from pyspark.sql import functions as F
from reelhouse.sources.tables import read_table
from reelhouse.streaming import ingest as stream
from tests.support import assert_same_rows

CATALOG = ", ".join(stream.CATALOG_COLUMNS)


def _split(spark, source, name, target, parts, seed):
    """Write table ``name`` as ``parts`` files in a shuffled order (a made-up arrival order)."""
    df = read_table(spark, source, name).withColumn("_r", F.rand(seed))
    (df.repartitionByRange(parts, "_r").drop("_r").write.parquet(os.path.join(target, f"{name}.parquet")))


def test_stream_ratings_equals_ratings_then_ingest(spark, small, scratch):
    from reelhouse.operators import ingest, ratings

    source = os.path.join(scratch, "in")
    _split(spark, small, "sidecars", source, 3, 5)
    log = read_table(spark, small, "ratings")
    # Every rating is delivered twice, in different batches.
    log.unionByName(log).withColumn("_r", F.rand(6)).repartitionByRange(4, "_r").drop("_r").write.parquet(
        os.path.join(source, "ratings.parquet"))
    job = stream.run_stream_ingest(spark, small, source, os.path.join(scratch, "state"),
                                   with_ratings=True, max_files=1)
    got = job.catalog().where("video_id IS NOT NULL").select(*stream.CATALOG_COLUMNS)
    rated = ratings.apply_ratings(read_table(spark, small, "videos"), read_table(spark, small, "ratings"))
    requests = spark.read.parquet(os.path.join(scratch, "state", "fetch_requests"))
    fetches = ratings.rating_outcomes(log).where("fetch").select("seq")
    assert sorted(r.seq for r in requests.collect()) == sorted(r.seq for r in fetches.collect())
    want = ingest.upsert_videos(rated, ingest.normalize_sidecars(read_table(spark, small, "sidecars"),
                                                                 keep_body=True))
    want = want.where("video_id IS NOT NULL").select(*stream.CATALOG_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_decisions_equals_batch_with_copies_across_batches(spark, small, scratch, monkeypatch):
    from reelhouse.operators import decisions as ops
    from reelhouse.streaming import state as state_module

    monkeypatch.setattr(state_module, "FAN_IN", 2)
    from reelhouse.streaming import decisions as dstream

    source = os.path.join(scratch, "in")
    log = read_table(spark, small, "decisions")
    # Deliver the log twice over, in shuffled files: every seq arrives as a copy.
    twice = log.unionByName(log).withColumn("_r", F.rand(11))
    twice.repartitionByRange(6, "_r").drop("_r").write.parquet(os.path.join(source, "decisions.parquet"))
    job = dstream.run_stream_decisions(spark, small, source, os.path.join(scratch, "state"), max_files=2)
    videos = read_table(spark, small, "videos")
    want = ops.apply_decisions(videos, log)
    got = job.videos()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    presort = read_table(spark, small, "presort_queue")
    playlist = read_table(spark, small, "playlist_queue")
    want_c = ops.advance_cursors(log, presort, playlist, videos)
    assert sorted(job.cursors().collect()) == sorted(want_c.collect())
    accounts = read_table(spark, small, "accounts")
    want_a = ops.block_accounts(accounts, ops.confirmed_blocks(log, videos))
    assert job.accounts().exceptAll(want_a).count() == 0
    out = job.publish()
    removed = ops.cascaded_items(accounts, want_a, videos)
    for name, want in (("videos", job.videos()), ("accounts", want_a), ("cursors", want_c),
                       ("presort_queue", ops.without_items(presort, removed)), ("playlist_queue", ops.without_items(playlist, removed))):
        written = read_table(spark, out, name)
        assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0, name


def test_stream_ratings_matches_reference_sql(spark, medium):
    assert_same_rows(stream.stream_ratings(spark, medium), stream.STREAM_RATINGS_SQL, medium)


def test_stream_decisions_matches_reference_sql(spark, medium):
    from reelhouse.streaming import decisions as dstream
    assert_same_rows(dstream.stream_decisions(spark, medium), dstream.STREAM_DECISIONS_SQL, medium)


def test_state_reads_few_runs_and_replays_alike(spark, scratch):
    from pyspark.sql import types as T

    from reelhouse.streaming.state import VersionedState

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    state, want = VersionedState(spark, scratch, fan_in=2, parts=3), {}
    for batch in range(9):
        rows = [(k, batch) for k in range(batch % 4, 8, 2)]
        before = sorted(map(tuple, state.current("s", schema, ["k"], before=batch).collect()))
        assert before == sorted(want.items())
        for _ in range(1 + batch % 2):  # every other batch is applied twice
            state.write(spark.createDataFrame(rows, schema), "s", schema, ["k"], batch)
        want |= dict(rows)
        touched = spark.createDataFrame([(3,), (99,)], "k long")
        assert [tuple(r) for r in state.current("s", schema, ["k"], only=touched).collect()] == [(k, v) for k, v in want.items() if k == 3]
    assert state._runs("s") == [(0, 7), (8, 8)] and state.last_batch("s") == 8
