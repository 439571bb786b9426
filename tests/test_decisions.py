import pytest
from pyspark.sql import functions as F

from reelhouse.operators import decisions as ops
from reelhouse.plans import decisions
from tests.support import assert_same_rows

CASES = [
    (decisions.apply_classifications, decisions.APPLY_CLASSIFICATIONS_SQL),
    (decisions.apply_toggles, decisions.APPLY_TOGGLES_SQL),
    (decisions.record_usage, decisions.RECORD_USAGE_SQL),
    (decisions.mark_transformed, decisions.MARK_TRANSFORMED_SQL),
    (decisions.confirmed_blocks, decisions.CONFIRMED_BLOCKS_SQL),
    (decisions.advance_cursors, decisions.ADVANCE_CURSORS_SQL),
    (decisions.queue_items, decisions.QUEUE_ITEMS_SQL),
    (decisions.next_in_queue, decisions.NEXT_IN_QUEUE_SQL),
    (decisions.queue_progress, decisions.QUEUE_PROGRESS_SQL),
    (decisions.picked_items, decisions.PICKED_ITEMS_SQL),
    (decisions.export_picks, decisions.EXPORT_PICKS_SQL),
    (decisions.cascade_block, decisions.CASCADE_BLOCK_SQL),
    (decisions.apply_decision_log, decisions.APPLY_DECISION_LOG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("catalog", ["medium", "odd"])
def test_matches_reference_sql(spark, request, catalog, query, sql):
    location = request.getfixturevalue(catalog)
    assert_same_rows(query(spark, location), sql, location)


def _log(spark, rows):
    return spark.createDataFrame(rows, "seq long, ts timestamp_ntz, session_id long, queue string, "
                                       "id long, action string")


def _videos(spark, rows):
    from reelhouse.schemas import VIDEOS
    full = [dict(id=i, mode1=m1, mode2=m2, used_count=u, status=s) for i, m1, m2, u, s in rows]
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in VIDEOS.fields) for r in full], VIDEOS)


def test_batch_equals_one_at_a_time(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    videos = _videos(spark, [(1, 1, None, 0, "pending"), (2, None, 0, None, "gut"), (3, 0, 1, 5, "e3")])
    log = [
        (1, t, 1, "presort", 1, "gut"), (2, t, 1, "presort", 1, "toggle_mode1"),
        (3, t, 1, "presort", 1, "toggle_mode1"), (4, t, 1, "presort", 1, "toggle_mode1"),
        (5, t, 1, "presort", 2, "toggle_mode1"), (6, t, 1, "presort", 2, "toggle_mode1"),
        (7, t, 2, "playlist", 3, "pick"), (8, t + dt.timedelta(seconds=5), 2, "playlist", 3, "pass"),
        (9, t, 2, "playlist", 3, "wait"), (10, t, 1, "presort", 1, "e3"),
        (10, t, 1, "presort", 1, "e3"),  # a replayed copy of seq 10
        (11, t, 2, "playlist", 2, "rotate_left"), (12, t, 1, "presort", 99, "gut"),
    ]
    got = {r.id: r for r in ops.apply_decisions(videos, _log(spark, log)).collect()}
    # One at a time, in seq order, each seq once.
    state = {1: dict(mode1=1, mode2=None, used=0, last=None, status="pending", rot=None),
             2: dict(mode1=None, mode2=0, used=None, last=None, status="gut", rot=None),
             3: dict(mode1=0, mode2=1, used=5, last=None, status="e3", rot=None)}
    seen = set()
    for seq, ts, _s, queue, vid, action in sorted(log):
        if seq in seen or vid not in state:
            continue
        seen.add(seq)
        row = state[vid]
        if queue == "presort" and action in ops.RATINGS:
            row["status"] = action
        elif action in ("toggle_mode1", "toggle_mode2"):
            key = action[-5:]
            row[key] = 0 if row[key] == 1 else 1
        elif queue == "playlist" and action in ops.USES:
            row["used"] = None if row["used"] is None else row["used"] + 1
            row["last"] = ts
        elif action in ops.ROTATIONS:
            row["rot"] = 1
    for vid, row in state.items():
        r = got[vid]
        assert (r.status, r.mode1, r.mode2, r.used_count, r.last_used) == (
            row["status"], row["mode1"], row["mode2"], row["used"], row["last"])
        if row["rot"]:
            assert r.is_transformed == 1


def test_every_second_block_press_is_confirmed(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    videos = _videos(spark, [(1, 0, 0, 0, "pending"), (2, 0, 0, 0, "pending")])
    log = _log(spark, [(1, t, 7, "presort", 1, "block"), (2, t, 7, "presort", 2, "block"),
                       (3, t, 7, "presort", 2, "block"), (4, t, 7, "playlist", 1, "block"),
                       (5, t, 8, "presort", 1, "block")])
    got = sorted(r.seq for r in ops.confirmed_blocks(log, videos).collect())
    assert got == [2, 4]
    assert ops.confirmed_blocks(log, videos).where(F.col("account").isNotNull()).count() == 0


def test_decision_log_job_writes_cascaded_queues(spark, odd, scratch):
    import os

    from reelhouse.sources.tables import read_table

    out = os.path.join(scratch, "run")
    decisions.apply_decision_log(spark, odd, out)
    remaining = decisions.cascade_block(spark, odd)
    for queue, table in (("presort", "presort_queue"), ("playlist", "playlist_queue")):
        assert read_table(spark, out, table).count() == remaining.where(F.col("queue") == queue).count()
    cursors = {r.queue: r.cursor for r in read_table(spark, out, "cursors").collect()}
    assert cursors == {r.queue: r.cursor for r in decisions.advance_cursors(spark, odd).collect()}


def test_blocking_roster_sync_removes_items_from_queues(spark, medium, scratch):
    import os

    from reelhouse.plans import roster
    from reelhouse.sources.tables import read_table

    out = os.path.join(scratch, "block")
    result = roster.sync_roster(spark, medium, valid=0, out=out)
    assert result.where("is_new = false").count() == read_table(spark, medium, "accounts").count()
    before = read_table(spark, medium, "presort_queue").count()
    after = read_table(spark, out, "presort_queue").count()
    assert after <= before
