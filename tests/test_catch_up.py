"""The nightly catch-up: each decision once, late ones included."""

import datetime as dt
import os

from reelhouse.plans.catch_up import APPLY_NEW_DECISIONS_SQL, apply_new_decisions
from reelhouse.sources.tables import read_cursors, read_table, write_catalog, write_table
from tests.support import assert_same_rows

TABLES = ("videos", "accounts", "presort_queue", "playlist_queue", "applied_decisions")


def test_matches_reference_sql(spark, medium, odd):
    for location in (medium, odd):
        assert_same_rows(apply_new_decisions(spark, location), APPLY_NEW_DECISIONS_SQL, location)


def test_second_run_changes_nothing(spark, small, scratch):
    first, second = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    apply_new_decisions(spark, small, first)
    apply_new_decisions(spark, first, second, log=small)
    for name in TABLES:
        a, b = read_table(spark, first, name), read_table(spark, second, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert sorted(read_cursors(spark, first).collect()) == sorted(read_cursors(spark, second).collect())
    decisions = read_table(spark, small, "decisions").select("seq").distinct()
    assert decisions.join(read_table(spark, first, "applied_decisions"), "seq", "left_anti").count() == 0


def test_late_decisions_do_not_override_newer_ones(spark, scratch):
    """Key presses made up for the test: 3 and 6 were applied before 1, 2, 4, 5, 7 and 8 arrived."""
    base, t = os.path.join(scratch, "in"), [dt.datetime(2026, 1, d) for d in range(1, 10)]
    tables = {
        "videos": ([(1, "v1", "ana", "gut", 1, 0, t[6]), (2, "v2", "ben", "pending", 0, 3, None), (3, "v3", "ben", "pending", 0, None, None)],
                   "id long, video_id string, account string, status string, mode1 int, used_count int, last_used timestamp_ntz"),
        "accounts": ([(1, "Ana", 1), (2, "ben", 1)], "account_id long, username string, is_valid int"),
        "presort_queue": ([(4, 1), (6, 2), (9, 3)], "queue_pos long, video_id long"),
        "playlist_queue": ([(1, 5, 1), (2, 7, 2)], "id long, sort_order long, video_id long"),
        "applied_decisions": ([(3,), (6,)], "seq long"),
    }
    write_catalog({name: spark.createDataFrame(*rows) for name, rows in tables.items()}, base)
    write_table(spark.createDataFrame([("presort", 5), ("playlist", 1)], "queue string, current_pos long"), base, "cursors")
    log = [(1, "presort", 1, "unbrauchbar"), (2, "presort", 2, "e3"), (3, "presort", 1, "gut"), (4, "presort", 1, "toggle_mode1"),
           (5, "playlist", 1, "pick"), (6, "playlist", 1, "pass"), (7, "presort", 3, "block"), (8, "presort", 3, "block"), (8, "presort", 3, "block")]
    write_table(spark.createDataFrame([(s, t[s], 1, q, i, a) for s, q, i, a in log],
                                      "seq long, ts timestamp_ntz, session_id long, queue string, id long, action string"), base, "decisions")
    out = os.path.join(scratch, "out")
    rows = {r.id: r for r in apply_new_decisions(spark, base, out).collect()}
    # The late rating and use of item 1 give way to newer ones, but its use counts and its flag flips.
    assert (rows[1].status, rows[1].mode1, rows[1].used_count, rows[1].last_used) == ("gut", 0, 1, t[6])
    assert (rows[2].status, rows[2].used_count, rows[3].status) == ("e3", 3, "pending")
    assert {r.username: r.is_valid for r in read_table(spark, out, "accounts").collect()} == {"Ana": 1, "ben": 0}
    assert [r.queue_pos for r in read_table(spark, out, "presort_queue").collect()] == [4]
    # The review moves behind the confirmed block; the playlist's last move was applied before.
    assert {r.queue: r.cursor for r in read_cursors(spark, out).collect()} == {"presort": 10, "playlist": 1}
