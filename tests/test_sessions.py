"""Resumed sessions, rebuilt queues and the turn-taking check."""

import os

from pyspark.sql import functions as F

from reelhouse.operators import numbering, queues
from reelhouse.plans import sessions
from reelhouse.plans.queues import build_playlist
from reelhouse.sources.tables import read_cursors, read_table, table_path, write_table
from tests.support import assert_same_rows


def test_stored_queues_go_on_or_are_rebuilt(spark, small, scratch):
    base = os.path.join(scratch, "in")
    for name in ("videos", "accounts", "presort_queue", "playlist_queue", "playlist_config", "media_files"):
        spark.read.parquet(table_path(small, name)).write.parquet(table_path(base, name))
    start = int(read_table(spark, small, "presort_queue").agg(F.percentile("queue_pos", F.lit(0.4))).first()[0])
    write_table(spark.createDataFrame([("presort", start), ("playlist", None)], "queue string, current_pos long"), base, "cursors")
    assert_same_rows(sessions.resume_queues(spark, base), sessions.CONTINUED_SESSIONS_SQL, base)

    used_up, out = os.path.join(scratch, "used"), os.path.join(scratch, "out")
    for name in ("videos", "accounts", "presort_queue", "playlist_queue", "playlist_config", "media_files"):
        spark.read.parquet(table_path(small, name)).write.parquet(table_path(used_up, name))
    write_table(spark.createDataFrame([("playlist", 10**9), ("presort", start)], "queue string, current_pos long"), used_up, "cursors")
    rows = sessions.resume_queues(spark, used_up, out).collect()
    assert {(r.queue, r.mode) for r in rows} == {("presort", "continue"), ("playlist", "rebuild")}
    assert {r.queue: r.cursor for r in read_cursors(spark, out).collect()} == {"presort": start, "playlist": 1}
    built = [(r.sort_order, r.video_id) for r in build_playlist(spark, small).orderBy("sort_order").collect()]
    assert [(r.sort_order, r.video_id) for r in read_table(spark, out, "playlist_queue").orderBy("sort_order").collect()] == built
    report = {r.queue: r for r in spark.read.json(f"{out}/report").collect()}
    assert report["playlist"].size == len(built) and report["presort"].remaining == sum(r.queue == "presort" for r in rows)


def test_rebuilt_queues_take_turns(spark, medium):
    rows = sessions.queue_fairness(spark, medium).collect()
    assert {r.queue for r in rows} == {"presort", "playlist"} and all(r.out_of_turn == 0 for r in rows)
    for queue in ("presort", "playlist"):
        own = [r for r in rows if r.queue == queue]
        assert sum(r["items"] for r in own) == max(r.last_pos for r in own)


def test_rows_out_of_turn_are_counted(spark, monkeypatch):
    monkeypatch.setattr(queues, "PREFIX_BLOCK", 3)
    monkeypatch.setattr(numbering.exclusive_running_max, "__defaults__", ((), 3))
    order = [1, 1, 2, 1, 2, 3, 3, 2, 1, 3, 4]
    rows = spark.createDataFrame([("q", pos, a) for pos, a in enumerate(order, 1)], "queue string, pos long, account_id long")
    got = {r.account_id: tuple(r)[2:] for r in queues.turn_taking(rows).collect()}
    seen, highest, want = {}, 0, {}
    for pos, a in enumerate(order, 1):
        seen.setdefault(a, []).append(pos)
        late = highest > len(seen[a])
        highest = max(highest, len(seen[a]))
        want[a] = want.get(a, 0) + late
    assert got == {a: (len(p), p[0], p[-1], max((y - x for x, y in zip(p, p[1:])), default=None), want[a]) for a, p in seen.items()}


def test_ranks_of_a_hot_account_equal_a_plain_window(spark, monkeypatch):
    monkeypatch.setattr(queues, "ID_BUCKET", 50)
    items = spark.range(2_000).select((F.col("id") * 7 % 5_003).alias("id"), F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 5).alias("account_id"))
    plain = items.selectExpr("id", "account_id", "row_number() over (partition by account_id order by id) as round")
    for cap in (2, 70, 5_000):
        got = queues.rank_in_account(items, cap).select("id", "account_id", "round")
        assert sorted(got.collect()) == sorted(plain.where(F.col("round") <= cap).collect())
