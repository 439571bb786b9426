"""Randomised checks against plain-Python models, with a hot account and
repeated log rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators import decisions as ops
from reelhouse.operators import queues
from reelhouse.schemas import ACCOUNTS, DECISIONS, VIDEOS


def _catalog(spark, seed, n=1500):
    rnd = random.Random(seed)
    names = ["hot"] + [f"acc{i}" for i in range(30)]
    accounts = [(i + 1, name, rnd.choice([1, 1, 1, 0, None]), 0, 0, 0, 0, 0, None) for i, name in enumerate(names)]
    accounts[0] = (1, "hot", 1, 0, 0, 0, 0, 0, None)
    videos = []
    base = dt.datetime(2026, 1, 1)
    for i in range(1, n + 1):
        # About a third of the items belong to one account, named in mixed spellings.
        account = rnd.choice(["hot", "HOT", "hot "]) if rnd.random() < 0.34 else rnd.choice(names[1:] + ["ghost"])
        ts = None if rnd.random() < 0.1 else base + dt.timedelta(seconds=rnd.randrange(0, 86400 * 30))
        row = dict(id=i, video_id=str(7000 + i), account=account, id_zeitpunkt_ytdlp=ts,
                   status=rnd.choice(["pending", "pending", "gut", "sehr_gut", "e3", None]),
                   is_physical=rnd.choice([1, 1, 1, 0]), mode1=rnd.choice([0, 1, None]), mode2=rnd.choice([0, 1]),
                   used_count=rnd.choice([0, 0, 1, None]), duration=rnd.randrange(1, 90), width=720,
                   is_transformed=0, rel_path=f"VIDEOS/{account}/{i}.mp4")
        videos.append(tuple(row.get(f.name) for f in VIDEOS.fields))
    return spark.createDataFrame(videos, VIDEOS), spark.createDataFrame(accounts, ACCOUNTS)


def test_review_queue_equals_plain_windows_with_a_hot_account(spark):
    videos, accounts = _catalog(spark, 5)
    got = queues.build_review_queue(videos, accounts, seed=3)
    directory = (accounts.withColumn("nk", F.lower(F.rtrim("username")))
                 .withColumn("r", F.row_number().over(Window.partitionBy("nk").orderBy("account_id")))
                 .where("r = 1").select("nk", "account_id", "username", F.col("is_valid").alias("acc_valid")))
    items = (videos.where("status = 'pending' AND is_physical = 1")
             .join(directory, F.lower(F.rtrim("account")) == F.col("nk")).where("acc_valid = 1"))
    ts = F.col("id_zeitpunkt_ytdlp")
    ranked = items.withColumn("rnd", F.row_number().over(
        Window.partitionBy("account_id").orderBy(ts.asc_nulls_first(), "id")))
    want = ranked.withColumn("queue_pos", F.row_number().over(
        Window.orderBy("rnd", F.md5(F.concat(F.lit("3:"), "username")), "account_id"))).select(
        F.col("id").alias("video_id"), "queue_pos")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_playlist_cap_and_positions_with_a_hot_account(spark):
    videos, accounts = _catalog(spark, 6)
    config = queues.PlaylistConfig(use_pending=1, max_used=None, max_per_acc=3)
    got = queues.build_playlist(videos, accounts, config, seed=1).collect()
    assert sorted(r.sort_order for r in got) == list(range(1, len(got) + 1))
    per = {}
    for r in got:
        per[r.account_id] = per.get(r.account_id, 0) + 1
    assert max(per.values()) <= 3
    # Rounds never decrease along the positions.
    by_pos = sorted(got, key=lambda r: r.sort_order)
    seen, rounds = {}, []
    for r in by_pos:
        seen[r.account_id] = seen.get(r.account_id, 0) + 1
        rounds.append(seen[r.account_id])
    assert rounds == sorted(rounds)


def test_decisions_equal_one_at_a_time_on_random_logs(spark):
    rnd = random.Random(9)
    videos, accounts = _catalog(spark, 7, n=60)
    actions = ["sehr_gut", "gut", "e3", "unbrauchbar", "toggle_mode1", "toggle_mode2", "pick", "pass", "wait",
               "rotate_left", "block", "replay", "GUT"]
    log = []
    t0 = dt.datetime(2026, 2, 1)
    for seq in range(1, 400):
        row = (seq, t0 + dt.timedelta(seconds=rnd.randrange(0, 5000)), rnd.randrange(1, 6),
               rnd.choice(["presort", "playlist"]), rnd.choice([None] + list(range(1, 70))), rnd.choice(actions))
        log.append(row)
        if rnd.random() < 0.05:
            log.append(row)  # a delivered copy of the same decision
    rnd.shuffle(log)
    df = spark.createDataFrame(log, DECISIONS)
    got = {r.id: r for r in ops.apply_decisions(videos, df).collect()}
    state = {r.id: r.asDict() for r in videos.collect()}
    done = set()
    for seq, ts, _s, queue, vid, action in sorted(log, key=lambda r: r[0]):
        if seq in done:
            continue
        done.add(seq)
        if vid not in state:
            continue
        row = state[vid]
        if queue == "presort" and action in ops.RATINGS:
            row["status"] = action
        elif action in ("toggle_mode1", "toggle_mode2"):
            key = "mode1" if action.endswith("1") else "mode2"
            row[key] = 0 if row[key] == 1 else 1
        elif queue == "playlist" and action in ops.USES:
            row["used_count"] = None if row["used_count"] is None else row["used_count"] + 1
            row["last_used"] = ts
        elif action in ops.ROTATIONS:
            row["is_transformed"] = 1
    for vid, row in state.items():
        assert got[vid].asDict() == row
