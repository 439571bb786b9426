"""Decision-log queries and the batch job that applies a whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import decisions as ops
from reelhouse.operators import queue_state
from reelhouse.operators.numbering import materialize
from reelhouse.session import output_folder
from reelhouse.sources.exports import write_m3u_per_group
from reelhouse.sources.tables import read_table, write_table


def _read(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]


def apply_classifications(spark: SparkSession, location: str) -> DataFrame:
    return ops.apply_classifications(*_read(spark, location, "videos", "decisions"))


def apply_toggles(spark: SparkSession, location: str) -> DataFrame:
    return ops.apply_toggles(*_read(spark, location, "videos", "decisions"))


def record_usage(spark: SparkSession, location: str) -> DataFrame:
    return ops.record_usage(*_read(spark, location, "videos", "decisions"))


def mark_transformed(spark: SparkSession, location: str) -> DataFrame:
    return ops.mark_transformed(*_read(spark, location, "videos", "decisions"))


def confirmed_blocks(spark: SparkSession, location: str) -> DataFrame:
    return ops.confirmed_blocks(*_read(spark, location, "decisions", "videos")).drop("queue")


def cursors(spark: SparkSession, location: str) -> DataFrame:
    decisions, presort, playlist, videos = _read(
        spark, location, "decisions", "presort_queue", "playlist_queue", "videos")
    return ops.advance_cursors(decisions, presort, playlist, videos)


def advance_cursors(spark: SparkSession, location: str) -> DataFrame:
    return cursors(spark, location)


def cascade_block(spark: SparkSession, location: str) -> DataFrame:
    accounts, decisions, videos, presort, playlist = _read(
        spark, location, "accounts", "decisions", "videos", "presort_queue", "playlist_queue")
    after = ops.block_accounts(accounts, ops.confirmed_blocks(decisions, videos))
    return ops.cascade_block(accounts, after, videos, presort, playlist)


def picked_items(spark: SparkSession, location: str) -> DataFrame:
    return ops.picked_items(*_read(spark, location, "decisions", "videos"))


def export_picks(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Job: write one M3U file per playlist session, under
    ``<out>/picks/session_id=<id>`` (a new folder by default), and return the lines."""
    out = out or output_folder(spark, "picks")
    lines = materialize(ops.export_lines(ops.picked_items(*_read(spark, location, "decisions", "videos"))))
    write_m3u_per_group(lines, "session_id", "line_no", f"{out}/picks")
    return lines


def queue_items(spark: SparkSession, location: str) -> DataFrame:
    return queue_state.queue_items(*_read(spark, location, "presort_queue", "playlist_queue", "videos",
                                          "accounts"))


def next_in_queue(spark: SparkSession, location: str) -> DataFrame:
    return queue_state.next_in_queue(queue_items(spark, location), cursors(spark, location))


def queue_progress(spark: SparkSession, location: str) -> DataFrame:
    presort, playlist = _read(spark, location, "presort_queue", "playlist_queue")
    return queue_state.queue_progress(presort, playlist, cursors(spark, location))


def apply_decision_log(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Job: apply a whole decision log to the catalog.

    Returns the new catalog (ratings, toggles, uses and rotations applied).
    Writes ``videos``, ``accounts`` (confirmed blocks set to 0), both queues
    after the cascade, and ``cursors`` to ``out`` (a new folder by default).
    Copies of a decision within the log count once; ``apply_new_decisions``
    also leaves out those that earlier runs applied.
    """
    out = out or output_folder(spark, "decisions")
    videos, accounts, decisions, presort, playlist = _read(
        spark, location, "videos", "accounts", "decisions", "presort_queue", "playlist_queue")
    blocks = ops.confirmed_blocks(decisions, videos)
    new_accounts = ops.block_accounts(accounts, blocks)
    removed = ops.cascaded_items(accounts, new_accounts, videos)
    write_table(ops.apply_decisions(videos, decisions), out, "videos")
    write_table(new_accounts, out, "accounts")
    write_table(ops.without_items(presort, removed), out, "presort_queue")
    write_table(ops.without_items(playlist, removed), out, "playlist_queue")
    write_table(ops.advance_cursors(decisions, presort, playlist, videos), out, "cursors")
    return read_table(spark, out, "videos")


# Reference SQL (DuckDB) of the decision-log queries.
DECISION_ROWS = "d AS (SELECT DISTINCT * FROM decisions)"
_VIDEO_COLS = ("id, init_ytdlp, id_zeitpunkt_ytdlp, video_id, duration, width, height, view_count, "
               "upload_date, description, rel_path, account, added_at, {status}, {mode1}, {mode2}, "
               "{is_transformed}, {used_count}, {last_used}, is_valid, is_physical")


def select_videos(**over) -> str:
    base = {k: k for k in ("status", "mode1", "mode2", "is_transformed", "used_count", "last_used")}
    base.update(over)
    return _VIDEO_COLS.format(**base)


APPLY_CLASSIFICATIONS_SQL = f"""
WITH {DECISION_ROWS},
r AS (SELECT id, arg_max(action, seq) AS rating FROM d
      WHERE queue = 'presort' AND action IN ('sehr_gut', 'gut', 'e3', 'unbrauchbar') GROUP BY id)
SELECT {select_videos(status="coalesce(r.rating, v.status) AS status").replace("id,", "v.id,", 1)}
FROM videos v LEFT JOIN r ON r.id = v.id
"""

APPLY_TOGGLES_SQL = f"""
WITH {DECISION_ROWS},
t AS (SELECT id, count(*) FILTER (WHERE action = 'toggle_mode1') AS k1,
             count(*) FILTER (WHERE action = 'toggle_mode2') AS k2 FROM d GROUP BY id)
SELECT {select_videos(
    mode1="CAST(CASE WHEN coalesce(t.k1, 0) = 0 THEN v.mode1 WHEN t.k1 % 2 = 1 THEN "
          "(CASE WHEN v.mode1 = 1 THEN 0 ELSE 1 END) ELSE (CASE WHEN v.mode1 = 1 THEN 1 ELSE 0 END) END "
          "AS TINYINT) AS mode1",
    mode2="CAST(CASE WHEN coalesce(t.k2, 0) = 0 THEN v.mode2 WHEN t.k2 % 2 = 1 THEN "
          "(CASE WHEN v.mode2 = 1 THEN 0 ELSE 1 END) ELSE (CASE WHEN v.mode2 = 1 THEN 1 ELSE 0 END) END "
          "AS TINYINT) AS mode2").replace("id,", "v.id,", 1)}
FROM videos v LEFT JOIN t ON t.id = v.id
"""

RECORD_USAGE_SQL = f"""
WITH {DECISION_ROWS},
u AS (SELECT id, count(*) AS n, arg_max(ts, seq) AS last_ts FROM d
      WHERE queue = 'playlist' AND action IN ('pick', 'pass') GROUP BY id)
SELECT {select_videos(
    used_count="CASE WHEN u.n > 0 THEN v.used_count + u.n ELSE v.used_count END AS used_count",
    last_used="CASE WHEN u.n > 0 THEN u.last_ts ELSE v.last_used END AS last_used").replace("id,", "v.id,", 1)}
FROM videos v LEFT JOIN u ON u.id = v.id
"""

MARK_TRANSFORMED_SQL = f"""
WITH {DECISION_ROWS},
r AS (SELECT DISTINCT id FROM d WHERE action IN ('rotate_left', 'rotate_right'))
SELECT {select_videos(
    is_transformed="CASE WHEN r.id IS NOT NULL THEN 1 ELSE v.is_transformed END AS is_transformed"
).replace("id,", "v.id,", 1)}
FROM videos v LEFT JOIN r ON r.id = v.id
"""

CONFIRMED_BLOCKS_SQL = f"""
WITH {DECISION_ROWS},
b AS (SELECT seq, session_id, id, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS n
      FROM d WHERE action = 'block')
SELECT b.seq, b.session_id, b.id, v.account FROM b LEFT JOIN videos v ON v.id = b.id WHERE b.n % 2 = 0
"""

_CURSORS = f"""{DECISION_ROWS},
b AS (SELECT seq, queue, id, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS n
      FROM d WHERE action = 'block'),
moves AS (
  SELECT seq, queue, id FROM d
  WHERE (queue = 'presort' AND action IN ('sehr_gut', 'gut', 'e3', 'unbrauchbar', 'wait'))
     OR (queue = 'playlist' AND action IN ('pick', 'pass', 'wait'))
  UNION ALL SELECT seq, queue, id FROM b WHERE n % 2 = 0),
pos AS (SELECT 'presort' AS queue, video_id, min(queue_pos) AS pos FROM presort_queue GROUP BY video_id
        UNION ALL
        SELECT 'playlist', video_id, min(sort_order) FROM playlist_queue GROUP BY video_id),
last AS (SELECT m.queue, arg_max(p.pos, m.seq) AS p FROM moves m
         JOIN pos p ON p.queue = m.queue AND p.video_id = m.id GROUP BY m.queue),
cur AS (SELECT q.queue, coalesce(l.p + 1, 1) AS cursor
        FROM (VALUES ('presort'), ('playlist')) q(queue) LEFT JOIN last l ON l.queue = q.queue)"""

ADVANCE_CURSORS_SQL = f"""
WITH {_CURSORS}
SELECT queue, cursor FROM cur
"""

_ITEMS = """
acc AS (
  SELECT nk, account_id, username, is_valid FROM (
    SELECT lower(rtrim(username)) AS nk, account_id, username, is_valid,
           row_number() OVER (PARTITION BY lower(rtrim(username)) ORDER BY account_id) AS rn
    FROM accounts) WHERE rn = 1),
items AS (
  SELECT 'presort' AS queue, q.queue_pos AS pos, v.id, v.rel_path, v.account, v.description,
         v.upload_date, v.view_count, CAST(NULL AS INTEGER) AS used_count, CAST(NULL AS VARCHAR) AS status
  FROM presort_queue q JOIN videos v ON v.id = q.video_id
  WHERE lower(rtrim(v.account)) IN (SELECT nk FROM acc WHERE is_valid = 1)
  UNION ALL
  SELECT 'playlist', q.sort_order, v.id, v.rel_path, v.account, v.description,
         CAST(NULL AS DATE), CAST(NULL AS BIGINT), v.used_count, v.status
  FROM playlist_queue q JOIN videos v ON v.id = q.video_id)"""

QUEUE_ITEMS_SQL = f"""
WITH {_ITEMS}
SELECT * FROM items
"""

NEXT_IN_QUEUE_SQL = f"""
WITH {_CURSORS}, {_ITEMS},
cand AS (SELECT i.queue, c.cursor, i.pos, i.id, i.rel_path,
                row_number() OVER (PARTITION BY i.queue ORDER BY i.pos, i.id) AS rn
         FROM items i JOIN cur c ON c.queue = i.queue WHERE i.pos >= c.cursor)
SELECT queue, cursor, pos, id, rel_path FROM cand WHERE rn = 1
"""

QUEUE_PROGRESS_SQL = f"""
WITH {_CURSORS},
rows AS (SELECT 'presort' AS queue, queue_pos AS pos FROM presort_queue
         UNION ALL SELECT 'playlist', sort_order FROM playlist_queue)
SELECT c.queue, c.cursor, count(r.queue) AS size, count(r.pos) FILTER (WHERE r.pos >= c.cursor) AS remaining
FROM cur c LEFT JOIN rows r ON r.queue = c.queue GROUP BY c.queue, c.cursor
"""

PICKED_ITEMS_SQL = f"""
WITH {DECISION_ROWS}
SELECT d.session_id, row_number() OVER (PARTITION BY d.session_id ORDER BY d.seq) AS pick_no, v.id, v.rel_path
FROM d JOIN videos v ON v.id = d.id WHERE d.queue = 'playlist' AND d.action = 'pick'
"""

EXPORT_PICKS_SQL = f"""
WITH {DECISION_ROWS}
SELECT d.session_id, row_number() OVER (PARTITION BY d.session_id ORDER BY d.seq) AS line_no,
       v.rel_path AS line
FROM d JOIN videos v ON v.id = d.id
WHERE d.queue = 'playlist' AND d.action = 'pick' AND v.rel_path IS NOT NULL
"""

CASCADE_BLOCK_SQL = f"""
WITH {DECISION_ROWS},
b AS (SELECT seq, id, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS n
      FROM d WHERE action = 'block'),
named AS (SELECT DISTINCT lower(rtrim(v.account)) AS k FROM b JOIN videos v ON v.id = b.id
          WHERE b.n % 2 = 0 AND v.account IS NOT NULL),
going AS (SELECT DISTINCT lower(rtrim(username)) AS k FROM accounts
          WHERE is_valid = 1 AND lower(rtrim(username)) IN (SELECT k FROM named)),
removed AS (SELECT id FROM videos WHERE lower(rtrim(account)) IN (SELECT k FROM going)),
rows AS (SELECT 'presort' AS queue, queue_pos AS pos, video_id FROM presort_queue
         UNION ALL SELECT 'playlist', sort_order, video_id FROM playlist_queue)
SELECT * FROM rows WHERE video_id IS NULL OR video_id NOT IN (SELECT id FROM removed)
"""

APPLY_DECISION_LOG_SQL = f"""
WITH {DECISION_ROWS},
e AS (SELECT id,
             arg_max(action, seq) FILTER (WHERE queue = 'presort'
                 AND action IN ('sehr_gut', 'gut', 'e3', 'unbrauchbar')) AS rating,
             count(*) FILTER (WHERE action = 'toggle_mode1') AS k1,
             count(*) FILTER (WHERE action = 'toggle_mode2') AS k2,
             count(*) FILTER (WHERE queue = 'playlist' AND action IN ('pick', 'pass')) AS n,
             arg_max(ts, seq) FILTER (WHERE queue = 'playlist' AND action IN ('pick', 'pass')) AS last_ts,
             bool_or(action IN ('rotate_left', 'rotate_right')) AS rotated
      FROM d GROUP BY id)
SELECT {select_videos(
    status="coalesce(e.rating, v.status) AS status",
    mode1="CAST(CASE WHEN coalesce(e.k1, 0) = 0 THEN v.mode1 WHEN e.k1 % 2 = 1 THEN "
          "(CASE WHEN v.mode1 = 1 THEN 0 ELSE 1 END) ELSE (CASE WHEN v.mode1 = 1 THEN 1 ELSE 0 END) END "
          "AS TINYINT) AS mode1",
    mode2="CAST(CASE WHEN coalesce(e.k2, 0) = 0 THEN v.mode2 WHEN e.k2 % 2 = 1 THEN "
          "(CASE WHEN v.mode2 = 1 THEN 0 ELSE 1 END) ELSE (CASE WHEN v.mode2 = 1 THEN 1 ELSE 0 END) END "
          "AS TINYINT) AS mode2",
    is_transformed="CASE WHEN e.rotated THEN 1 ELSE v.is_transformed END AS is_transformed",
    used_count="CASE WHEN e.n > 0 THEN v.used_count + e.n ELSE v.used_count END AS used_count",
    last_used="CASE WHEN e.n > 0 THEN e.last_ts ELSE v.last_used END AS last_used").replace("id,", "v.id,", 1)}
FROM videos v LEFT JOIN e ON e.id = v.id
"""
