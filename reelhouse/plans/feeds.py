"""Listing queries: entries, discovery and download planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.names import name_key
from reelhouse.operators import feeds as ops
from reelhouse.plans.sqlparts import ACCOUNT_DIRECTORY
from reelhouse.session import output_folder
from reelhouse.sources.exports import write_lines_per_group
from reelhouse.sources.tables import read_table


def _feeds(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "feeds")


def feed_entries(spark: SparkSession, location: str) -> DataFrame:
    return ops.typed_entries(_feeds(spark, location))


def entry_stream_urls(spark: SparkSession, location: str) -> DataFrame:
    return ops.entry_stream_urls(_feeds(spark, location))


def preferred_formats(spark: SparkSession, location: str) -> DataFrame:
    return ops.preferred_formats(_feeds(spark, location))


def unseen_entries(spark: SparkSession, location: str) -> DataFrame:
    return ops.unseen_entries(_feeds(spark, location), read_table(spark, location, "videos"))


def discover_live_batch(spark: SparkSession, location: str, limit: int = 3, depth: int = 5,
                        seed: int = 0) -> DataFrame:
    return ops.discover(_feeds(spark, location), read_table(spark, location, "accounts"),
                        read_table(spark, location, "videos"), limit, depth, seed)


def fetch_plan(spark: SparkSession, location: str) -> DataFrame:
    return ops.fetch_plan(read_table(spark, location, "accounts"), read_table(spark, location, "videos"))


def skip_list(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Job: write the skip lists and return their lines.

    ``out`` (a new folder by default) gets one text file per account under
    ``own/account=<name>`` (its name in lower case, without trailing spaces)
    and the shared archive once under ``shared``: every account's list is its
    own lines plus the shared ones, which are not copied per account.
    """
    out = out or output_folder(spark, "skip-lists")
    lines = ops.skip_list(read_table(spark, location, "videos"), read_table(spark, location, "archive_lines"))
    own = lines.where("account IS NOT NULL").withColumn("account", name_key("account"))
    write_lines_per_group(own, "account", f"{out}/own")
    lines.where("account IS NULL").select("line").hint("rebalance").write.text(f"{out}/shared")
    return lines


def fetch_manifest(spark: SparkSession, location: str) -> DataFrame:
    return ops.fetch_manifest(_feeds(spark, location), read_table(spark, location, "accounts"),
                              read_table(spark, location, "videos"),
                              read_table(spark, location, "archive_lines"))


def approx_distinct_feed_ids(spark: SparkSession, location: str) -> DataFrame:
    return ops.listing_stats(_feeds(spark, location))


# Reference SQL (DuckDB) of the listing queries.
_ENTRIES = """
arr AS (
  SELECT account, fetched_at, body,
         CASE WHEN list_contains(json_keys(body), 'entries')
              THEN CAST(json_extract(body, '$.entries') AS JSON[]) ELSE [CAST(body AS JSON)] END AS es
  FROM feeds),
pos AS (SELECT account, fetched_at, body, es, unnest(range(1, len(es) + 1)) AS entry_pos FROM arr),
ent AS (SELECT account, fetched_at, body, CAST(entry_pos AS INTEGER) AS entry_pos, es[entry_pos] AS e
        FROM pos WHERE es[entry_pos] IS NOT NULL AND json_type(es[entry_pos]) <> 'NULL'),
ent2 AS (
  SELECT *, json_extract_string(e, '$.id') AS video_id,
         CAST(json_extract(e, '$.formats') AS JSON[]) AS fs
  FROM ent),
urls AS (
  SELECT *,
    coalesce(nullif(json_extract_string(e, '$.url'), ''),
             nullif(json_extract_string(list_filter(fs, lambda x: json_extract_string(x, '$.vcodec') IS DISTINCT FROM 'none'
                                         AND json_extract_string(x, '$.acodec') IS DISTINCT FROM 'none')[1], '$.url'), ''),
             json_extract_string(fs[-1], '$.url')) AS stream_url
  FROM ent2)"""

FEED_ENTRIES_SQL = f"""
WITH {_ENTRIES}
SELECT account, fetched_at, entry_pos, video_id, json_extract_string(e, '$.url') AS url,
       json_extract_string(e, '$.webpage_url') AS webpage_url,
       CAST(json_extract(e, '$.duration') AS DOUBLE) AS duration,
       json_extract_string(e, '$.description') AS description,
       CAST(coalesce(len(fs), 0) AS INTEGER) AS n_formats
FROM ent2
"""

ENTRY_STREAM_URLS_SQL = f"""
WITH {_ENTRIES}
SELECT account, fetched_at, entry_pos, video_id, stream_url FROM urls
"""

PREFERRED_FORMATS_SQL = f"""
WITH {_ENTRIES},
pick AS (
  SELECT *,
    list_filter(fs, lambda x: json_extract_string(x, '$.ext') = 'mp4'
                     AND json_extract_string(x, '$.vcodec') IS DISTINCT FROM 'none'
                     AND json_extract_string(x, '$.acodec') IS NOT DISTINCT FROM 'none')[-1] AS v,
    list_filter(fs, lambda x: json_extract_string(x, '$.ext') = 'm4a'
                     AND json_extract_string(x, '$.vcodec') IS NOT DISTINCT FROM 'none'
                     AND json_extract_string(x, '$.acodec') IS DISTINCT FROM 'none')[-1] AS a,
    list_filter(fs, lambda x: json_extract_string(x, '$.ext') = 'mp4'
                     AND json_extract_string(x, '$.vcodec') IS DISTINCT FROM 'none'
                     AND json_extract_string(x, '$.acodec') IS DISTINCT FROM 'none')[-1] AS c
  FROM ent2)
SELECT account, fetched_at, entry_pos, video_id,
       CASE WHEN v IS NOT NULL AND a IS NOT NULL THEN 'split' WHEN c IS NOT NULL THEN 'combined'
            ELSE 'fallback' END AS choice,
       CASE WHEN v IS NOT NULL AND a IS NOT NULL
              THEN json_extract_string(v, '$.format_id') || '+' || json_extract_string(a, '$.format_id')
            WHEN c IS NOT NULL THEN json_extract_string(c, '$.format_id') ELSE 'mp4' END AS format
FROM pick
"""

UNSEEN_ENTRIES_SQL = f"""
WITH {_ENTRIES}
SELECT account, fetched_at, entry_pos, video_id FROM ent2
WHERE coalesce(video_id, '') <> ''
  AND video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL)
"""

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(account)) ORDER BY fetched_at DESC, body DESC) AS lr
    FROM feeds) WHERE lr = 1)"""

DISCOVER_LIVE_BATCH_SQL = f"""
WITH {ACCOUNT_DIRECTORY}, {_LATEST},
arr AS (
  SELECT a.username, a.account_id, md5('0:' || a.username) AS okey, l.body,
         CASE WHEN list_contains(json_keys(l.body), 'entries')
              THEN CAST(json_extract(l.body, '$.entries') AS JSON[]) ELSE [CAST(l.body AS JSON)] END AS es
  FROM latest l JOIN acc a ON a.nk = lower(rtrim(l.account)) WHERE a.is_valid = 1),
pos AS (SELECT *, unnest(range(1, least(len(es), 5) + 1)) AS entry_pos FROM arr),
ent AS (SELECT *, es[entry_pos] AS e, json_extract_string(es[entry_pos], '$.id') AS video_id,
               CAST(json_extract(es[entry_pos], '$.formats') AS JSON[]) AS fs
        FROM pos WHERE es[entry_pos] IS NOT NULL AND json_type(es[entry_pos]) <> 'NULL'),
urls AS (
  SELECT *,
    coalesce(nullif(json_extract_string(e, '$.url'), ''),
             nullif(json_extract_string(list_filter(fs, lambda x: json_extract_string(x, '$.vcodec') IS DISTINCT FROM 'none'
                                         AND json_extract_string(x, '$.acodec') IS DISTINCT FROM 'none')[1], '$.url'), ''),
             json_extract_string(fs[-1], '$.url')) AS stream_url
  FROM ent),
kept AS (
  SELECT * FROM urls
  WHERE coalesce(stream_url, '') <> ''
    AND (video_id IS NULL OR video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL))),
ranked AS (SELECT *, row_number() OVER (ORDER BY okey, account_id, entry_pos) AS rank FROM kept)
SELECT CAST(rank AS INTEGER) AS rank, video_id, username AS account,
       coalesce(CAST(json_extract(e, '$.duration') AS DOUBLE), 0) AS duration,
       coalesce(json_extract_string(e, '$.description'), '') AS description, stream_url,
       coalesce(json_extract_string(e, '$.webpage_url'),
                'https://www.tiktok.com/@' || username || '/video/' || video_id) AS page_url
FROM ranked WHERE rank <= 3
"""

FETCH_PLAN_SQL = f"""
WITH {ACCOUNT_DIRECTORY},
cnt AS (SELECT a.account_id, count(*) AS n FROM videos v JOIN acc a ON a.nk = lower(rtrim(v.account))
        WHERE v.video_id IS NOT NULL GROUP BY a.account_id)
SELECT a.username, coalesce(c.n, 0) AS video_count
FROM accounts a LEFT JOIN cnt c ON c.account_id = a.account_id
WHERE a.is_valid = 1 AND coalesce(c.n, 0) < 100
"""

SKIP_LIST_SQL = """
SELECT account, 'tiktok ' || video_id AS line FROM videos WHERE video_id IS NOT NULL
UNION ALL
SELECT CAST(NULL AS VARCHAR), value FROM archive_lines
"""

FETCH_MANIFEST_SQL = f"""
WITH {ACCOUNT_DIRECTORY}, {_LATEST},
cnt AS (SELECT a.account_id, count(*) AS n FROM videos v JOIN acc a ON a.nk = lower(rtrim(v.account))
        WHERE v.video_id IS NOT NULL GROUP BY a.account_id),
plan AS (SELECT a.username, a.nk FROM acc a
         LEFT JOIN cnt c ON c.account_id = a.account_id WHERE a.is_valid = 1 AND coalesce(c.n, 0) < 100),
arr AS (
  SELECT p.username, p.nk,
         CASE WHEN list_contains(json_keys(l.body), 'entries')
              THEN CAST(json_extract(l.body, '$.entries') AS JSON[]) ELSE [CAST(l.body AS JSON)] END AS es
  FROM plan p JOIN latest l ON lower(rtrim(l.account)) = p.nk),
pos AS (SELECT *, unnest(range(1, len(es) + 1)) AS entry_pos FROM arr),
ent AS (SELECT username, nk, CAST(entry_pos AS INTEGER) AS entry_pos,
               json_extract_string(es[entry_pos], '$.id') AS video_id
        FROM pos WHERE es[entry_pos] IS NOT NULL AND json_type(es[entry_pos]) <> 'NULL'),
arch AS (SELECT substr(trim(value, E' \\t\\r\\n'), 8) AS x FROM archive_lines
         WHERE starts_with(trim(value, E' \\t\\r\\n'), 'tiktok ')),
kept AS (
  SELECT e.*, row_number() OVER (PARTITION BY nk, username ORDER BY entry_pos) AS r FROM ent e
  WHERE coalesce(video_id, '') <> ''
    AND NOT EXISTS (SELECT 1 FROM videos v WHERE v.video_id = e.video_id AND lower(rtrim(v.account)) = e.nk)
    AND NOT EXISTS (SELECT 1 FROM arch WHERE arch.x = e.video_id))
SELECT username, video_id, entry_pos, 'VIDEOS/' || username || '/' || video_id || '.mp4' AS media_path,
       'VIDEOS/' || username || '/' || video_id || '.info.json' AS sidecar_path
FROM kept WHERE r <= 2
"""
