"""Merging the accounts of one publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import decisions, ingest, publishers
from reelhouse.operators.numbering import materialize
from reelhouse.plans.ingest import ACCOUNT_ALIASES_SQL, REGISTER_ACCOUNTS_SQL
from reelhouse.session import output_folder
from reelhouse.sources.tables import read_table, write_table


def merge_renamed_accounts(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Job: merge accounts that are one publisher under several names.

    Uploaders without an account are registered first.  Writes to ``out`` (a new
    folder by default): ``accounts`` with one row per publisher, ``videos`` under
    the main accounts' names, and both queues without the items of accounts that
    their group blocks.  Returns ``account_id, username, main_id, is_valid,
    items`` for every account before the merge.
    """
    out = out or output_folder(spark, "publishers")
    videos, presort, playlist = (read_table(spark, location, name)
                                 for name in ("videos", "presort_queue", "playlist_queue"))
    # Each body is parsed once; registration and links both read the small result.
    uploaders = materialize(ingest.uploader_records(ingest.classify_sidecars(read_table(spark, location, "sidecars"))))
    accounts = ingest.register_accounts(read_table(spark, location, "accounts"), uploaders)
    merged = materialize(publishers.merged_accounts(accounts, uploaders, videos))
    write_table(publishers.contract_accounts(merged, accounts.columns), out, "accounts")
    write_table(publishers.rename_items(videos, merged), out, "videos")
    after = merged.select("account_id", "username", F.col("group_valid").alias("is_valid"))
    gone = materialize(decisions.cascaded_items(merged, after, videos))
    write_table(decisions.without_items(presort, gone), out, "presort_queue")
    write_table(publishers.renumber_queue(decisions.without_items(playlist, gone), merged), out, "playlist_queue")
    return merged.select("account_id", "username", "main_id", F.col("group_valid").alias("is_valid"), "items")


# Reference SQL (DuckDB) for the returned rows.
MERGE_RENAMED_ACCOUNTS_SQL = f"""
WITH RECURSIVE acc AS ({REGISTER_ACCOUNTS_SQL}), al AS ({ACCOUNT_ALIASES_SQL}),
tags AS (
  SELECT account_id, 'n' || lower(rtrim(username)) AS tag FROM acc
  UNION SELECT account_id, CASE WHEN kind = 'uploader_id' AND size = 1 THEN 'i' ELSE 'u' END || component
  FROM acc JOIN al ON node = CASE WHEN kind = 'uploader' THEN lower(rtrim(username)) ELSE username END),
pairs AS (SELECT DISTINCT x.account_id AS s, y.account_id AS t FROM tags x JOIN tags y USING (tag)),
reach(s, t) AS (SELECT s, t FROM pairs UNION SELECT r.s, p.t FROM reach r JOIN pairs p ON p.s = r.t),
main AS (SELECT s AS account_id, min(t) AS main_id FROM reach GROUP BY s),
names AS (SELECT DISTINCT main_id, lower(rtrim(username)) AS nk FROM acc JOIN main USING (account_id)),
n AS (SELECT main_id, count(*) AS items FROM names JOIN videos v ON lower(rtrim(v.account)) = nk GROUP BY main_id)
SELECT account_id, username, main_id,
       CASE WHEN bool_or(is_valid = 0) OVER g THEN 0 WHEN bool_or(is_valid = 1) OVER g THEN 1 END AS is_valid,
       coalesce(items, 0) AS items
FROM acc JOIN main USING (account_id) LEFT JOIN n USING (main_id) WINDOW g AS (PARTITION BY main_id)
"""
