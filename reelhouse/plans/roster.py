"""Account-list queries and the roster sync job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.names import name_key
from reelhouse.operators import decisions, roster
from reelhouse.operators.numbering import materialize
from reelhouse.session import output_folder
from reelhouse.sources.exports import write_json
from reelhouse.sources.tables import read_table, write_table


def roster_names(spark: SparkSession, location: str) -> DataFrame:
    return roster.roster_names(read_table(spark, location, "roster_lines"))


def _set_validity(spark: SparkSession, location: str, valid: int, out: str) -> tuple[DataFrame, DataFrame]:
    """Allow or block the listed names and write what changes to ``out``.
    Returns the outcome per name and the accounts after the run."""
    accounts = read_table(spark, location, "accounts")
    changes = materialize(roster.validity_changes(accounts, roster_names(spark, location), valid))
    outcomes = changes.select("name_key", "outcome", "account_id")
    after = materialize(roster.apply_validity(accounts, changes, valid))
    write_json(outcomes, f"{out}/outcomes")
    write_table(after.drop("is_new"), out, "accounts")
    if valid == 0:
        removed = decisions.cascaded_items(accounts, read_table(spark, out, "accounts"),
                                           read_table(spark, location, "videos"))
        for queue in ("presort_queue", "playlist_queue"):
            write_table(decisions.without_items(read_table(spark, location, queue), removed), out, queue)
    return outcomes, after


def set_account_validity(spark: SparkSession, location: str, valid: int = 1, out: str | None = None) -> DataFrame:
    """Job: allow (or block, with ``valid`` 0) every account named in the list.

    Returns the outcome per name; writes the same files as ``sync_roster``.
    Blocking takes the items of accounts that were active out of both queues.
    """
    return _set_validity(spark, location, valid, out or output_folder(spark, "validity"))[0]


def sync_roster(spark: SparkSession, location: str, valid: int = 1, out: str | None = None) -> DataFrame:
    """Job: allow (or block) every account named in the list.

    Returns the accounts after the run keyed by ``name_key`` with ``is_new``.
    Writes the per-name ``outcomes`` (JSON), the new ``accounts`` table and,
    when blocking, both queues without the items of accounts that went from
    active to blocked, to ``out`` (a new folder by default).
    """
    after = _set_validity(spark, location, valid, out or output_folder(spark, "roster"))[1]
    return after.select(name_key("username").alias("name_key"), "account_id", "username", "is_valid", "is_new")


# Reference SQL (DuckDB) of the account-list queries.
_NAMES = r"""
cleaned AS (
  SELECT trim(regexp_replace(regexp_replace(value, '\[.*\] ', ''), '[ \t\n\r\f\v]+', ' ', 'g')) AS name
  FROM roster_lines),
names AS (SELECT name FROM cleaned WHERE name <> '' AND NOT starts_with(name, '#'))"""

ROSTER_NAMES_SQL = f"""
WITH {_NAMES}
SELECT name FROM names
"""

SET_ACCOUNT_VALIDITY_SQL = f"""
WITH {_NAMES},
acc AS (
  SELECT lower(rtrim(username)) AS nk, min(account_id) AS account_id,
         min(CASE WHEN is_valid = 1 THEN 1 ELSE 0 END) AS is_valid
  FROM accounts GROUP BY 1),
g AS (SELECT DISTINCT lower(rtrim(name)) AS name_key FROM names),
j AS (SELECT g.name_key, a.account_id, a.is_valid FROM g LEFT JOIN acc a ON a.nk = g.name_key)
SELECT name_key,
       CASE WHEN account_id IS NULL THEN 'NEU' WHEN is_valid = 1 THEN 'SKIP' ELSE 'UPDATE' END AS outcome,
       coalesce(account_id, (SELECT max(account_id) FROM accounts)
                + row_number() OVER (PARTITION BY account_id IS NULL ORDER BY name_key)) AS account_id
FROM j
"""

SYNC_ROSTER_SQL = f"""
WITH {_NAMES},
g AS (SELECT lower(rtrim(name)) AS name_key, min(name) AS name FROM names GROUP BY 1),
old AS (
  SELECT lower(rtrim(a.username)) AS name_key, a.account_id, a.username,
         CAST(CASE WHEN g.name_key IS NOT NULL THEN 1 ELSE a.is_valid END AS TINYINT) AS is_valid,
         false AS is_new
  FROM accounts a LEFT JOIN g ON g.name_key = lower(rtrim(a.username))),
fresh AS (SELECT * FROM g WHERE name_key NOT IN (SELECT lower(rtrim(username)) FROM accounts))
SELECT * FROM old
UNION ALL
SELECT name_key, (SELECT max(account_id) FROM accounts) + row_number() OVER (ORDER BY name_key),
       name, CAST(1 AS TINYINT), true
FROM fresh
"""
