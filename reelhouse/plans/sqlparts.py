"""Shared fragments of the reference SQL (DuckDB dialect) used to test queries."""

# The account owning each matching name: smallest account_id per
# lower-cased, right-trimmed username.
ACCOUNT_DIRECTORY = """
acc AS (
  SELECT nk, account_id, username, is_valid FROM (
    SELECT lower(rtrim(username)) AS nk, account_id, username, is_valid,
           row_number() OVER (PARTITION BY lower(rtrim(username)) ORDER BY account_id) AS rn
    FROM accounts) WHERE rn = 1)"""

# Catalog rows with the owning account's id and validity (NULL for orphans).
OWNED_VIDEOS = """
owned AS (
  SELECT v.*, a.account_id AS owner_id, a.is_valid AS owner_valid
  FROM videos v LEFT JOIN acc a ON lower(rtrim(v.account)) = a.nk)"""
