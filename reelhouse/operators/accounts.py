"""Resolving an item's account.

Items name their publisher by text.  An item belongs to the account whose
``username`` equals the item's ``account`` after lower-casing and removing
trailing spaces (accents count).  When several accounts share that form, the
one with the smallest ``account_id`` wins.  Items whose name matches no
account are orphans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key


def account_directory(accounts: DataFrame) -> DataFrame:
    """One row per matching name: ``name_key, account_id, username, is_valid``.

    The smallest ``account_id`` of each name group represents it.  This is a
    per-account table (far smaller than the catalog); a partial aggregate
    keeps the shuffle to one row per name and map partition.
    """
    winner = F.min_by(F.struct("account_id", "username", "is_valid"), F.col("account_id"))
    return (
        accounts.where(F.col("username").isNotNull())
        .groupBy(name_key("username").alias("name_key"))
        .agg(winner.alias("a"))
        .select("name_key", "a.account_id", "a.username", "a.is_valid")
    )


def with_name_key(items: DataFrame, column: str = "account") -> DataFrame:
    return items.withColumn("name_key", name_key(column))


def attach_accounts(items: DataFrame, accounts: DataFrame, how: str = "left",
                    prefix: str = "acc_") -> DataFrame:
    """Join items to their account, adding ``acc_account_id``, ``acc_username``
    and ``acc_is_valid`` (NULL for orphans under a left join).

    The directory has one row per name.  Spark broadcasts it when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans
    a sort-merge join, where adaptive execution splits the partition of a hot
    account.
    """
    directory = account_directory(accounts).select(
        F.col("name_key").alias("_nk"),
        F.col("account_id").alias(f"{prefix}account_id"),
        F.col("username").alias(f"{prefix}username"),
        F.col("is_valid").alias(f"{prefix}is_valid"),
    )
    keyed = items.withColumn("_nk", name_key("account"))
    return keyed.join(directory, "_nk", how).drop("_nk")


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with ``is_valid = 1``; NULL is neither active nor blocked."""
    return accounts.where(F.col("is_valid") == 1)
