"""The hand-kept account list: clean names, allow or block accounts in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.names import clean_account_name, name_key
from reelhouse.operators.numbering import global_rank


def roster_names(lines: DataFrame) -> DataFrame:
    """Cleaned names, one per kept line (blank and ``#`` lines dropped)."""
    cleaned = lines.select(clean_account_name("value").alias("name"))
    return cleaned.where((F.col("name") != "") & ~F.col("name").startswith("#"))


def validity_changes(accounts: DataFrame, names: DataFrame, valid: int = 1) -> DataFrame:
    """One row per group of matching names: ``name_key, outcome, account_id, name``.

    ``NEU``: no account matches; a new id above every existing one is
    assigned.  ``SKIP``: all matching accounts already have ``is_valid =
    valid``.  ``UPDATE``: otherwise (NULL included).  Both name the smallest
    matching id.
    ``name`` is the group's smallest spelling, used for new accounts.
    """
    groups = names.groupBy(name_key("name").alias("name_key")).agg(F.min("name").alias("name"))
    directory = accounts.groupBy(name_key("username").alias("name_key")).agg(
        F.min("account_id").alias("account_id"), F.bool_and(F.col("is_valid").eqNullSafe(valid)).alias("_same"))
    joined = groups.join(directory, "name_key", "left")
    outcome = (F.when(F.col("account_id").isNull(), "NEU")
               .when(F.col("_same"), "SKIP").otherwise("UPDATE"))
    marked = joined.withColumn("outcome", outcome)
    # New accounts are few (one per unknown name); number them after the
    # largest id in name order.
    base = accounts.agg(F.coalesce(F.max("account_id"), F.lit(0)).alias("_base"))
    new = global_rank(marked.where(F.col("outcome") == "NEU"), ["name_key"], F.ascii("name_key"), "_rank") \
        .crossJoin(F.broadcast(base)) \
        .select("name_key", "outcome", (F.col("_base") + F.col("_rank")).alias("account_id"), "name")
    old = marked.where(F.col("outcome") != "NEU").select("name_key", "outcome", "account_id", "name")
    return old.unionByName(new)


def apply_validity(accounts: DataFrame, changes: DataFrame, valid: int = 1) -> DataFrame:
    """Accounts after a bulk allow/block, with ``is_new`` for inserted ones.

    Every existing account whose name matches a listed name takes
    ``is_valid = valid``; unknown names are inserted with defaults.
    """
    listed = changes.select(F.col("name_key").alias("_lk")).distinct()
    joined = accounts.join(listed, name_key("username") == F.col("_lk"), "left")
    old = joined.withColumn(
        "is_valid", F.when(F.col("_lk").isNotNull(), F.lit(valid)).otherwise(F.col("is_valid")).cast("tinyint")
    ).select(*accounts.columns).withColumn("is_new", F.lit(False))
    defaults = {"account_id": F.col("account_id"), "username": F.col("name"), "is_valid": F.lit(valid),
                "current_run_finished": F.lit(0), "video_count": F.lit(0), "unsorted_count": F.lit(0),
                "very_good_unused": F.lit(0), "good_unused": F.lit(0)}
    new = changes.where(F.col("outcome") == "NEU").select(*[
        defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.ACCOUNTS.fields
    ]).withColumn("is_new", F.lit(True))
    return old.unionByName(new)
