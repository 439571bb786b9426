"""Publishers that hold several accounts: one group per publisher, merged into one account.

Accounts are one publisher when their names match or when sidecar records link
them through uploader names and ids (``operators.aliases``).  A group is blocked
as soon as one of its accounts is, so a blocked publisher stays blocked under a
new name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key
from reelhouse.operators.aliases import UPLOADER, UPLOADER_ID, alias_links, connected_labels
from reelhouse.operators.numbering import materialize
from reelhouse.operators.reports import per_name

# Label prefix of accounts without a name, which match nothing.
NAMELESS = "2"


def publisher_labels(accounts: DataFrame, uploaders: DataFrame) -> DataFrame:
    """Accounts with ``name_key`` and the ``publisher`` label that linked accounts share.

    An account ties the uploader name it matches to the uploader id spelled like
    its username, so the links of accounts and records form one graph.
    """
    nodes, edges = alias_links(uploaders)
    named = accounts.where(F.col("username").isNotNull()).select(
        F.concat(F.lit(UPLOADER), name_key("username")).alias("a"),
        F.concat(F.lit(UPLOADER_ID), "username").alias("b")).distinct()
    nodes = nodes.unionByName(named.select(F.explode(F.array("a", "b")).alias("node"))).distinct()
    labels = connected_labels(nodes, edges.unionByName(named))
    keyed = accounts.withColumn("name_key", name_key("username"))
    return keyed.join(labels, F.concat(F.lit(UPLOADER), "name_key") == F.col("node"), "left").select(
        *accounts.columns, "name_key",
        F.coalesce("label", F.concat(F.lit(NAMELESS), F.col("account_id").cast("string"))).alias("publisher"))


def merged_accounts(accounts: DataFrame, uploaders: DataFrame, videos: DataFrame) -> DataFrame:
    """Every account with its group's figures: the columns of ``accounts`` and
    ``name_key``, ``main_id``, ``main_name``, ``group_valid`` and ``items``.

    ``group_valid`` is 0 if any member is blocked, else 1 if any is active, else
    NULL.  ``items`` counts the catalog rows under any member's name, each once.
    """
    members = materialize(publisher_labels(accounts, uploaders))
    blocked, active = F.bool_or(F.col("is_valid") == 0), F.bool_or(F.col("is_valid") == 1)
    groups = members.groupBy("publisher").agg(
        F.min("account_id").alias("main_id"), F.min_by("username", "account_id").alias("main_name"),
        F.when(blocked, 0).when(active, 1).cast("tinyint").alias("group_valid"))
    names = members.where(F.col("name_key").isNotNull()).select("name_key", "publisher").distinct()
    items = (names.join(per_name(videos, F.count(F.lit(1)).alias("_n")), "name_key")
             .groupBy("publisher").agg(F.sum("_n").alias("items")))
    return (members.join(groups, "publisher").join(items, "publisher", "left")
            .withColumn("items", F.coalesce("items", F.lit(0)).cast("long")).drop("publisher"))


def contract_accounts(merged: DataFrame, columns: list[str]) -> DataFrame:
    """One row per group: its main account, in the group's state."""
    main = merged.where(F.col("account_id") == F.col("main_id"))
    return main.withColumn("is_valid", F.col("group_valid")).select(*columns)


def rename_items(videos: DataFrame, merged: DataFrame) -> DataFrame:
    """Catalog rows under the username of their publisher's main account; orphans keep theirs."""
    names = merged.where(F.col("name_key").isNotNull()).select(F.col("name_key").alias("_nk"), "main_name").distinct()
    return videos.join(names, name_key("account") == F.col("_nk"), "left") \
        .withColumn("account", F.coalesce("main_name", "account")).select(*videos.columns)


def renumber_queue(playlist_queue: DataFrame, merged: DataFrame) -> DataFrame:
    """Playlist rows that refer to the main accounts instead of merged ones."""
    ids = merged.select(F.col("account_id").alias("_aid"), "main_id")
    return playlist_queue.join(ids, F.col("account_id") == F.col("_aid"), "left") \
        .withColumn("account_id", F.coalesce("main_id", "account_id")).select(*playlist_queue.columns)
