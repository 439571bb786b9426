"""Accounts known under several names: connected uploader names and ids.

Sidecar records link an uploader name (compared ignoring case and trailing
spaces) with an uploader id.  Links are transitive, so renamed handles end up
in one group.  Groups are found with iterative minimum-label propagation over
the de-duplicated link table (parsed once and checkpointed); the labels are
cut after every round with a reliable checkpoint, so a long chain neither
grows the plan nor recomputes earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.numbering import materialize

# Node labels carry their kind as a one-character prefix so that the
# smallest label of a group is its smallest uploader name when it has one.
UPLOADER, UPLOADER_ID = "0", "1"


def alias_links(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` from accepted, parsed sidecar rows (struct ``j``)."""
    up = F.col("j.uploader")
    upid = F.col("j.uploader_id")
    up_node = F.when(up.isNotNull() & (up != ""), F.concat(F.lit(UPLOADER), F.lower(F.rtrim(up))))
    id_node = F.when(upid.isNotNull() & (upid != ""), F.concat(F.lit(UPLOADER_ID), upid))
    pairs = materialize(parsed.select(up_node.alias("a"), id_node.alias("b")).distinct())
    nodes = (pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return nodes, edges


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node of each connected group.

    Each round sends every node's label across its links, keeps the minimum
    and then jumps to the label's own label; it stops when no label changes.
    """
    und = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    while True:
        sent = und.join(labels, und["src"] == labels["node"]).select(
            F.col("dst").alias("node"), "label", F.lit(None).cast("string").alias("_old"))
        own = labels.select("node", "label", F.col("label").alias("_old"))
        merged = own.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        # Pointer jumping: a node also takes its label's label, so a long
        # chain of renames converges in a logarithmic number of rounds.
        hop = labels.select(F.col("node").alias("_ln"), F.col("label").alias("_ll"))
        jumped = merged.join(hop, F.col("label") == F.col("_ln"), "left").select(
            "node", F.least("label", F.coalesce("_ll", "label")).alias("label"), "_old")
        merged = materialize(jumped)
        labels = merged.select("node", "label")
        if merged.where(F.col("label") != F.col("_old")).limit(1).count() == 0:
            return labels


def account_aliases(parsed: DataFrame) -> DataFrame:
    """One row per node: ``node, kind, component, size``."""
    nodes, edges = alias_links(parsed)
    labels = connected_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.substring(F.col("node"), 2, 1 << 30).alias("node"),
        F.when(F.substring(F.col("node"), 1, 1) == UPLOADER, "uploader").otherwise("uploader_id").alias("kind"),
        F.substring(F.col("label"), 2, 1 << 30).alias("component"),
        F.col("size").cast("long"),
    )
