"""Connected groups of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a``, ``b`` long): the
    smallest node that it reaches.

    Each round, a node takes the smallest label among its neighbours and then
    that label's own label, so that long chains shrink by a factor a round.
    Rounds go on until no label changes; each is written to shared storage.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        hop = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        found = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
                 .join(hop, F.col("label") == F.col("via"))
                 .select("node", "old", F.least("label", "beyond").alias("label")))
        found = stage(found, "labels")
        labels = found.select("node", "label")
        if found.where("label <> old").limit(1).count() == 0:
            return labels
