"""Applying the decisions that a stored catalog does not hold yet, each exactly once.

A ledger lists the ``seq`` values whose effects the catalog already holds.  The
log may deliver decisions late: a late rating or use must not replace the effect
of a newer one that was applied before, while its toggles and counts still add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import decisions as ops
from reelhouse.operators.numbering import materialize


def new_seqs(decisions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``seq`` of the decisions that the ledger lacks, written once: everything
    else follows from this small table."""
    return materialize(decisions.select("seq").distinct().join(ledger.select("seq"), "seq", "left_anti"))


def only(decisions: DataFrame, seqs: DataFrame) -> DataFrame:
    return decisions.join(seqs, "seq", "left_semi")


def new_effects(decisions: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per item the effects of its new decisions, less those that a newer decision already replaced."""
    effects = ops.decision_effects(only(decisions, fresh))
    newest = ops.decision_effects(decisions.join(effects.select("id"), "id", "left_semi")).select(
        "id", F.col("rating_seq").alias("newest_rating"), F.col("last_use_seq").alias("newest_use"))
    return effects.join(newest, "id").withColumns({
        "rating": F.when(F.col("rating_seq") == F.col("newest_rating"), F.col("rating")),
        "last_use_ts": F.when(F.col("last_use_seq") == F.col("newest_use"), F.col("last_use_ts")),
    }).drop("newest_rating", "newest_use")


def moved_cursors(cursors: DataFrame, decisions: DataFrame, blocks: DataFrame, fresh: DataFrame,
                  presort_queue: DataFrame, playlist_queue: DataFrame) -> DataFrame:
    """``queue, cursor``: the stored cursors, moved behind the last advancing
    decision of their queue where that one is new."""
    moves = ops.advancing_moves(decisions).unionByName(blocks.select("seq", "queue", "id"))
    last = only(ops.last_positions(moves, presort_queue, playlist_queue), fresh)
    return cursors.join(last.select("queue", "pos"), "queue", "left").select(
        "queue", F.coalesce(F.col("pos") + 1, "cursor").alias("cursor"))
