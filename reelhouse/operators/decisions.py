"""Applying the log of review and playlist key presses to the catalog.

The log is append-only; rows that repeat a ``seq`` are copies of one
decision.  Every operator here equals applying the decisions one at a time in
``seq`` order, expressed as one aggregate per item joined back to the catalog:

* a review rating (queue ``presort``: ``sehr_gut``, ``gut``, ``e3``,
  ``unbrauchbar``) sets the status; the last one wins;
* ``toggle_mode1`` / ``toggle_mode2`` flip a flag, so only the parity of the
  count matters;
* a playlist ``pick`` or ``pass`` is a use: ``used_count`` grows by the count
  and ``last_used`` is the time of the last use;
* ``rotate_left`` / ``rotate_right`` mark the item as transformed;
* every second ``block`` press of a session blocks the account then shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key
from reelhouse.operators.numbering import rank_within

RATINGS = ("sehr_gut", "gut", "e3", "unbrauchbar")
USES = ("pick", "pass")
ROTATIONS = ("rotate_left", "rotate_right")
# Actions that move a queue's cursor forward (confirmed blocks do too).
ADVANCING = {
    "presort": ("sehr_gut", "gut", "e3", "unbrauchbar", "wait"),
    "playlist": ("pick", "pass", "wait"),
}
QUEUES = ("presort", "playlist")
# Width of the seq ranges that split one session's presses while numbering.
SEQ_BUCKET = 1 << 16


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """One row per ``seq`` (repeated rows are copies of one decision)."""
    return decisions.dropDuplicates(["seq"])


def is_review_rating() -> Column:
    return (F.col("queue") == "presort") & F.col("action").isin(*RATINGS)


def is_use() -> Column:
    return (F.col("queue") == "playlist") & F.col("action").isin(*USES)


def decision_effects(decisions: DataFrame) -> DataFrame:
    """Per item id, the combined effect of its decisions.

    Columns: ``id``, ``rating`` (last review rating or NULL), ``toggles1``,
    ``toggles2``, ``uses``, ``last_use_ts`` and ``rotated``.  One partial
    aggregate over the de-duplicated log.
    """
    # Copies of a seq are identical, so filtering before the de-duplication
    # keeps all copies or none and shrinks the shuffle to relevant rows.
    relevant = F.col("id").isNotNull() & F.col("action").isin(
        *RATINGS, "toggle_mode1", "toggle_mode2", *USES, *ROTATIONS)
    d = distinct_decisions(decisions.where(relevant))
    rating = F.when(is_review_rating(), F.col("action"))
    use = is_use()
    return d.groupBy("id").agg(
        F.max_by(rating, F.when(rating.isNotNull(), F.col("seq"))).alias("rating"),
        F.max(F.when(rating.isNotNull(), F.col("seq"))).alias("rating_seq"),
        F.count_if(F.col("action") == "toggle_mode1").alias("toggles1"),
        F.count_if(F.col("action") == "toggle_mode2").alias("toggles2"),
        F.count_if(use).alias("uses"),
        F.max_by(F.when(use, F.col("ts")), F.when(use, F.col("seq"))).alias("last_use_ts"),
        F.max(F.when(use, F.col("seq"))).alias("last_use_seq"),
        F.bool_or(F.col("action").isin(*ROTATIONS)).alias("rotated"),
    )


def merge_effects(effects: DataFrame) -> DataFrame:
    """Combine several partial ``decision_effects`` rows per id into one
    (ratings and last uses by ``seq``, counts summed)."""
    return effects.groupBy("id").agg(
        F.max_by("rating", "rating_seq").alias("rating"),
        F.max("rating_seq").alias("rating_seq"),
        F.sum("toggles1").alias("toggles1"),
        F.sum("toggles2").alias("toggles2"),
        F.sum("uses").alias("uses"),
        F.max_by("last_use_ts", "last_use_seq").alias("last_use_ts"),
        F.max("last_use_seq").alias("last_use_seq"),
        F.bool_or("rotated").alias("rotated"),
    )


def _toggled(flag: str, count: str) -> Column:
    """A flag after ``count`` flips: 1 -> 0 -> 1 ..., with NULL or 0 -> 1 first."""
    was_on = F.coalesce(F.col(flag) == 1, F.lit(False))
    odd = (F.col(count) % 2) == 1
    flipped = F.when(odd, F.when(was_on, 0).otherwise(1)).otherwise(F.when(was_on, 1).otherwise(0))
    return F.when(F.coalesce(F.col(count), F.lit(0)) == 0, F.col(flag)).otherwise(flipped.cast("tinyint"))


def apply_effects(videos: DataFrame, effects: DataFrame, *, ratings: bool = True,
                  toggles: bool = True, uses: bool = True, rotations: bool = True) -> DataFrame:
    """The catalog with the chosen kinds of effects applied; other columns kept."""
    joined = videos.join(effects, "id", "left")
    out = {}
    if ratings:
        out["status"] = F.coalesce(F.col("rating"), F.col("status"))
    if toggles:
        out["mode1"] = _toggled("mode1", "toggles1")
        out["mode2"] = _toggled("mode2", "toggles2")
    if uses:
        used = F.coalesce(F.col("uses"), F.lit(0)) > 0
        out["used_count"] = F.when(used, F.col("used_count") + F.col("uses")).otherwise(F.col("used_count"))
        out["last_used"] = F.when(used, F.coalesce("last_use_ts", "last_used")).otherwise(F.col("last_used"))
    if rotations:
        out["is_transformed"] = F.when(F.coalesce(F.col("rotated"), F.lit(False)), F.lit(1)) \
            .otherwise(F.col("is_transformed"))
    cols = []
    for name in videos.columns:
        expr = out.get(name)
        cols.append(F.col(name) if expr is None else expr.cast(videos.schema[name].dataType).alias(name))
    return joined.select(*cols)


def apply_classifications(videos: DataFrame, decisions: DataFrame) -> DataFrame:
    return apply_effects(videos, decision_effects(decisions), toggles=False, uses=False, rotations=False)


def apply_toggles(videos: DataFrame, decisions: DataFrame) -> DataFrame:
    return apply_effects(videos, decision_effects(decisions), ratings=False, uses=False, rotations=False)


def record_usage(videos: DataFrame, decisions: DataFrame) -> DataFrame:
    return apply_effects(videos, decision_effects(decisions), ratings=False, toggles=False, rotations=False)


def mark_transformed(videos: DataFrame, decisions: DataFrame) -> DataFrame:
    return apply_effects(videos, decision_effects(decisions), ratings=False, toggles=False, uses=False)


def apply_decisions(videos: DataFrame, decisions: DataFrame) -> DataFrame:
    """Ratings, toggles, uses and rotations together (they touch different
    columns): one aggregate of the log and one join."""
    return apply_effects(videos, decision_effects(decisions))


def confirmed_blocks(decisions: DataFrame, videos: DataFrame) -> DataFrame:
    """Every second ``block`` press of a session: ``seq, session_id, id,
    account`` (the shown item's account as stored) plus the press's ``queue``.

    Presses are numbered per session by ``seq`` without reset between items.
    A long session is split into seq ranges for the numbering.
    """
    return confirm_presses(block_presses(decisions), videos)


def block_presses(decisions: DataFrame) -> DataFrame:
    """All block presses: ``seq, session_id, id, queue``."""
    return distinct_decisions(decisions.where(F.col("action") == "block")) \
        .select("seq", "session_id", "id", "queue")


def confirm_presses(blocks: DataFrame, videos: DataFrame) -> DataFrame:
    """Every second press of each session (by ``seq``), with the shown item's account."""
    numbered = rank_within(blocks, ["session_id"], ["seq"], [F.floor(F.col("seq") / SEQ_BUCKET)], "n")
    confirmed = numbered.where((F.col("n") % 2) == 0).drop("n")
    owners = videos.select(F.col("id").alias("_vid"), F.col("account"))
    return confirmed.join(owners, F.col("id") == F.col("_vid"), "left").select(
        "seq", "session_id", "id", "account", "queue")


def queue_positions(presort_queue: DataFrame, playlist_queue: DataFrame) -> DataFrame:
    """``queue, video_id, pos``: the smallest position holding each item per queue."""
    pre = presort_queue.groupBy("video_id").agg(F.min("queue_pos").alias("pos")) \
        .withColumn("queue", F.lit("presort"))
    pl = playlist_queue.where(F.col("video_id").isNotNull()).groupBy("video_id") \
        .agg(F.min("sort_order").alias("pos")).withColumn("queue", F.lit("playlist"))
    return pre.unionByName(pl)


def advancing_moves(decisions: DataFrame) -> DataFrame:
    """Advancing decisions other than block presses: ``seq, queue, id``."""
    advancing = F.lit(False)
    for queue, actions in ADVANCING.items():
        advancing = advancing | ((F.col("queue") == queue) & F.col("action").isin(*actions))
    return distinct_decisions(decisions.where(advancing)).select("seq", "queue", "id")


def last_positions(moves: DataFrame, presort_queue: DataFrame, playlist_queue: DataFrame) -> DataFrame:
    """Per queue, the position of the move with the highest ``seq`` whose
    item is in that queue: ``queue, seq, pos``."""
    positions = queue_positions(presort_queue, playlist_queue).withColumnRenamed("queue", "_pq")
    placed = moves.join(positions, (F.col("queue") == F.col("_pq")) & (F.col("id") == F.col("video_id")))
    return placed.groupBy("queue").agg(
        F.max("seq").alias("seq"), F.max_by(F.col("pos"), F.col("seq")).alias("pos"))


def cursors_from(last: DataFrame, spark) -> DataFrame:
    """Both queues' cursors from their last positions (1 when none)."""
    both = spark.createDataFrame([(q,) for q in QUEUES], "queue string")
    best = last.groupBy("queue").agg(F.max_by("pos", "seq").alias("_p"))
    return both.join(F.broadcast(best), "queue", "left").select(
        "queue", F.coalesce(F.col("_p") + 1, F.lit(1)).cast("long").alias("cursor"))


def advance_cursors(decisions: DataFrame, presort_queue: DataFrame, playlist_queue: DataFrame,
                    videos: DataFrame) -> DataFrame:
    """Per queue, the resume cursor: the position of the last advancing
    decision (by ``seq``) whose item is in that queue, plus 1; else 1."""
    moves = advancing_moves(decisions).unionByName(
        confirmed_blocks(decisions, videos).select("seq", "queue", "id"))
    return cursors_from(last_positions(moves, presort_queue, playlist_queue), decisions.sparkSession)


def block_accounts(accounts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Accounts with every account named by ``blocks.account`` set to
    ``is_valid = 0`` (names match ignoring case and trailing spaces)."""
    names = blocks.where(F.col("account").isNotNull()) \
        .select(name_key("account").alias("_bk")).distinct().withColumn("_hit", F.lit(True))
    joined = accounts.join(names, name_key("username") == F.col("_bk"), "left")
    return joined.withColumn(
        "is_valid", F.when(F.col("_hit"), F.lit(0).cast("tinyint")).otherwise(F.col("is_valid"))
    ).select(*accounts.columns)


def cascaded_items(before: DataFrame, after: DataFrame, videos: DataFrame) -> DataFrame:
    """Ids (``_rid``) of the items of accounts whose ``is_valid`` went exactly
    from 1 to 0 between the two account versions."""
    b = before.select("account_id", F.col("is_valid").alias("_before"))
    a = after.select("account_id", "username", F.col("is_valid").alias("_after"))
    going = a.join(b, "account_id").where((F.col("_before") == 1) & (F.col("_after") == 0)) \
        .select(name_key("username").alias("_ck")).distinct()
    return videos.join(going, name_key("account") == F.col("_ck"), "left_semi").select(F.col("id").alias("_rid"))


def without_items(queue: DataFrame, removed: DataFrame) -> DataFrame:
    """Queue rows (all columns) whose ``video_id`` is not among ``removed``;
    positions keep their gaps and rows without an item stay."""
    return queue.join(removed, F.col("video_id") == F.col("_rid"), "left_anti")


def cascade_block(before: DataFrame, after: DataFrame, videos: DataFrame,
                  presort_queue: DataFrame, playlist_queue: DataFrame) -> DataFrame:
    """Queue rows left after accounts going exactly from 1 to 0 lose their items.

    Returns ``queue, pos, video_id``; positions keep their gaps and nothing
    is restored when an account is allowed again.
    """
    removed = cascaded_items(before, after, videos)
    rows = presort_queue.select(F.lit("presort").alias("queue"), F.col("queue_pos").alias("pos"), "video_id") \
        .unionByName(playlist_queue.select(F.lit("playlist").alias("queue"),
                                           F.col("sort_order").alias("pos"), "video_id"))
    return without_items(rows, removed)


def picked_items(decisions: DataFrame, videos: DataFrame) -> DataFrame:
    """Per playlist session, the picked items in pick order: ``session_id,
    pick_no, id, rel_path``; picks of unknown ids drop out."""
    picks = distinct_decisions(decisions.where(
        (F.col("queue") == "playlist") & (F.col("action") == "pick"))).select("seq", "session_id", "id")
    known = picks.join(videos.select("id", "rel_path"), "id")
    numbered = rank_within(known, ["session_id"], ["seq"], [F.floor(F.col("seq") / SEQ_BUCKET)], "pick_no")
    return numbered.select("session_id", F.col("pick_no").cast("int"), "id", "rel_path")


def export_lines(picks: DataFrame) -> DataFrame:
    """M3U lines per session: picks with a path, numbered 1.. without gaps."""
    lines = picks.where(F.col("rel_path").isNotNull())
    numbered = rank_within(lines, ["session_id"], ["pick_no"],
                           [F.floor(F.col("pick_no") / SEQ_BUCKET)], "line_no")
    return numbered.select("session_id", F.col("line_no").cast("int"), F.col("rel_path").alias("line"))
