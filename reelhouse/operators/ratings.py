"""Live ratings from the browser: replies and catalog changes.

A positive rating (``sehr_gut``, ``gut``, ``e3``) is answered ``downloading``
and requests a fetch; ``unbrauchbar`` is answered ``ignored``; anything else
is ``skipped`` and writes nothing.  Both valid kinds set the item's status,
inserting a non-physical stub for an id the catalog does not know, so that
discovery does not offer it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.paths import base_name, page_address
from reelhouse.operators.decisions import is_review_rating
from reelhouse.operators.numbering import global_rank

POSITIVE = ("sehr_gut", "gut", "e3")
REJECTED = "unbrauchbar"
VALID = POSITIVE + (REJECTED,)
SEQ_BUCKET = 1 << 16


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """One row per ``seq`` (repeated rows are copies of one rating)."""
    return ratings.dropDuplicates(["seq"])


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings that change the catalog (copies of a ``seq`` included)."""
    return ratings.where(F.col("rating").isin(*VALID) & F.col("video_id").isNotNull())


def rating_outcomes(ratings: DataFrame) -> DataFrame:
    """Per rating: ``seq, video_id, page_url, outcome, fetch``."""
    outcome = (F.when(F.col("rating").isin(*POSITIVE), "downloading")
               .when(F.col("rating") == REJECTED, "ignored").otherwise("skipped"))
    return distinct_ratings(ratings).select(
        "seq", "video_id", "page_url", outcome.alias("outcome"),
        F.coalesce(F.col("rating").isin(*POSITIVE), F.lit(False)).alias("fetch"))


def rating_effects(ratings: DataFrame) -> DataFrame:
    """Per rated external id: the last valid rating (``rating``, ``last_seq``)
    and the first valid one (struct ``first``: ``seq, account, ts``)."""
    valid = distinct_ratings(valid_ratings(ratings))
    return valid.groupBy("video_id").agg(
        F.max_by("rating", "seq").alias("rating"),
        F.max("seq").alias("last_seq"),
        F.min_by(F.struct("seq", "account", "ts"), F.col("seq")).alias("first"))


def apply_ratings(videos: DataFrame, ratings: DataFrame) -> DataFrame:
    """The catalog with the rating log applied.

    Known external ids take the last valid rating as status.  Unknown ids
    become stubs (``is_physical = 0``, ``init_ytdlp = 1``), numbered after
    ``max(videos.id)`` in the order of their first valid rating.  Applying
    the same log twice gives the same table.
    """
    return merge_rating_effects(videos, rating_effects(ratings))


def merge_rating_effects(videos: DataFrame, effects: DataFrame) -> DataFrame:
    """Apply per-id rating effects (``rating_effects``) to the catalog.

    When ``effects`` has a ``new_id`` column (ids given at first sight by a
    stream), stubs take it; otherwise they are numbered after
    ``max(videos.id)`` by first valid rating.
    """
    hits = effects.select(F.col("video_id").alias("_rv"), F.col("rating").alias("_rating"))
    known = videos.join(hits, F.col("video_id") == F.col("_rv"), "left")
    updated = known.withColumn("status", F.coalesce(F.col("_rating"), F.col("status"))) \
        .select(*videos.columns)
    return updated.unionByName(rating_stubs(videos, effects))


def rating_stubs(videos: DataFrame, effects: DataFrame) -> DataFrame:
    """Non-physical catalog rows for the rated ids that ``videos`` does not know."""
    known_ids = videos.where(F.col("video_id").isNotNull()).select(F.col("video_id").alias("_kv"))
    fresh = effects.join(known_ids, F.col("video_id") == F.col("_kv"), "left_anti")
    if "new_id" in effects.columns:
        ranked = fresh
    else:
        ranked = global_rank(fresh, [F.col("first.seq")], F.floor(F.col("first.seq") / SEQ_BUCKET), "_rank")
        base = videos.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
        ranked = ranked.crossJoin(F.broadcast(base)).withColumn("new_id", F.col("_base") + F.col("_rank"))
    zero = F.lit(0)
    values = {
        "id": F.col("new_id"),
        "init_ytdlp": F.lit(1),
        "video_id": F.col("video_id"),
        "duration": zero, "width": zero, "height": zero, "view_count": zero,
        "account": F.col("first.account"),
        "added_at": F.col("first.ts"),
        "status": F.col("rating"),
        "mode1": zero, "mode2": zero, "is_transformed": zero, "used_count": zero,
        "is_valid": zero, "is_physical": zero,
    }
    return ranked.select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.VIDEOS.fields])


def settle_ratings(videos: DataFrame, ratings: DataFrame, decisions: DataFrame) -> DataFrame:
    """The catalog with live ratings and review key presses applied together.

    The logs number their rows independently.  Within a log an item's rating
    with the highest ``seq`` counts; between the logs the later ``ts`` wins, and
    the review on equal times.  Rated ids that the catalog does not know become
    stubs as in ``apply_ratings``.
    """
    live = valid_ratings(ratings).groupBy(F.col("video_id").alias("_lv")).agg(
        F.max_by(F.struct("rating", "ts"), "seq").alias("_live"))
    review = decisions.where(F.col("id").isNotNull() & is_review_rating()).groupBy(F.col("id").alias("_ri")).agg(
        F.max_by(F.struct(F.col("action").alias("rating"), "ts"), "seq").alias("_review"))
    rated = (videos.join(live, F.col("video_id") == F.col("_lv"), "left")
             .join(review, F.col("id") == F.col("_ri"), "left"))
    live_wins = F.col("_review").isNull() | (F.col("_live.ts") > F.col("_review.ts"))
    last = F.when(live_wins, F.col("_live.rating")).otherwise(F.col("_review.rating"))
    settled = rated.withColumn("status", F.coalesce(last, "status")).select(*videos.columns)
    return settled.unionByName(rating_stubs(videos, rating_effects(ratings)))


def downloads_to_retry(rated: DataFrame, ratings: DataFrame, files: DataFrame) -> DataFrame:
    """Positively rated items of ``rated`` (the catalog after ``apply_ratings``)
    without a media file: ``id, video_id, account, status, page_url, reason``.

    A file belongs to an item by its name, in any folder.  The page address is
    the last one given with a valid rating, else built from account and id.
    ``reason`` is ``lost`` for items that were on disk, else ``not_fetched``.
    """
    wanted = rated.where(F.col("status").isin(*POSITIVE) & (F.col("video_id") != ""))
    present = files.where(F.col("rel_path").endswith(".mp4")).select(base_name("rel_path").alias("_file"))
    gone = wanted.join(present, F.concat("video_id", F.lit(".mp4")) == F.col("_file"), "left_anti")
    pages = valid_ratings(ratings).where(F.col("page_url") != "").groupBy(F.col("video_id").alias("_pv")).agg(
        F.max_by("page_url", "seq").alias("_page"))
    return gone.join(pages, F.col("video_id") == F.col("_pv"), "left").select(
        "id", "video_id", "account", "status",
        F.coalesce("_page", page_address(F.col("account"), F.col("video_id"))).alias("page_url"),
        F.when(F.col("is_physical") == 1, "lost").otherwise("not_fetched").alias("reason"))
