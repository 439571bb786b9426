"""Predicting the rating of pending items to order the review backlog.

A random forest (Spark ML, trained on the executors) learns from classified
items.  Features are item columns (usage, views, size, duration, flags,
description length, upload date) and the account's rating shares.  Classified
items are dealt into folds by id; a training item sees the shares of the other
folds only, so its own rating changes none of its features.  Pending items get
the most likely rating and the probability of a positive one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key

LABELS = ("sehr_gut", "gut", "e3", "unbrauchbar")
POSITIVE = ("sehr_gut", "gut", "e3")
# Weight of the catalog-wide shares when smoothing an account's shares.
PRIOR_WEIGHT = 5.0
FOLDS = 10
# The fold of items outside the training set, which see all training items.
ALL_FOLDS = -1


def item_features() -> dict[str, Column]:
    """Numeric item features by name; missing values become 0."""
    def num(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return {
        "f_used": num("used_count"),
        "f_was_used": F.col("last_used").isNotNull().cast("double"),
        "f_views": F.log1p(F.greatest(num("view_count"), F.lit(0.0))),
        "f_duration": num("duration"),
        "f_width": num("width"),
        "f_height": num("height"),
        "f_mode1": num("mode1"),
        "f_mode2": num("mode2"),
        "f_rot": num("is_transformed"),
        "f_desc": F.coalesce(F.char_length("description").cast("double"), F.lit(0.0)),
        "f_upload": F.coalesce(F.datediff(F.col("upload_date"), F.lit("2020-01-01")).cast("double"), F.lit(0.0)),
    }


ITEM_FEATURES = ["f_used", "f_was_used", "f_views", "f_duration", "f_width", "f_height", "f_mode1", "f_mode2",
                 "f_rot", "f_desc", "f_upload"]
FEATURES = [*ITEM_FEATURES, *[f"f_acc_{s}" for s in LABELS], "f_acc_n"]


def own_fold() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int")


def visible_counts(labelled: DataFrame) -> DataFrame:
    """Ratings per account that items of each fold may see: ``_account, _fold,
    _n`` and one count per rating.  A fold sees all others; ``ALL_FOLDS`` sees all."""
    counts = ["_n", *[f"_n_{s}" for s in LABELS]]
    per_fold = labelled.groupBy(name_key("account").alias("_account"), own_fold().alias("_own")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("status") == s).alias(f"_n_{s}") for s in LABELS])
    seen_by = F.array_except(F.sequence(F.lit(ALL_FOLDS), F.lit(FOLDS - 1)), F.array("_own"))
    return (per_fold.withColumn("_fold", F.explode(seen_by))
            .groupBy("_account", "_fold").agg(*[F.sum(c).alias(c) for c in counts]))


def with_features(items: DataFrame, counts: DataFrame, fold: Column, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``items`` and all ``FEATURES``; account shares are
    those that ``fold`` may see, smoothed towards the overall shares."""
    overall = counts.groupBy(F.col("_fold").alias("_all_fold")).agg(
        F.sum("_n").alias("_all"), *[F.sum(f"_n_{s}").alias(f"_all_{s}") for s in LABELS])
    slim = items.select(*keep, name_key("account").alias("_key"), fold.alias("_item_fold"),
                        *[c.alias(n) for n, c in item_features().items()])
    # `overall` has one row per fold.
    joined = (slim.join(counts, (F.col("_key") == F.col("_account")) & (F.col("_item_fold") == F.col("_fold")), "left")
              .join(F.broadcast(overall), F.col("_item_fold") == F.col("_all_fold"), "left"))

    def count(c):
        return F.coalesce(F.col(c), F.lit(0))
    shares = [((count(f"_n_{s}") + PRIOR_WEIGHT * count(f"_all_{s}") / F.greatest(count("_all"), F.lit(1)))
               / (count("_n") + PRIOR_WEIGHT)).alias(f"f_acc_{s}") for s in LABELS]
    return joined.select(*keep, *ITEM_FEATURES, *shares, F.log1p(count("_n").cast("double")).alias("f_acc_n"))


def train_and_score(train: DataFrame, score: DataFrame, seed: int = 0, trees: int = 20, depth: int = 6) -> DataFrame:
    """Fit on ``train`` (classified items) and score ``score``.

    Returns ``score`` with ``predicted`` and ``p_positive``.
    """
    counts = visible_counts(train)
    examples = with_features(train, counts, own_fold(), ["status"]).persist()
    indexer = StringIndexer(inputCol="status", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                    maxDepth=depth, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(examples)
    examples.unpersist()
    labels = model.stages[0].labels
    scored = model.transform(with_features(score, counts, F.lit(ALL_FOLDS), score.columns))
    probs = vector_to_array("probability")
    p_pos = sum((probs[i] for i, name in enumerate(labels) if name in POSITIVE), F.lit(0.0))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(*score.columns, names[F.col("prediction").cast("int")].alias("predicted"),
                         F.least(F.greatest(p_pos, F.lit(0.0)), F.lit(1.0)).alias("p_positive"))


def predict_rating(videos: DataFrame, seed: int = 0) -> DataFrame:
    """Per pending item: ``id, predicted, p_positive``."""
    train = videos.where(F.col("status").isin(*LABELS))
    pending = videos.where(F.col("status") == "pending")
    return train_and_score(train, pending, seed).select("id", "predicted", "p_positive")
