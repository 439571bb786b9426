"""Toxicity: a factorization machine over hashed terms.

Beside a weight for each term, the model learns a short vector for each, whose
products weigh pairs of terms: an insult next to a group's name says more than
either does alone.  Terms are the words of a text and the beginnings of longer
words, so that unseen forms of a known stem count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import fold_columns, stage, unfold_columns
from reelhouse.llm.words import find_words, slices, span_hashes, utf8
from reelhouse.sources.tables import table_path

TRAINING_ROWS = 10_000  # of each class at most
CELL_BITS = 17
TERMS = 512
FACTORS = 4
STEM = 4
THRESHOLD = 0.7

# Words are parted by every ASCII character but letters and digits.
BREAKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Model(NamedTuple):
    cells: np.ndarray  # the hashed terms that it knows, ascending
    intercept: float
    weights: np.ndarray
    factors: np.ndarray


def term_cells(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, cell)`` of every distinct hashed term: words and the beginnings of longer words."""
    words = find_words(data, bounds, lower=True, breaks=BREAKS)
    long = words.ends - words.starts > STEM
    stems = ~span_hashes(data, words.starts[long], words.starts[long] + STEM, lower=True)
    cells = np.concatenate((words.hashes, stems)) >> np.uint64(64 - CELL_BITS)
    both = np.unique(np.concatenate((words.rows, words.rows[long])) << CELL_BITS | cells.astype(np.int64))
    return both >> CELL_BITS, both & ((1 << CELL_BITS) - 1)


def _known_terms(data: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, cells = term_cells(data, bounds)
    at = np.minimum(np.searchsorted(known, cells), len(known) - 1)
    found = known[at] == cells
    return rows[found], at[found]


def _list_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, bounds in slices(batch.column("text")):
            rows, cells = term_cells(data, bounds)
            lists = np.split(cells, np.searchsorted(rows, np.arange(1, b - a)))
            yield pa.record_batch([batch.column("toxic")[a:b], pa.array(lists, pa.list_(pa.int64()))], ["toxic", "cells"])


def fit_machine(known: np.ndarray, toxic: np.ndarray, steps: int = 200, rate: float = 0.05, decay: float = 0.05,
                seed: int = 5) -> np.ndarray:
    """Fit intercept, weights and ``FACTORS`` factors per term, in the rows of one
    array, to a table of 0 and 1, by gradient steps with Adam's step sizes.

    The rarer class weighs more, by the root of how much rarer it is, and the
    pull towards zero falls with the root of the number of texts from ``decay``.
    Small sets of texts need the stronger pull."""
    held = np.random.default_rng(seed).normal(scale=0.01, size=(FACTORS + 2, known.shape[1]))
    held[:2] = 0
    mean, square = np.zeros_like(held), np.zeros_like(held)
    share = np.where(toxic == 1, np.sqrt((toxic == 0).sum()), np.sqrt((toxic == 1).sum()))
    share /= share.sum()
    for step in range(1, steps + 1):
        # Products in the table's own precision need no wider copy of it.
        weights, factors = held[1].astype(known.dtype), held[2:].T.astype(known.dtype)
        sums = known @ factors
        margin = held[0, 0] + known @ weights + (sums**2 - known @ factors**2).sum(axis=1) / 2
        miss = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic) * share
        miss = miss.astype(known.dtype)
        pull = decay / np.sqrt(len(toxic)) * held
        pull[0] = 0
        pull[0, 0] = miss.sum()
        pull[1] += miss @ known
        pull[2:] += (known.T @ (miss[:, None] * sums) - (miss @ known)[:, None] * factors).T
        mean, square = 0.9 * mean + 0.1 * pull, 0.999 * square + 0.001 * pull**2
        held = held - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return held


def _mark_cells(cells: np.ndarray):
    """Replaces each text's terms by one bit for each of ``cells``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [np.packbits(np.isin(cells, x.values.to_numpy())).tobytes() for x in batch.column("cells")]
            yield pa.record_batch([batch.column("toxic"), pa.array(marks, pa.binary())], ["toxic", "marks"])
    return run


def _fit(terms: int):
    """Fits the machine to the bounded set of examples, in one task."""
    def run(table: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), dtype=np.uint8).reshape(len(table), -1)
        held = fit_machine(np.unpackbits(marks, axis=1, count=terms).astype(np.float32), table.column("toxic").to_numpy())
        return pa.table({"held": pa.array([held.tobytes()], pa.binary())})
    return run


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Fit the model on at most ``rows`` toxic and ``rows`` other texts, those of
    lowest hash.  ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; others are
    ignored).  None when a class is missing."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for c in (0, 1)]
    chosen = stage(chosen[0].union(chosen[1]), "chosen")
    examples = stage(docs.join(F.broadcast(chosen), "doc_id").select("toxic", utf8("text").alias("text"))
                     .mapInArrow(_list_cells, "toxic double, cells array<long>"), "examples")
    toxic, count = examples.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    if not toxic or toxic == count:
        return None
    # The terms whose share among toxic texts differs most surely from their share overall.
    n = F.count(F.lit(1))
    gap = F.sum("toxic") - n * (toxic / count)
    telling = (examples.select("toxic", F.explode("cells").alias("cell")).groupBy("cell").agg((gap * gap / n / (1 - n / (count + 1))).alias("gain"))
               .orderBy(F.desc("gain"), "cell").limit(TERMS))
    cells = np.sort(np.array([r["cell"] for r in telling.collect()], dtype=np.int64))
    marked = stage(examples.mapInArrow(_mark_cells(cells), "toxic double, marks binary"), "marked")
    body = marked.groupBy().applyInArrow(_fit(len(cells)), "held binary").first()[0]
    held = np.frombuffer(body).reshape(FACTORS + 2, -1)
    return Model(cells, held[0, 0], held[1], held[2:].T)


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in slices(batch.column("_bytes")):
                rows, at = _known_terms(data, bounds, model.cells)
                sums = np.full(b - a, model.intercept) + np.bincount(rows, weights=model.weights[at], minlength=b - a)
                for factor in model.factors.T:
                    once, squares = (np.bincount(rows, weights=x[at], minlength=b - a) for x in (factor, factor * factor))
                    sums += (once * once - squares) / 2
                part = batch.slice(a, b - a).drop_columns(["_bytes"])
                yield part.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500)))))
    return run


def score(docs: DataFrame, model: Model | None, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``score``, the
    model's probability of toxicity (0 without a model).  ``keep`` must not
    name a column ``score``; NULL texts count as empty."""
    kept = docs.select(*(keep or docs.columns), utf8("text").alias("_bytes"))
    plain = kept.drop("_bytes").withColumn("score", F.lit(0.0))
    return plain if model is None else kept.mapInArrow(_score(model), plain.schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _model(spark: SparkSession, docs: DataFrame, location: str) -> Model | None:
    labels = spark.read.parquet(table_path(location, "labels"))
    return train(docs, labels.where(~_held_out()))


def score_documents(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of all documents, learnt from labelled ones; a third of the ids is held out of training."""
    docs = spark.read.parquet(table_path(location, "documents"))
    scored = score(docs.select("doc_id", "text"), _model(spark, docs, location), keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """``docs`` without those that score as toxic.

    NULL and empty texts score by the model's intercept alone.  Rows count on
    their own, whether or not they repeat or share a ``doc_id``, and keep all
    their columns, whatever their names.
    """
    scored = score(fold_columns(docs, "doc_id", "text"), _model(spark, docs, location))
    return unfold_columns(scored.where(F.col("score") < THRESHOLD), docs.columns)
