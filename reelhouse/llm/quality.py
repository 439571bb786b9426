"""Quality rules: simple text statistics and a likelihood ratio to trusted texts.

Words and word pairs are hashed into a fixed number of cells.  Two multinomials
over the cells, one of trusted texts and one of the whole corpus, give every
document a log-likelihood ratio per n-gram.  A document stays when its ratio
reaches a threshold taken from the trusted texts themselves, so that the same
document always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.words import IS_SPACE, Words, add_arrays, find_words, pack_array, runs, slices, span_hashes, utf8
from reelhouse.sources.tables import table_path

CELL_BITS = 18
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def ngram_cells(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(text, cell)`` of every word and word pair."""
    first, pairs = runs(words, 2)
    cells = np.concatenate((words.hashes, pairs)) >> np.uint64(64 - CELL_BITS)
    return np.concatenate((words.rows, words.rows[first])), cells.astype(np.int64)


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(marks)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _seen_twice(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks entries that equal another of the same text, and those that equal an earlier one."""
    order = np.lexsort((hashes, rows))
    same = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, any_ = np.zeros(len(rows), dtype=bool), np.zeros(len(rows), dtype=bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_, later


def text_statistics(data: np.ndarray, bounds: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """Per text: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    n = len(bounds) - 1
    inside = ~IS_SPACE[data]
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - (data[ends - 1] == 10)
    filled = np.concatenate(([0], np.cumsum(inside)))
    has_word = filled[ends] > filled[starts]
    starts, ends = starts[has_word], ends[has_word]
    line_rows = np.searchsorted(bounds, starts, side="right") - 1
    repeated = _seen_twice(line_rows, span_hashes(data, starts, ends))[1] if len(starts) else np.zeros(0, dtype=bool)
    first, triples = runs(words, 3)
    twice = first[_seen_twice(words.rows[first], triples)[0]]
    covered = np.zeros(len(words.rows), dtype=bool)
    for k in range(3):
        covered[twice + k] = True
    return {
        "n_words": np.bincount(words.rows, minlength=n),
        "word_chars": _per_text(inside & (data & 0xC0 != 0x80), bounds),
        "n_symbols": _per_text(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(line_rows[repeated], minlength=n),
        "n_repeat_words": np.bincount(words.rows[covered], minlength=n),
    }


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
    for batch in batches:
        for _, _, data, bounds in slices(batch.column("text")):
            counts += np.bincount(ngram_cells(find_words(data, bounds, lower=True))[1], minlength=len(counts))
    yield pa.record_batch([pa.array([pack_array(counts)], pa.binary())], ["counts"])


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """How often the n-grams of each cell occur in ``texts`` (``text``: bytes)."""
    counts = add_arrays(stage(texts.select("text").mapInArrow(_count_cells, "counts binary"), "counts"), "counts")
    return np.zeros(1 << CELL_BITS) if counts is None else counts.astype(np.float64)


def log_ratios(raw: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Per cell the log of its smoothed share in trusted texts over that in all texts."""
    share = (raw + 1) / (raw.sum() + len(raw))
    # Trusted counts are smoothed towards the corpus, so a cell unseen in few trusted texts says little.
    weight = min(trusted.sum(), len(raw)) + 1
    return np.log((trusted + weight * share) / (trusted.sum() + weight) / share).astype(np.float32)


def _score(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in slices(batch.column("text")):
                rows, cells = ngram_cells(find_words(data, bounds, lower=True))
                n = np.bincount(rows, minlength=b - a)
                total = np.bincount(rows, weights=ratios[cells], minlength=b - a)
                stats = text_statistics(data, bounds, find_words(data, bounds))
                yield pa.record_batch([batch.column("doc_id")[a:b]]
                                      + [pa.array(x.astype(np.int64)) for x in stats.values()]
                                      + [pa.array(total / np.maximum(n, 1))], ["doc_id", *stats, "ratio"])
    return run


def _known_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is in ``known``.

    A bit map of one fixed size (4 MB) first drops most others, so that the join
    moves little but the texts it returns.
    """
    place = F.xxhash64("doc_id")
    part, bit = F.shiftrightunsigned(place, 54), place.bitwiseAND(F.lit(32767))
    bits = known.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.expr("shiftright(byte, cast(bit & 7 as int)) & 1 = 1")
    likely = (texts.withColumns({"part": part, "bit": bit}).join(F.broadcast(bits), "part").withColumn("byte", byte).where(marked))
    return likely.select("doc_id", "text").join(known.hint("merge"), "doc_id")


def rate_quality(docs: DataFrame, trusted: DataFrame, slack: float = 3) -> DataFrame:
    """Statistics, ``ratio`` and verdict for every row of ``docs`` (``doc_id``, ``text``).

    ``trusted`` names trusted documents by ``doc_id``; all of them make up the
    target.  The threshold lies ``slack`` times as far below their median ratio
    as their lowest hundredth does, both to four decimals.  ``base_failed`` marks texts of fewer than 50 words
    or with over half of their words in repeated three-word runs.  NULL and
    empty texts fail; without trusted texts the ratio decides nothing.
    """
    known = stage(trusted.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct(), "trusted")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    ratios = log_ratios(count_ngrams(texts), count_ngrams(_known_texts(texts, known)))
    rated = texts.mapInArrow(_score(ratios), "doc_id long, n_words long, word_chars long, n_symbols long, "
                                             "n_dup_lines long, n_repeat_words long, ratio double")
    scored = stage(rated.join(known.withColumn("trusted", F.lit(True)), "doc_id", "left")
                   .withColumn("trusted", F.coalesce("trusted", F.lit(False))), "scored")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    scored = scored.withColumn("base_failed", failed)
    # Rounded ratios have few distinct values, so the percentiles need little memory at any number of texts.
    ratio = F.round("ratio", 4)
    usual, low = scored.where("trusted and not base_failed").agg(
        F.percentile(ratio, F.lit(0.5)), F.percentile(ratio, F.lit(0.01))).first()
    threshold = float("-inf") if usual is None else usual - slack * (usual - low)
    kept = ~F.col("base_failed") & (F.col("ratio") >= F.lit(threshold))
    return scored.withColumn("kept", kept)


def rate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Quality statistics and verdicts of all documents; those labelled good are trusted."""
    labels = spark.read.parquet(table_path(location, "labels")).where("quality = 1")
    return rate_quality(spark.read.parquet(table_path(location, "documents")), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")
