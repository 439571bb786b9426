"""Ranked search: score all documents for every item by the terms they share.

Documents are indexed in blocks of about a megabyte of text.  Terms are owned
by bands of document frequency, rarest first.  Bundles of items pass from one
owner to the next with one sparse accumulator of scores per item and block;
every owner adds its terms' whole-number contributions.  After each owner, a
document stays only while what the later owners could still add may lift it to
the item's ten best, so the common terms meet few candidates and no result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.words import find_words, slices, utf8
from reelhouse.sources.tables import table_path

# Letters, digits and everything beyond ASCII make up terms.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
OWNERS = 4
BUNDLE_ITEMS = 64
FILTER_BITS = 23
# No document gains more than this many points per unit of a term's weight.
MOST_POINTS = 10**6

INTS, LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())
POSTING = pa.struct([("term", pa.int64()), ("docs", INTS), ("counts", INTS)])
INDEX = "block long, ids array<long>, lengths array<long>, postings array<struct<term: long, docs: array<int>, counts: array<int>>>"
SCORES = "block long, bundle long, ids array<long>, lengths array<long>, items array<int>, docs array<int>, scores array<long>, best array<struct<item: int, doc_id: long, score: long>>"
BEST = pa.struct([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def count_terms(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """``(lengths, terms, texts, counts)`` of a slice: each text's number of terms,
    and how often each text holds each term, ordered by term, then text."""
    words = find_words(data, bounds, lower=True, breaks=BETWEEN_TERMS)
    lengths = np.bincount(words.rows, minlength=len(bounds) - 1)
    rows, terms = words.rows, words.hashes
    if wanted is not None:
        keep = wanted[terms >> np.uint64(64 - FILTER_BITS)]
        rows, terms = rows[keep], terms[keep]
    order = np.lexsort((rows, terms))
    rows, terms = rows[order], terms[order]
    first = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])))[:len(terms)])
    return lengths, terms[first].view(np.int64), rows[first], np.diff(np.append(first, len(terms)))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, bounds in slices(batch.column("text")):
            _, terms, rows, counts = count_terms(data, bounds)
            yield pa.record_batch([batch.column("row")[a:b].take(pa.array(rows)), pa.array(terms), pa.array(counts)], ["row", "term", "repeats"])


def _wanted_bits(terms: DataFrame) -> bytes:
    """A bit for the leading bits of every term, in a map of one fixed size."""
    place = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    parts = (terms.groupBy(F.shiftright(place, 15).alias("part"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits")).collect())
    bits = {p.part: bytes(p.bits) for p in parts}
    return b"".join(bits.get(i, bytes(4096)) for i in range(1 << FILTER_BITS - 15))


def _index(wanted: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(wanted, dtype=np.uint8), bitorder="little").view(bool)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b, data, bounds in slices(batch.column("text")):
                lengths, terms, rows, counts = count_terms(data, bounds, bits)
                first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))[:len(terms)])
                cuts = pa.array(np.append(first, len(terms)), pa.int32())
                postings = pa.StructArray.from_arrays(
                    [pa.array(terms[first]), pa.ListArray.from_arrays(cuts, pa.array(rows, pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int32()))], fields=list(POSTING))
                yield pa.record_batch(
                    [pa.array([block]), _one_list(batch.column("doc_id")[a:b]), _one_list(pa.array(lengths, pa.int64())), _one_list(postings)],
                    ["block", "ids", "lengths", "postings"])
                block += 1
    return run


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    """The numbers in the list of a one-row table, or in all lists of a column."""
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _add_owner(owner: int, count: int, documents: int, terms: int):
    """Add one owner's contributions to a bundle's scores in one block."""
    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(bundle):
            return schema.empty_table()
        ids = bundle.column("ids").combine_chunks().flatten()
        lengths = _numbers(bundle, "lengths")
        scores = np.zeros((BUNDLE_ITEMS, len(lengths)), dtype=np.int64)
        scores[_numbers(bundle, "items"), _numbers(bundle, "docs")] = _numbers(bundle, "scores")
        damping = 100 - 75 + 75 * lengths * documents // terms
        lists = {name: postings.column(name).combine_chunks() for name in ("docs", "counts", "items", "repeats")}
        cuts = {name: x.offsets.to_numpy() for name, x in lists.items()}
        flat = {name: x.values.to_numpy() for name, x in lists.items()}
        for i, weight in enumerate(postings.column("weight").to_numpy()):
            docs, counts, items, repeats = (flat[name][cuts[name][i]:cuts[name][i + 1]] for name in lists)
            counts = counts.astype(np.int64)
            points = weight * (1_000_000_000 * counts // (1000 * counts + 8 * damping[docs]))
            scores[np.ix_(items, docs)] += repeats[:, None] * points
        # What the later owners may still add, and what ten documents have already.
        rest, least = np.zeros((2, BUNDLE_ITEMS), dtype=np.int64)
        np.add.at(rest, _numbers(bundle, "item_of"), np.where(_numbers(bundle, "owner_of") > owner, _numbers(bundle, "most"), 0))
        least[_numbers(bundle, "least_item")] = _numbers(bundle, "least_score")
        if len(lengths) >= count:
            least = np.maximum(least, np.partition(scores, -count, axis=1)[:, -count])
        items, docs = np.nonzero((scores > 0) & (scores + rest[:, None] >= least[:, None]))
        found = scores[items, docs]
        order = np.lexsort((ids.fill_null(np.iinfo(np.int64).max).to_numpy()[docs], -found, items))
        place = np.arange(len(items)) - np.searchsorted(items, items)
        top = order[place < count]
        best = pa.StructArray.from_arrays([pa.array(items[top], pa.int32()), ids.take(pa.array(docs[top])), pa.array(found[top])], fields=list(BEST))
        return pa.table([bundle.column("block"), bundle.column("bundle"), bundle.column("ids"), bundle.column("lengths"),
                         _one_list(pa.array(items, pa.int32())), _one_list(pa.array(docs, pa.int32())), _one_list(pa.array(found)), _one_list(best)],
                        schema=schema)
    schema = pa.schema([("block", pa.int64()), ("bundle", pa.int64()), ("ids", LONGS), ("lengths", LONGS),
                        ("items", INTS), ("docs", INTS), ("scores", LONGS), ("best", pa.list_(BEST))])
    return run


def _ranked(scored: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of each item over all blocks."""
    best = scored.select("bundle", F.explode("best").alias("x")).select("bundle", "x.*")
    order = Window.partitionBy("bundle", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def search(docs: DataFrame, items: DataFrame, count: int = 10, owners: int = OWNERS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``count`` best documents of each item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are ignored.  Terms are runs of letters, digits and characters
    beyond ASCII, with A-Z as a-z.  A document scores by each of the item's
    terms that it holds, repeats included: more for rare terms and for short
    documents.  Equal scores go by ``doc_id``, a NULL one last.  Rows that
    share a ``doc_id`` are separate documents; repeated item rows count once,
    and items of one id with different texts are ranked each on its own.  NULL
    and empty texts have no terms and match nothing.
    """
    asked = stage(items.select("item_id", "text").distinct().withColumn("row", F.monotonically_increasing_id()), "items")
    terms = stage(asked.select("row", utf8("text").alias("text")).mapInArrow(_item_terms, "row long, term long, repeats long"), "terms")
    index = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(_index(_wanted_bits(terms)), INDEX), "index")
    documents, total = index.select(F.size(F.filter("lengths", lambda n: n > 0)).alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("l")).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first()

    postings = index.select("block", F.explode("postings").alias("x")).select("block", "x.*")
    held = postings.groupBy("term").agg(F.sum(F.size("docs")).alias("held"))
    bundle, item = F.floor(F.col("row") / BUNDLE_ITEMS), (F.col("row") % BUNDLE_ITEMS).cast("int")
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("held") + 1)))
    band = F.least(F.lit(owners - 1), F.floor(owners * F.log("held") / F.log(F.lit(documents + 1)))).cast("int")
    uses = stage(terms.join(held, "term").select(bundle.alias("bundle"), item.alias("item"), "term", weight.alias("weight"), band.alias("owner"),
                                                 F.col("repeats").cast("int").alias("repeats")), "uses")
    most = (uses.groupBy("bundle", "item", "owner").agg(F.sum(F.col("weight") * F.col("repeats") * MOST_POINTS).alias("most"))
            .groupBy("bundle").agg(F.collect_list(F.struct("item", "owner", "most")).alias("x"))
            .select("bundle", F.col("x.item").alias("item_of"), F.col("x.owner").alias("owner_of"), F.col("x.most").alias("most")))
    wanted = uses.groupBy("bundle", "owner", "term", "weight").agg(F.collect_list(F.struct("item", "repeats")).alias("x")).select(
        "bundle", "owner", "term", "weight", F.col("x.item").alias("items"), F.col("x.repeats").alias("repeats"))

    def nothing(kind: str) -> Column:
        return F.array().cast(f"array<{kind}>")
    met = postings.select("block", "term").join(wanted.select("term", "bundle"), "term").select("block", "bundle").distinct()
    scored = index.select("block", "ids", "lengths").join(met, "block").select(
        "block", "bundle", "ids", "lengths", nothing("int").alias("items"), nothing("int").alias("docs"), nothing("long").alias("scores"))
    least = most.select("bundle", nothing("int").alias("least_item"), nothing("long").alias("least_score"))
    for owner in range(owners):
        share = postings.join(wanted.where(F.col("owner") == owner), "term").select(
            F.col("block").alias("block"), F.col("bundle").alias("bundle"), "weight", "docs", "counts", "items", "repeats")
        carried = scored.join(most, "bundle").join(least, "bundle", "left").withColumns(
            {"least_item": F.coalesce("least_item", nothing("int")), "least_score": F.coalesce("least_score", nothing("long"))})
        scored = stage(carried.groupBy("block", "bundle").cogroup(share.groupBy("block", "bundle"))
                       .applyInArrow(_add_owner(owner, count, documents, total), SCORES), "scores")
        last = _ranked(scored, count).where(F.col("rank") == count).groupBy("bundle").agg(F.collect_list(F.struct("item", "score")).alias("x"))
        least = last.select("bundle", F.col("x.item").alias("least_item"), F.col("x.score").alias("least_score"))
        scored = scored.drop("best") if owner < owners - 1 else scored
    names = asked.select(bundle.alias("bundle"), item.alias("item"), "item_id")
    return _ranked(scored, count).join(names, ["bundle", "item"]).select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(table_path(location, "documents")), spark.read.parquet(table_path(location, "benchmark")))
