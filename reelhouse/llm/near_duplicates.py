"""Near duplicates: an exact Jaccard join of word-shingle sets.

Two texts whose sets overlap by ``percent`` must share tokens among the first
ones of each set, whatever one order all sets are sorted by.  Candidates must
pass that test under several orders: the first one finds them through an index,
the others are intersected with it before whole sets are compared.  The first
order puts widespread shingles last, so that common passages seldom make
candidates; the others go by hash alone and ask for as many shared tokens as
the overlap implies.

Texts with equal sets are one node.  A first round tests each node against the
smallest node it shares an index entry with.  A second round compares crowds,
nodes that the same long index entries hold, block by block inside tasks.  A
third tests the remaining pairs whose nodes are still in different groups.

A link that is still missing has an end outside its crowd's largest group, so
only those outsiders meet all members.  Where they fill more than a block, they
first meet a sample of the largest group, which most near copies link with.  So
a large group of near copies emits a few links a member, never all its pairs,
and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.graph import smallest_reachable
from reelhouse.llm.storage import fold_columns, join_by_row, stage, unfold_columns, with_row_keys
from reelhouse.llm.words import STEP, add_arrays, find_words, fold_arrays, mix, pack_array, runs, slices, utf8
from reelhouse.sources.tables import table_path

SPREAD_BITS = 22  # the table of shingle counts has 2**22 cells at every corpus size
ORDER_SEEDS = np.array([0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0xCBBB9D5DC1059ED8], dtype=np.uint64)
BUCKET_ENTRIES = 250_000  # index entries that one task should hold
MARK_BITS = 22
BLOCK_NODES = 512
SAMPLE_NODES = 64
PLACES = 16


def sort_within(rows: np.ndarray, values: np.ndarray) -> None:
    """Sort ``values`` in place within each text; ``rows`` ascend.  Short sorts
    of plain numbers are far cheaper than one ordering of a whole slice."""
    cuts = [0, *(np.flatnonzero(np.diff(rows)) + 1).tolist(), len(rows)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        values[a:b].sort()


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, shingle hash)`` without repeats, sorted; a text of fewer words is one shingle."""
    words = find_words(data, bounds, lower=True)
    first, hashes = runs(words, size)
    rows = words.rows[first]
    begin, count = np.unique(words.rows, return_index=True, return_counts=True)[1:]
    begin, count = begin[count < size], count[count < size]
    if len(begin):
        short = count.astype(np.uint64)
        for k in range(size - 1):
            has = count > k
            short[has] = short[has] * STEP + words.hashes[begin[has] + k]
        rows, hashes = np.concatenate((rows, words.rows[begin])), np.concatenate((hashes, mix(short ^ STEP)))
        order = np.argsort(rows, kind="stable")
        rows, hashes = rows[order], hashes[order]
    sort_within(rows, hashes)
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def set_ids(rows: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text the set's size and an id that equal sets share (0 for an empty set)."""
    sizes = np.bincount(rows, minlength=n)
    sums = np.zeros(n, dtype=np.uint64)
    if len(rows):
        full = np.flatnonzero(sizes)
        starts = np.searchsorted(rows, full)
        sums[full] = mix(np.add.reduceat(mix(hashes ^ STEP), starts) + sizes[full].astype(np.uint64))
    return sizes, (sums >> np.uint64(1)).astype(np.int64)


def spread_class(counts: np.ndarray | None) -> np.ndarray:
    """How far each cell's count exceeds what rare shingles alone explain, in powers of two."""
    if counts is None:
        return np.zeros(1 << SPREAD_BITS, dtype=np.uint8)
    usual = float(counts.mean())
    excess = np.maximum(counts - usual - 3 * np.sqrt(usual) - 1, 0)
    return np.ceil(np.log2(excess + 1)).astype(np.uint8)


def leading(rows: np.ndarray, hashes: np.ndarray, n: int, classes: np.ndarray, percent: int) -> np.ndarray:
    """Marks the tokens that lead their set in the first order: every set that
    overlaps it by ``percent`` shares one of them."""
    key = (classes[(hashes >> np.uint64(64 - SPREAD_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(58)
           | mix(hashes ^ ORDER_SEEDS[0]) >> np.uint64(6))
    ordered = key.copy()
    sort_within(rows, ordered)
    sizes = np.bincount(rows, minlength=n)
    full = np.flatnonzero(sizes)
    last = np.zeros(n, dtype=np.uint64)
    starts = np.cumsum(sizes) - sizes
    last[full] = ordered[(starts + sizes - (percent * sizes + 99) // 100)[full]]
    return key <= last[rows]


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SPREAD_BITS, dtype=np.uint64)
        for batch in batches:
            for a, b, data, bounds in slices(batch.column("text")):
                rows, hashes = shingle_sets(data, bounds, size)
                np.add.at(counts, (hashes >> np.uint64(64 - SPREAD_BITS)).astype(np.int64), np.uint64(1))
                sizes, nodes = set_ids(rows, hashes, b - a)
                yield pa.record_batch([batch.column("doc_id")[a:b], pa.array(sizes), pa.array(nodes),
                                       pa.nulls(b - a, pa.binary())], ["doc_id", "n_shingles", "node", "counts"])
        if counts.any():
            yield pa.record_batch([pa.nulls(1, pa.int64())] * 3 + [pa.array([pack_array(counts)], pa.binary())],
                                  ["doc_id", "n_shingles", "node", "counts"])
    return run


def _index_entries(size: int, percent: int, classes: np.ndarray, buckets: int):
    """The leading tokens of every distinct set, packed per bucket of tokens."""
    def pack(tokens: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        token, node = np.concatenate(tokens), np.concatenate(nodes)
        bucket = (token % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        part = (token[order] >> np.uint64(24)).astype(np.uint32)
        full = np.flatnonzero(np.diff(cuts))
        return pa.record_batch([
            pa.array(full.astype(np.int32)),
            pa.array([part[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
            pa.array([node[order[cuts[i]:cuts[i + 1]]].tobytes() for i in full], pa.binary())], ["bucket", "tokens", "nodes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, nodes, held, seen = [], [], 0, np.zeros(0, dtype=np.int64)
        for batch in batches:
            for a, b, data, bounds in slices(batch.column("text")):
                rows, hashes = shingle_sets(data, bounds, size)
                ids = set_ids(rows, hashes, b - a)[1]
                new = np.zeros(b - a, dtype=bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= ~np.isin(ids, seen)
                seen = np.concatenate((seen, ids[new]))
                take = leading(rows, hashes, b - a, classes, percent) & new[rows]
                tokens.append(hashes[take])
                nodes.append(ids[rows[take]])
                held += int(take.sum())
                if held >= 2_000_000:
                    yield pack(tokens, nodes)
                    tokens, nodes, held = [], [], 0
        if held:
            yield pack(tokens, nodes)
    return run


def _sharing(table: pa.Table) -> pa.Table:
    """The node lists of one bucket's tokens that two or more sets lead with; equal lists once."""
    def unpack(name: str, dtype: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_py(), dtype=dtype) for x in table.column(name)])
    token, node = unpack("tokens", np.uint32), unpack("nodes", np.int64)
    order = np.lexsort((node, token))
    token, node = token[order], node[order]
    new = np.ones(len(token), dtype=bool)
    new[1:] = (token[1:] != token[:-1]) | (node[1:] != node[:-1])
    token, node = token[new], node[new]
    starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
    ends = np.concatenate((starts[1:], [len(token)]))
    shared = ends - starts > 1
    lists = mix(np.add.reduceat(mix(node.astype(np.uint64)), starts)).astype(np.int64)[shared]
    starts, ends = starts[shared], ends[shared]
    once = np.unique(lists, return_index=True)[1]
    length = (ends - starts)[once]
    at = np.repeat(starts[once] - (np.cumsum(length) - length), length) + np.arange(length.sum())
    return pa.table({"list": np.repeat(lists[once], length), "node": node[at]})


def _cells(ids: pa.Array) -> np.ndarray:
    return (mix(ids.fill_null(0).to_numpy().astype(np.uint64)) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _set_columns(size: int, marks: np.ndarray, whole: bool):
    """The sets of the documents marked in ``marks``: the ``whole`` ones, or their
    sizes and leading tokens under the other orders."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in slices(batch.column("text").filter(_is_marked(batch.column("doc_id"), marks))):
                rows, hashes = shingle_sets(data, bounds, size)
                sizes, ids = set_ids(rows, hashes, b - a)

                def pack(values: np.ndarray, of: np.ndarray, n: int = b - a) -> pa.Array:
                    cuts = np.searchsorted(of, np.arange(n + 1))
                    return pa.array([values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
                if whole:
                    yield pa.record_batch([pa.array(ids), pack(hashes, rows)], ["node", "whole"])
                    continue
                leads = []
                for seed in ORDER_SEEDS[1:]:
                    place = mix(hashes ^ seed)
                    lead = place < np.uint64(1 << 62)
                    leads.append(pack(place[lead].astype(np.uint16), rows[lead]))
                yield pa.record_batch([pa.array(ids), pa.array(sizes), *leads], ["node", "size", "second", "third"])
    return run


def _overlap(x: bytes, y: bytes, dtype: type) -> tuple[int, int, int]:
    """How many values each side has, and how many they share at most."""
    a, b = np.frombuffer(x, dtype=dtype), np.frombuffer(y, dtype=dtype)
    return len(a), len(b), int(max(np.isin(a, b).sum(), np.isin(b, a).sum()))


class Sets(NamedTuple):
    """The sets that may link: their sizes and leading tokens in a stored table.
    Whole sets take far more room, so they are made from the texts when needed."""

    leads: DataFrame
    standing: DataFrame
    texts: DataFrame
    size: int

    def whole(self, nodes: DataFrame) -> DataFrame:
        """``node, whole`` for ``nodes`` and few others."""
        docs = self.standing.join(nodes.distinct(), "node").select("doc_id")
        return self.texts.mapInArrow(_set_columns(self.size, _marked(docs), whole=True), "node long, whole binary")


def _links(sets: Sets, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets overlap by ``percent``."""
    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    def may_link(x: dict) -> bool:
        # The sets have at least `shared` tokens in common, so few leading tokens of either can be missing in the other.
        shared = -(-percent * (x["size_a"] + x["size_b"]) // (100 + percent))
        for order in ("second", "third"):
            a, b, both = _overlap(x[f"{order}_a"], x[f"{order}_b"], np.uint16)
            if a - both > x["size_a"] - shared or b - both > x["size_b"] - shared:
                return False
        return True

    def links(x: dict) -> bool:
        a, b, both = _overlap(x["whole_a"], x["whole_b"], np.uint64)
        return 100 * both >= percent * (a + b - both)

    def only(test: Callable[[dict], bool]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                    yield part.select(["a", "b"]).filter(pa.array([test(x) for x in part.to_pylist()], pa.bool_()))
        return run

    leads = ("size", "second", "third")
    sized = (pairs.join(side(sets.leads, "a", *leads), "a").join(side(sets.leads, "b", *leads), "b")
             .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent))
    near = stage(sized.mapInArrow(only(may_link), "a long, b long"), "near")
    few = stage(sets.whole(near.select(F.col("a").alias("node")).union(near.select("b"))), "whole")
    return stage(near.join(side(few, "a", "whole"), "a").join(side(few, "b", "whole"), "b")
                 .mapInArrow(only(links), "a long, b long"), "links")


def _is_marked(ids: pa.Array, marks: np.ndarray) -> pa.Array:
    cell = _cells(ids)
    return pa.array((marks[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0)


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit map of fixed size (512 KB) in which each id has a bit; others may share it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << MARK_BITS, dtype=bool)
        for batch in batches:
            bits[_cells(batch.column(0))] = True
        marks = np.packbits(bits, bitorder="little")
        yield pa.record_batch([pa.array([pack_array(marks.view(np.uint64))], pa.binary())], ["marks"])
    marks = fold_arrays(stage(ids.mapInArrow(run, "marks binary"), "marks"), "marks", np.bitwise_or)
    return np.zeros(1 << (MARK_BITS - 3), dtype=np.uint8) if marks is None else marks.view(np.uint8)


def _overlaps(bodies: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The size of every set and, for every two sets, how many values they share."""
    sets = [np.unique(np.frombuffer(x.as_py(), dtype=dtype)) for x in bodies]
    size = np.array([len(x) for x in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    rows, tokens = np.repeat(np.arange(len(sets)), size)[order], tokens[order]
    column = np.cumsum(np.concatenate(([0], tokens[1:] != tokens[:-1])))[:len(tokens)]
    shared = np.bincount(column)[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, column[-1] + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, (first, first + 2048))
        held = np.zeros((len(sets), 2048), dtype=np.float32)
        held[rows[a:b], column[a:b] - first] = 1
        both += held @ held.T
    return size, both


def _once(table: pa.Table) -> pa.Table:
    return table.take(np.unique(table.column("node").to_numpy(), return_index=True)[1])


def _may_link_in_blocks(percent: int):
    """The nodes of two blocks that may link with a node of another group, by their leading tokens."""
    def run(table: pa.Table) -> pa.Table:
        table = _once(table)
        label, size = table.column("label").to_numpy(), table.column("size").to_numpy()
        leading, both = _overlaps(table.column("second"), np.uint16)
        shared = np.ceil(percent * (size[:, None] + size[None, :]) / (100 + percent) - 1e-9)
        near = (leading[:, None] - both <= size[:, None] - shared) & (label[:, None] != label[None, :])
        return pa.table({"node": table.column("node").filter(pa.array((near & near.T).any(axis=1)))})
    return run


def _compare_blocks(percent: int):
    """Compare all nodes of two blocks; emits each node with the smallest one that it reaches there."""
    def run(table: pa.Table) -> pa.Table:
        table = _once(table)
        node = table.column("node").to_numpy()
        size, both = _overlaps(table.column("whole"), np.uint64)
        linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        np.fill_diagonal(linked, True)
        least = node.copy()
        while True:
            found = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
            if (found == least).all():
                return pa.table({"a": least[least != node], "b": node[least != node]})
            least = found
    return run


def _crowds(lists: DataFrame) -> DataFrame:
    """``node, crowd``: nodes whose longest lists overlap have the longest of those in common."""
    sizes = lists.groupBy("list").count()
    home = lists.join(sizes, "list").groupBy("node").agg(F.max(F.struct("count", "list")).alias("home"))
    over = lists.join(home, "node").groupBy("list").agg(F.max("home").alias("over"))
    return home.join(over, F.col("home.list") == F.col("list")).select("node", F.col("over.list").alias("crowd"))


def _mixed(members: DataFrame, key: str, *classes: str) -> DataFrame:
    """``key, main, n, outside``: the keys whose members differ in each of ``classes``.

    ``main`` is the most frequent value of any class and ``outside`` counts the
    members without it.  Of two members that differ in every class, one is outside.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in classes])).alias("of")
    return (members.select(key, values).groupBy(key, "of").count()
            .groupBy(key).agg(F.max(F.struct("count", "of")).alias("main"), (F.sum("count") / len(classes)).cast("long").alias("n"))
            .select(key, "main.of", "n", (F.col("n") - F.col("main.count")).alias("outside")).where("outside > 0"))


def _deal(members: DataFrame, mixed: DataFrame, key: str, *classes: str, sample: bool = False) -> DataFrame:
    """``node, label, key, low, high``: blocks in which every outsider of a key meets all
    its members, or with ``sample`` about ``SAMPLE_NODES`` of those that are no outsiders."""
    value = F.coalesce(*[F.when(F.col("of.kind") == c, F.col(c)) for c in classes])
    place = F.xxhash64("node")

    def upto(n: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), n - 1)
    high = F.ceil(F.col("outside") / BLOCK_NODES)
    low = F.lit(1).cast("long") if sample else F.ceil(F.col("n") / BLOCK_NODES)
    own_low, own_high = F.pmod(place, low), F.pmod(place, high)
    as_member = F.transform(upto(high), lambda x: F.struct(own_low.alias("low"), x.alias("high")))
    as_outsider = F.transform(upto(low), lambda x: F.struct(x.alias("low"), own_high.alias("high")))
    told = members.join(mixed, key).withColumn("out", value != F.col("of.value"))
    if sample:
        told = told.where(F.col("out") | (F.pmod(place, F.ceil((F.col("n") - F.col("outside")) / SAMPLE_NODES)) == 0))
        places = F.when(F.col("out"), as_outsider).otherwise(as_member)
    else:
        places = F.when(F.col("out"), F.array_union(as_member, as_outsider)).otherwise(as_member)
    return told.withColumn("at", F.explode(places)).select("node", "label", F.col(key).alias("key"), "at.low", "at.high")


def _links_in_blocks(dealt: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """Links between groups among the nodes that share a block of ``dealt``."""
    blocks = ["key", "low", "high"]
    near = stage(dealt.join(sets.leads.select("node", "size", "second"), "node").groupBy(*blocks)
                 .applyInArrow(_may_link_in_blocks(percent), "node long").distinct(), "near")
    return (dealt.join(near, "node").join(sets.whole(near), "node").groupBy(*blocks)
            .applyInArrow(_compare_blocks(percent), "a long, b long"))


def _join_crowded(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, whose keys are unique.  A key may hold
    most of the rows, so each row of ``table`` stands in ``PLACES`` places."""
    spread = table.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    return rows.withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)).cast("int")).join(spread, [key, "place"], "left").drop("place")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are compared ignoring the case of A-Z.  Two texts link when their
    sets of ``size``-word shingles overlap by ``percent`` of their union;
    ``component_id`` is the smallest ``doc_id`` that links reach.  NULL, empty
    and blank texts have no shingles and link with nothing.  Repeated rows stay
    and share a component; a NULL ``doc_id`` counts as larger than any other.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", utf8("text").alias("text"))
    described = stage(texts.mapInArrow(_describe(size), "doc_id long, n_shingles long, node long, counts binary"), "shingles")
    counts = add_arrays(described.where("counts is not null"), "counts")
    classes = spread_class(counts)
    rows = described.where("counts is null").drop("counts")
    buckets = 1 if counts is None else int(counts.sum() * (100 - percent) / 100 / BUCKET_ENTRIES) + 8
    lists = stage(texts.mapInArrow(_index_entries(size, percent, classes, buckets), "bucket int, tokens binary, nodes binary")
                  .groupBy("bucket").applyInArrow(_sharing, "list long, node long"), "lists")

    # One document stands for all with an equal set.
    standing = stage(rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
                     .join(lists.select("node").distinct(), "node"), "standing")
    leads = texts.mapInArrow(_set_columns(size, _marked(standing.select("doc_id")), whole=False),
                             "node long, size long, second binary, third binary")
    sets = Sets(stage(leads, "leads"), standing, texts, size)
    smallest = lists.groupBy("list").agg(F.min("node").alias("a"))
    first = lists.join(smallest, "list").where("node <> a").groupBy(F.col("node").alias("b")).agg(F.min("a").alias("a"))
    links = _links(sets, first, percent)
    labels = smallest_reachable(links)

    def labelled(nodes: DataFrame) -> DataFrame:
        return nodes.join(labels, "node", "left").select(*nodes.columns, F.coalesce("label", "node").alias("label"))

    crowds = stage(_crowds(lists), "crowds")
    before = float("inf")
    while True:
        members = stage(labelled(crowds), "members")
        mixed = stage(_mixed(members, "crowd", "label"), "mixed")
        wide = mixed.where(F.col("outside") > BLOCK_NODES)
        outside = wide.agg(F.sum("outside")).first()[0] or 0
        if not outside or outside > before / 2:
            break
        before = outside
        links = stage(links.union(_links_in_blocks(_deal(members, wide, "crowd", "label", sample=True), sets, percent)), "links")
        labels = smallest_reachable(links)
    links = stage(links.union(_links_in_blocks(_deal(members, mixed, "crowd", "label"), sets, percent)), "links")
    labels = smallest_reachable(links)

    # Pairs within a crowd are done; long lists go by blocks, the many short ones by pairs.
    named = labelled(lists.join(crowds, "node"))
    split = (named.groupBy("list").agg(*[f(c).alias(n + c) for c in ("label", "crowd") for n, f in (("low_", F.min), ("high_", F.max))])
             .where("low_label <> high_label and low_crowd <> high_crowd"))
    named = stage(named.join(split.select("list"), "list"), "named")
    mixed = stage(_mixed(named, "list", "label", "crowd"), "mixed")
    long = F.col("n") > BLOCK_NODES
    links = links.union(_links_in_blocks(_deal(named, mixed.where(long), "list", "label", "crowd"), sets, percent))
    short = named.join(mixed.where(~long).select("list"), "list").join(standing.select("node", "size"), "node")
    one, other = (short.select("list", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "label", "crowd", "size")]) for x in "ab")
    pairs = (one.join(other, "list").where("node_a < node_b and label_a <> label_b and crowd_a <> crowd_b")
             .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    labels = smallest_reachable(links.union(_links(sets, stage(pairs, "pairs"), percent)))

    grouped = (_join_crowded(rows, labels, "node")
               .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "node")).alias("label")))
    least = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return _join_crowded(grouped, least, "label").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of near duplicates among all documents: five-word shingles, 75 percent overlap."""
    return near_duplicates(spark.read.parquet(table_path(location, "documents")))


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the
    smallest ``doc_id`` (NULL last).  Texts without words all stay.  Rows count
    on their own, whether or not they have a ``doc_id`` or share it."""
    rows = with_row_keys(fold_columns(docs, "doc_id", "text"))
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), size, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = (found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(first).select("first._row", F.lit(True).alias("_kept")))
    return unfold_columns(join_by_row(rows, kept, "_kept"), docs.columns)
