"""Mix sources to target weights by pivotal dependent rounding.

A document's expected number of copies is its source's target over its
source's size.  The whole part is taken as it is; the fractional parts are
rounded in pairs: mass (words times probability) moves at random from one
document to the other until one of them is taken or left for certain.  Every
document keeps its probability, and each source's total stays at its target to
within one document.  Long documents meet first, so that one is a short one.

Documents meet in small groups by hash.  Each group leaves at most one open
document a source, and a tree of further groups combines those.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import fold_columns, join_by_row, stage, unfold_columns, with_row_keys
from reelhouse.llm.words import WORD
from reelhouse.sources.tables import table_path

GROUP_ROWS = 2_000
FAN_IN = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_no, source_size, target`` from one row per source.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``share`` times all sizes.  No target exceeds ``most`` times its source's
    size; what is cut off goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    # Sources fill up in order of their room per weight.  `level` is the words
    # per weight left for a source and all later ones if all earlier ones are full.
    return (
        sizes.withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", F.element_at(cycle, (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full", F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("full")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .select("source", "source_no", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def round_in_pairs(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round ``chances`` so that at most one stays fractional and sizes times chances keep their sum."""
    out, draws, held = chances.copy(), rng.random(len(chances)), -1
    for i in np.flatnonzero((chances > 0) & (chances < 1)):
        if held < 0:
            held = i
            continue
        ratio = sizes[i] / sizes[held]
        p, q = out[i], out[held]
        up, down = min(1 - p, q / ratio), min(p, (1 - q) / ratio)
        step = up if draws[i] * (up + down) < down else -down
        p, q = p + step, q - step * ratio
        out[i], out[held] = (round(x) if min(x, 1 - x) < 1e-12 else x for x in (p, q))
        if 0 < out[i] < 1:
            held = i
        elif not 0 < out[held] < 1:
            held = -1
    return out


def _round_group(seed: int, level: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("source_no", "ascending"), ("size", "descending"), ("place", "ascending")])
        source, size, chance = (table.column(c).to_numpy() for c in ("source_no", "size", "chance"))
        chance = chance.copy()
        cuts = np.flatnonzero(np.diff(source, prepend=source[0] - 1, append=source[-1] + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            rng = np.random.default_rng([seed, level, int(source[a]), int(table.column("part")[0].as_py())])
            chance[a:b] = round_in_pairs(size[a:b], chance[a:b], rng)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))
    return run


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2,
                seed: int = 7, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` counts the words of the text (NULL: 0) and ``taken`` is ``size``
    times ``copies``.  Texts without words have no copies.  The same rows and
    seed give the same copies; repeated rows are rounded on their own.  Columns
    named in ``keep`` come along.
    """
    sized = stage(docs.select("doc_id", *keep, F.col("source").cast("string").alias("source"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).withColumnRenamed("source", "_source")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.when(F.abs(copies - F.round(copies)) < 1e-9, F.round(copies)).otherwise(copies)
    parts = -(-sized.count() // GROUP_ROWS) or 1
    place = F.xxhash64("doc_id", F.lit(seed))
    rows = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("expected", copies)
            .select("doc_id", *keep, "source", "source_no", "size", "source_size", "target", F.floor("expected").alias("whole"),
                    (F.col("expected") - F.floor("expected")).alias("chance"), place.alias("place"),
                    F.pmod(place, F.lit(parts)).alias("part")))
    still_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    level, done = 0, []
    while True:
        keys = ["part"] if level == 0 else ["part", "source_no"]
        rounded = stage(rows.groupBy(*keys).applyInArrow(_round_group(seed, level), rows.schema), "rounded")
        if parts == 1:
            break
        done.append(rounded.where(~still_open))
        parts = -(-parts // FAN_IN)
        rows = rounded.where(still_open).withColumn("part", F.floor(F.col("part") / FAN_IN))
        level += 1
    # What is left open at the root, one document a source, is drawn on its own.
    draw = F.pmod(F.xxhash64("place", F.lit(seed + 1)), F.lit(1 << 30)) / (1 << 30)
    done.append(rounded.withColumn("chance", F.when(still_open, (draw < F.col("chance")).cast("double")).otherwise(F.col("chance"))))
    all_rows = done[0]
    for more in done[1:]:
        all_rows = all_rows.unionByName(more)
    return all_rows.select("doc_id", *keep, "source", "size", "source_size", "target",
                           (F.col("whole") + F.col("chance")).cast("int").alias("copies"),
                           (F.col("size") * (F.col("whole") + F.col("chance"))).cast("long").alias("taken"))


def mix_documents(spark: SparkSession, location: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2, 1 in turn and share 150 percent of all words."""
    mixed = mix_sources(spark.read.parquet(table_path(location, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeat_documents(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, none at all included.

    Rows count on their own, whether or not they have a ``doc_id`` or share it.
    """
    rows = with_row_keys(fold_columns(docs, "doc_id", "text", "source"))
    # Rows without an id would all meet in one group, so the text tells them apart.
    told = rows.withColumn("doc_id", F.xxhash64("doc_id", "text"))
    copies = mix_sources(told, keep=["_row"], **options).where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return unfold_columns(join_by_row(rows, copies, "_copies").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))), docs.columns)
