"""Line deduplication by the number of distinct sites that carry a line.

Each line's hash gathers a HyperLogLog sketch of its sites; sketches merge on
the way, so a line in a third of all documents costs one small row a task.
Lines whose estimate is near the threshold are counted exactly.  A line on
enough sites is boilerplate: it stays in the document with the smallest id
and goes from all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import fold_columns, stage, unfold_columns
from reelhouse.llm.words import WORD
from reelhouse.sources.tables import table_path

MIN_SITES = 4  # near copies in pairs share lines too, but seldom on so many sites
MIN_WORDS = 3
# The estimate's relative standard error is under 2 percent at 2**12 cells.
SKETCH_BITS = 12
NEAR = 0.1


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, keeper`` of the lines on ``min_sites`` or more sites, from rows of ``doc_id, site, line``."""
    spread = stage(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min("doc_id").alias("keeper")).where(F.col("sites") >= min_sites * (1 - NEAR) - 1), "spread")
    sure = F.col("sites") > min_sites * (1 + NEAR) + 1
    exact = (lines.join(spread.where(~sure).select("line"), "line", "left_semi")
             .select("line", "site").distinct().groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(sure).select("line", "keeper").unionByName(
        spread.where(~sure).join(exact, "line", "left_semi").select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                       min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without boilerplate lines, and ``n_removed``, the number of lines taken out.

    Lines are compared without outer spaces; lines of fewer than ``min_words``
    words stay.  No row goes: a text whose lines all go becomes empty, a NULL
    text stays NULL.  NULL and empty sites count as one site.  Rows that share
    a ``doc_id`` are treated as one document.  All other columns stay, whatever
    their names; only an ``n_removed`` of the input is replaced.
    """
    columns = [c for c in docs.columns if c != "n_removed"]
    docs = fold_columns(docs, "doc_id", "text", site)
    lines = stage(docs.select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                              F.explode(F.split("text", "\n")).alias("line"))
                  .where(F.regexp_count("line", F.lit(WORD)) >= min_words)
                  .select("doc_id", "site", _key(F.col("line")).alias("line")), "lines")
    gone = (lines.join(widespread_lines(lines, min_sites), "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone")))
    split = F.split("text", "\n")
    kept = F.filter(split, lambda x: ~F.array_contains("_gone", _key(x)) | (F.regexp_count(x, F.lit(WORD)) < min_words))
    cleaned = (docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
               .withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
               .withColumn("_removed", F.coalesce(F.size(split) - F.size("_kept"), F.lit(0)))
               .withColumn("text", F.coalesce(F.array_join("_kept", "\n"), "text")))
    return unfold_columns(cleaned, columns, F.col("_removed").alias("n_removed"))


def clean_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents without the lines that four or more sources share."""
    docs = spark.read.parquet(table_path(location, "documents"))
    return remove_boilerplate(docs).select("doc_id", "text", "n_removed")


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` in their own columns, with boilerplate lines removed and ``n_chars`` counted anew."""
    cleaned = unfold_columns(remove_boilerplate(fold_columns(docs, "doc_id", "text", "source")), docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned
