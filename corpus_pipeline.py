"""Prepare the documents for training: drop toxic texts, remove boilerplate
lines, keep one of each group of near duplicates, mix the sources, pack.

Each stage takes ``(spark, docs, location)``, works on all rows that the stage
before it kept, and is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import boilerplate, length_buckets, mixing, near_duplicates, toxicity
from reelhouse.llm.storage import stage
from reelhouse.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    return toxicity.without_toxic(spark, docs, location)


def clean_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return boilerplate.without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target sizes."""
    return mixing.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The place of every document, or piece of a long one, in token-budget batches."""
    return length_buckets.pack_tokens(docs)


STAGES = [("toxicity", drop_toxic), ("line dedup", clean_lines), ("near duplicates", drop_near_duplicates),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents of ``location``."""
    docs = spark.read.parquet(table_path(location, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, location), name.replace(" ", "-"))
    return docs
