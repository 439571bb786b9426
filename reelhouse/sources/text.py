"""Line-oriented text lists: the hand-kept account roster and the download archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.roster import roster_names


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file (or folder of files) as ``value``, kept exactly."""
    return spark.read.text(path)


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Clean account names from a roster file (tags, blanks and ``#`` lines removed)."""
    return roster_names(read_lines(spark, path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Download-archive lines ``<extractor> <id>``; a missing file is an empty list.

    Returns ``extractor, video_id`` split on the first space of the trimmed
    line, plus the line itself as ``value``.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], "value string, extractor string, video_id string")
    lines = read_lines(spark, path)
    stripped = F.regexp_replace("value", r"^\s+|\s+$", "")
    return lines.select(
        "value",
        F.split_part(stripped, F.lit(" "), F.lit(1)).alias("extractor"),
        F.when(F.instr(stripped, " ") > 0, F.substring_index(stripped, " ", -1)).alias("video_id"),
    )
