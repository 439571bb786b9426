"""Browsing the archive and the labels the web player shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.names import order_key
from reelhouse.functions.paths import page_address

BROWSE_COLUMNS = ("id", "video_id", "account", "status", "mode1", "mode2", "rel_path", "duration",
                  "width", "height")
PAGE_SIZE = 200


def status_list(status: str | None) -> list[str]:
    """Statuses of a comma list (items trimmed, empty ones dropped); an empty
    list, or ``all``, means any status."""
    if status is None or status.strip() == "all":
        return []
    items = [s.strip() for s in status.split(",") if s.strip()]
    return [] if items == ["all"] else items


def browse(videos: DataFrame, status: str | None = "sehr_gut,gut,e3", mode: str = "any") -> DataFrame:
    """Physical items filtered by a status list and an optional flag.

    Blocked or unknown accounts are not excluded.  The filters are literals
    and reach the Parquet scan.
    """
    cond = F.col("is_physical") == 1
    statuses = status_list(status)
    if statuses:
        cond = cond & F.col("status").isin(*statuses)
    if mode == "mode1":
        cond = cond & (F.col("mode1") == 1)
    elif mode == "mode2":
        cond = cond & (F.col("mode2") == 1)
    return videos.where(cond).select(*BROWSE_COLUMNS)


def shuffle_sample(items: DataFrame, n: int = PAGE_SIZE, seed: int = 0) -> DataFrame:
    """A seeded random page of ``min(n, rows)`` items without replacement.

    The order is the MD5 of ``'<seed>:' || id``; a per-partition top-n
    merged on one task keeps the shuffle to n rows per partition.
    """
    keyed = items.withColumn("_k", order_key(seed, F.col("id").cast("string")))
    page = keyed.orderBy("_k", "id").limit(n)
    pos = F.row_number().over(Window.orderBy("_k", "id")).cast("int")
    return page.select(*items.columns, pos.alias("pos"))


def item_links(videos: DataFrame) -> DataFrame:
    """Per item: public page address and web-player playback address."""
    page = page_address("account", "video_id")
    rel = F.col("rel_path")
    playback = F.when(rel.startswith("VIDEOS/"), F.concat(F.lit("/videos/"), F.substring(rel, 8, 1 << 30))) \
        .otherwise(F.concat(F.lit("/"), rel))
    return videos.select("id", page.alias("page_url"), playback.alias("playback_url"))


def item_labels(videos: DataFrame) -> DataFrame:
    """Per item: flag tag, meta line and description cut to 30 characters."""
    m1 = F.coalesce(F.col("mode1") != 0, F.lit(False))
    m2 = F.coalesce(F.col("mode2") != 0, F.lit(False))
    flags = (F.when(m1 & m2, "[M1,M2]").when(m1, "[M1]").when(m2, "[M2]").otherwise(""))
    meta = F.concat(F.upper("status"), F.lit(" | "), F.col("duration").cast("string"), F.lit("s | "),
                    F.col("width").cast("string"), F.lit("x"), F.col("height").cast("string"))
    desc = F.col("description")
    short = F.when(F.char_length(desc) <= 30, desc).otherwise(F.concat(F.substring(desc, 1, 30), F.lit("...")))
    return videos.select("id", flags.alias("flags"), meta.alias("meta"), short.alias("short_desc"))


def duration_quantiles(videos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per status: exact count and approximate 10th, 50th and 90th duration
    percentiles of physical items with a known duration (a mergeable sketch
    per group; rank error about ``n / accuracy``)."""
    rows = videos.where((F.col("is_physical") == 1) & (F.col("duration") > 0) & F.col("status").isNotNull())
    q = F.percentile_approx("duration", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("status", "n", *[F.col("q")[i].cast("int").alias(name)
                                        for i, name in enumerate(("p10", "p50", "p90"))])
