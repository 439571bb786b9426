"""Data-quality checks of a stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.names import name_key
from reelhouse.operators.accounts import account_directory
from reelhouse.operators.reports import per_name

# Tables a catalog must hold, with the columns each must have.
REQUIRED_TABLES = {
    "accounts": [],
    "videos": ["video_id", "height", "view_count", "upload_date", "description", "init_ytdlp"],
    "presort_queue": ["queue_pos"],
    "playlist_queue": [],
    "playlist_config": [],
    "cursors": [],
}
STATUSES = ("pending", "sehr_gut", "gut", "mute", "unbrauchbar", "e3")
WORKLIST_MODES = ("all", "select")

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("rows", T.LongType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("ok", T.BooleanType()),
])


def audit_tables(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """One row per required table: presence, row count, missing columns, ok.

    ``tables`` maps names to the raw stored DataFrames (``None`` when
    absent).  Column checks read only the stored schema; row counts are one
    lazy aggregate per table.
    """
    parts = []
    for name, required in REQUIRED_TABLES.items():
        df = tables.get(name)
        if df is None:
            row = spark.createDataFrame([(name, False, None, [], False)], AUDIT_SCHEMA)
            parts.append(row)
            continue
        missing = sorted(c for c in required if c not in df.columns)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("present"), F.col("rows"),
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
            F.lit(not missing).alias("ok")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _duplicates(df: DataFrame, key, table: str, rule: str, row_key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` is shared by several rows."""
    keyed = df.withColumn("_key", key).where(F.col("_key").isNotNull())
    shared = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_key")
    return keyed.join(shared, "_key", "left_semi").select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(row_key).cast("string").alias("row_key"))


def _rules(df: DataFrame, rules: dict, table: str, row_key: str) -> DataFrame:
    """Rows breaking any of ``rules`` (name -> condition), one row per broken
    rule, checked in a single pass over the table."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                      lambda r: r.isNotNull())
    return df.select(F.col(row_key).cast("string").alias("row_key"), F.explode(broken).alias("rule")).select(
        F.lit(table).alias("table_name"), "rule", "row_key")


def constraint_violations(accounts: DataFrame, videos: DataFrame, playlist_config: DataFrame,
                          playlist_queue: DataFrame, presort_queue: DataFrame) -> DataFrame:
    """One row per (table, rule, offending row); ``row_key`` is the row's first column."""
    checks = [
        _duplicates(accounts, F.col("account_id"), "accounts", "dup_key", "account_id"),
        _duplicates(accounts, name_key("username"), "accounts", "dup_username", "account_id"),
        _rules(accounts, {"too_long": F.char_length("username") > 255}, "accounts", "account_id"),
        _duplicates(videos, F.col("id"), "videos", "dup_key", "id"),
        _duplicates(videos, F.col("video_id"), "videos", "dup_video_id", "id"),
        _rules(videos, {
            "too_long": (F.char_length("video_id") > 64) | (F.char_length("account") > 128),
            "bad_enum": F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES),
        }, "videos", "id"),
        _rules(playlist_config, {
            "bad_enum": F.col("worklist_mode").isNotNull() & ~F.col("worklist_mode").isin(*WORKLIST_MODES),
        }, "playlist_config", "id"),
        _duplicates(playlist_config, F.col("id"), "playlist_config", "dup_key", "id"),
        _duplicates(playlist_queue, F.col("id"), "playlist_queue", "dup_key", "id"),
        _duplicates(presort_queue, F.col("queue_pos"), "presort_queue", "dup_key", "queue_pos"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def health_report(accounts: DataFrame, videos: DataFrame, presort_queue: DataFrame,
                  playlist_queue: DataFrame, missing_total: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per check: ``check_name, severity, value``.

    ``missing_total`` is a one-row frame of missing media files; ``audit`` is
    ``audit_tables``.  Warnings never turn into failures; only schema
    problems fail.
    """
    active = accounts.agg(F.count_if(F.col("is_valid") == 1).alias("active"))
    # One pass over the catalog: totals per matching name, then the account
    # state of each name for the pending items of active accounts.
    names = per_name(videos, F.count(F.lit(1)).alias("_n"),
                     F.count_if(F.col("status").isin("sehr_gut", "gut")).alias("_g"),
                     F.count_if((F.col("status") == "pending") & (F.col("is_physical") == 1)).alias("_p"))
    directory = account_directory(accounts).select("name_key", "is_valid")
    vids = names.join(directory, "name_key", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total"), F.coalesce(F.sum("_g"), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("is_valid") == 1, F.col("_p"))), F.lit(0)).alias("waiting"))
    review = presort_queue.agg(F.count(F.lit(1)).alias("review"))
    plist = playlist_queue.agg(F.count(F.lit(1)).alias("playlist"))
    schema = audit.agg(F.count_if(~F.col("ok")).alias("broken"))

    # Each input is one row, so they join to one row that every check reads.
    totals = vids
    for one in (active, missing_total.select("missing_total"), review, plist, schema):
        totals = totals.crossJoin(one)

    def check(name, value, bad, severity="warn"):
        return F.struct(F.lit(name).alias("check_name"), F.when(bad, severity).otherwise("ok").alias("severity"),
                        F.col(value).cast("long").alias("value"))

    return totals.select(F.inline(F.array(
        check("active_accounts", "active", F.col("active") == 0),
        check("total_videos", "total", F.col("total") == 0),
        check("missing_files", "missing_total", F.col("missing_total") > 0),
        check("review_queue", "review", (F.col("review") == 0) & (F.col("waiting") > 0)),
        check("playlist_queue", "playlist", (F.col("playlist") == 0) & (F.col("good") > 0)),
        check("schema", "broken", F.col("broken") > 0, "fail"))))
