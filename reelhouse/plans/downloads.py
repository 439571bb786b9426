"""Download runs: what to fetch, what arrived, and what to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import feeds as ops
from reelhouse.operators import ingest, ratings
from reelhouse.operators.numbering import materialize
from reelhouse.plans.feeds import FETCH_MANIFEST_SQL, fetch_manifest, skip_list
from reelhouse.plans.ingest import NORMALIZED_RECORDS
from reelhouse.plans.ratings import APPLY_RATINGS_SQL
from reelhouse.session import output_folder
from reelhouse.sources.exports import write_json
from reelhouse.sources.tables import read_table, write_table


def download_run(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Job: plan the downloads, merge the records that arrived for them, report what came.

    Writes to ``out`` (a new folder by default): ``skip_lists``, the planned
    ``downloads`` with their target paths, the new ``videos`` and ``accounts``
    and the ``summary`` of the run.  Records of other items are left for the
    regular ingest.  Returns one row per planned download with its outcome.
    """
    out = out or output_folder(spark, "download-run")
    videos = read_table(spark, location, "videos")
    skip_list(spark, location, f"{out}/skip_lists")
    planned = spark.read.parquet(write_table(fetch_manifest(spark, location), out, "downloads"))
    records = ingest.normalize_sidecars(read_table(spark, location, "sidecars"), keep_body=True)
    arrived = materialize(records.join(planned.select("video_id"), "video_id", "left_semi").select(*records.columns))
    write_table(ingest.upsert_videos(videos, arrived), out, "videos")
    write_table(ingest.register_accounts(read_table(spark, location, "accounts"), arrived), out, "accounts")
    write_json(ingest.ingest_summary(videos, read_table(spark, out, "videos")), f"{out}/summary")
    return ops.download_outcomes(planned, arrived, videos)


def retry_downloads(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Job: list the positively rated items without a media file, and write
    their page addresses, each once, as text to ``out/pages`` (a new folder by default)."""
    out = out or output_folder(spark, "retry")
    log = read_table(spark, location, "ratings")
    rated = ratings.apply_ratings(read_table(spark, location, "videos"), log)
    retries = materialize(ratings.downloads_to_retry(rated, log, read_table(spark, location, "media_files")))
    retries.where("page_url IS NOT NULL").select("page_url").distinct().write.text(f"{out}/pages")
    return retries


# Reference SQL (DuckDB).
DOWNLOAD_RUN_SQL = f"""
WITH {NORMALIZED_RECORDS}, planned AS ({FETCH_MANIFEST_SQL})
SELECT username, video_id, entry_pos,
       CASE WHEN video_id NOT IN (SELECT video_id FROM n) THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM videos v WHERE v.video_id = planned.video_id) THEN 'refreshed' ELSE 'new' END AS outcome
FROM planned
"""

RETRY_DOWNLOADS_SQL = f"""
WITH a AS ({APPLY_RATINGS_SQL}),
p AS (SELECT video_id, arg_max(page_url, seq) AS page_url FROM ratings
      WHERE rating IN ('sehr_gut', 'gut', 'e3', 'unbrauchbar') AND page_url <> '' GROUP BY video_id)
SELECT id, a.video_id, account, status,
       coalesce(p.page_url, 'https://www.tiktok.com/@' || account || '/video/' || a.video_id) AS page_url,
       CASE WHEN is_physical = 1 THEN 'lost' ELSE 'not_fetched' END AS reason
FROM a LEFT JOIN p ON p.video_id = a.video_id
WHERE status IN ('sehr_gut', 'gut', 'e3') AND a.video_id <> ''
  AND a.video_id || '.mp4' NOT IN (SELECT string_split(rel_path, '/')[-1] FROM media_files)
"""
