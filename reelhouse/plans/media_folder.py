"""Keeping the catalog in line with the media folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import ingest, relink, reports
from reelhouse.operators.numbering import materialize
from reelhouse.session import output_folder
from reelhouse.sources.exports import write_json
from reelhouse.sources.files import list_files, read_sidecar_files, scan_files
from reelhouse.sources.tables import read_table, write_table


def sync_media_folder(spark: SparkSession, location: str, folder: str, out: str | None = None) -> DataFrame:
    """Job: bring the catalog at ``location`` in line with the media folder ``folder``.

    The folder is listed once.  Its sidecar files are merged into ``videos`` and
    register unknown uploaders in ``accounts``; unreadable ones go to
    ``rejects``.  ``media_files`` is the new listing, and ``file_totals`` counts
    the physical items with and without a media file.  Items without one stay as
    they are, since a folder may be offline for a while; ``mark_missing_files``
    turns them into tombstones.  Everything is written to ``out`` (a new folder
    by default); returns the new videos.
    """
    out = out or output_folder(spark, "media-folder")
    files = list_files(spark, folder)
    write_table(scan_files(spark, folder, files), out, "media_files")
    write_table(read_sidecar_files(spark, folder, files), out, "sidecars")
    records, rejects = ingest.sort_records(read_table(spark, out, "sidecars"))
    write_json(rejects, f"{out}/rejects")
    write_table(ingest.upsert_videos(read_table(spark, location, "videos"), records), out, "videos")
    write_table(ingest.register_accounts(read_table(spark, location, "accounts"), records), out, "accounts")
    videos = read_table(spark, out, "videos")
    write_json(reports.file_totals(videos, read_table(spark, out, "media_files")), f"{out}/file_totals")
    return videos


def relink_moved_files(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Job: point items at the place where their media file lies now.

    Writes ``videos``, the ``playlist_queue`` with the same new paths, and
    ``relinked`` (id, old and new path) to ``out`` (a new folder by default);
    returns the new videos.  Items without any file stay as they are.
    """
    out = out or output_folder(spark, "relink")
    videos = read_table(spark, location, "videos")
    moved = materialize(relink.moved_items(videos, read_table(spark, location, "media_files")))
    write_json(moved, f"{out}/relinked")
    write_table(relink.with_new_paths(videos, moved, "id"), out, "videos")
    write_table(relink.with_new_paths(read_table(spark, location, "playlist_queue"), moved, "video_id"), out, "playlist_queue")
    return read_table(spark, out, "videos")


# Reference SQL (DuckDB) for the relinked videos.
RELINK_MOVED_FILES_SQL = """
WITH f AS (SELECT string_split(rel_path, '/')[-1] AS name, min(rel_path) AS place FROM media_files GROUP BY 1)
SELECT v.* REPLACE (CASE WHEN is_physical = 1 AND video_id <> '' AND f.place IS NOT NULL
                          AND NOT EXISTS (SELECT 1 FROM media_files m WHERE m.rel_path = v.rel_path)
                         THEN f.place ELSE v.rel_path END AS rel_path)
FROM videos v LEFT JOIN f ON f.name = v.video_id || '.mp4'
"""
