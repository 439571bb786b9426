"""Download runs, retries, moved files and space per folder."""

import os

from reelhouse.plans import downloads, media_folder
from reelhouse.sources.tables import read_table, table_path
from tests.support import assert_same_rows, duck_rows


def test_download_run_merges_what_arrived(spark, small, odd, scratch):
    for name, location in (("small", small), ("odd", odd)):
        out = os.path.join(scratch, name)
        rows = downloads.download_run(spark, location, out)
        assert_same_rows(rows, downloads.DOWNLOAD_RUN_SQL, location)
        new = rows.where("outcome = 'new'").select("video_id").distinct().count()
        assert read_table(spark, out, "videos").count() == read_table(spark, location, "videos").count() + new
        assert spark.read.json(f"{out}/summary").first().new_this_run == new
        assert spark.read.parquet(table_path(out, "downloads")).where("media_path IS NULL").count() == 0
        names = duck_rows("SELECT DISTINCT lower(rtrim(account)) FROM videos WHERE video_id IS NOT NULL AND account IS NOT NULL", location)
        lists = [f for _, _, files in os.walk(f"{out}/skip_lists/own") for f in files if f.endswith(".txt")]
        assert len(lists) == len(names)


def test_retries_match_reference_sql(spark, small, odd, scratch):
    for name, location in (("small", small), ("odd", odd)):
        out = os.path.join(scratch, name)
        rows = downloads.retry_downloads(spark, location, out)
        assert_same_rows(rows, downloads.RETRY_DOWNLOADS_SQL, location)
        pages = [r.value for r in spark.read.text(f"{out}/pages").collect()]
        assert sorted(pages) == sorted({r.page_url for r in rows.collect()} - {None})


def test_moved_files_are_found_once(spark, medium, odd, scratch):
    for name, location in (("medium", medium), ("odd", odd)):
        out = os.path.join(scratch, name)
        assert_same_rows(media_folder.relink_moved_files(spark, location, out), media_folder.RELINK_MOVED_FILES_SQL, location)
        read_table(spark, location, "media_files").write.parquet(table_path(out, "media_files"))
        again = os.path.join(scratch, f"{name}-again")
        media_folder.relink_moved_files(spark, out, again)
        assert os.path.getsize(f"{again}/relinked/_SUCCESS") == 0 and spark.read.text(f"{again}/relinked").count() == 0


def test_moved_item_takes_its_path_into_the_playlist(spark, scratch):
    """Paths made up for the test: item 1's folder was renamed, item 2 is listed, item 3 has no file."""
    from reelhouse.sources.tables import write_catalog
    base, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_catalog({
        "videos": spark.createDataFrame([(1, "a", "VIDEOS/old/a.mp4", 1), (2, "b", "VIDEOS/x/b.mp4", 1), (3, "c", None, 1), (4, "a", None, 0)],
                                        "id long, video_id string, rel_path string, is_physical int"),
        "media_files": spark.createDataFrame([("VIDEOS/new/a.mp4", 0), ("VIDEOS/z/a.mp4", 5), ("VIDEOS/x/b.mp4", 5), ("VIDEOS/a/b.mp4", 5)],
                                             "rel_path string, length long"),
        "playlist_queue": spark.createDataFrame([(1, 1, "VIDEOS/old/a.mp4"), (2, 2, None)], "id long, video_id long, rel_path string"),
    }, base)
    rows = {r.id: r.rel_path for r in media_folder.relink_moved_files(spark, base, out).collect()}
    assert rows == {1: "VIDEOS/new/a.mp4", 2: "VIDEOS/x/b.mp4", 3: None, 4: None}
    assert {r.id: r.rel_path for r in read_table(spark, out, "playlist_queue").collect()} == {1: "VIDEOS/new/a.mp4", 2: None}
    assert [tuple(r) for r in spark.read.json(f"{out}/relinked").select("id", "old_path").collect()] == [(1, "VIDEOS/old/a.mp4")]
