import json
import os

from pyspark.sql import functions as F

from reelhouse.operators import ingest
from reelhouse.sources import files, text
from reelhouse.sources.exports import write_m3u
from reelhouse.sources.tables import read_table, write_table


def test_sidecar_files_feed_the_ingest(spark, scratch):
    root = os.path.join(scratch, "VIDEOS")
    # Made-up sidecar files for the test, one in a folder starting with "_".
    for account, vid in (("ana", "101"), ("_ben", "202"), ("c d+e%20", "303")):
        os.makedirs(os.path.join(root, account), exist_ok=True)
        with open(os.path.join(root, account, f"{vid}.info.json"), "w") as fh:
            json.dump({"id": vid, "uploader": account, "duration": 3.5, "upload_date": "20250101"}, fh)
        with open(os.path.join(root, account, f"{vid}.mp4"), "wb") as fh:
            fh.write(b"\0" * 10)
    raw = files.read_sidecar_files(spark, root)
    got = {r.video_id: (r.account, r.duration) for r in ingest.normalize_sidecars(raw).collect()}
    assert got == {"101": ("ana", 4), "202": ("_ben", 4), "303": ("c d+e%20", 4)}
    assert f"{root}/c d+e%20/303.info.json" in {r.file_path for r in raw.collect()}
    for address in (root, f"file://{root}"):
        listing = {r.rel_path: r.length for r in files.scan_files(spark, address).collect()}
        assert listing["VIDEOS/ana/101.mp4"] == listing["VIDEOS/c d+e%20/303.mp4"] == 10
        assert "VIDEOS/_ben/202.info.json" in listing


def test_roster_and_archive_files(spark, scratch):
    roster = os.path.join(scratch, "roster.txt")
    with open(roster, "w") as fh:
        fh.write("[x] ana\n# comment\n\n  Ben  \n")
    assert [r.name for r in text.read_roster(spark, roster).collect()] == ["ana", "Ben"]
    archive = os.path.join(scratch, "archive.txt")
    assert text.read_archive(spark, archive).count() == 0
    with open(archive, "w") as fh:
        fh.write("tiktok 123\r\nyoutube 9\n")
    got = {(r.extractor, r.video_id) for r in text.read_archive(spark, archive).collect()}
    assert got == {("tiktok", "123"), ("youtube", "9")}


def test_m3u_round_trip(spark, small, scratch):
    videos = read_table(spark, small, "videos").select("id", "rel_path")
    out = os.path.join(scratch, "list.m3u")
    write_m3u(videos, "id", out)
    lines = [r.value for r in spark.read.text(out).collect()]
    want = [r.rel_path for r in videos.where(F.col("rel_path").isNotNull()).orderBy("id").collect()]
    assert lines == want


def test_table_round_trip(spark, small, scratch):
    accounts = read_table(spark, small, "accounts")
    write_table(accounts, scratch, "accounts")
    again = read_table(spark, scratch, "accounts")
    assert again.exceptAll(accounts).count() == 0 and accounts.exceptAll(again).count() == 0


def test_feed_files_and_catalog_defaults(spark, scratch):
    from reelhouse.operators.feeds import typed_entries
    from reelhouse.sources.tables import write_catalog

    root = os.path.join(scratch, "feeds")
    os.makedirs(root)
    # A made-up saved listing for the test.
    with open(os.path.join(root, "ana.json"), "w") as fh:
        json.dump({"id": "ana", "uploader": "ana", "entries": [None, {"id": "5", "url": "u"}]}, fh)
    rows = typed_entries(files.read_feed_files(spark, root)).collect()
    assert [(r.account, r.entry_pos, r.video_id) for r in rows] == [("ana", 2, "5")]
    write_catalog({"videos": spark.createDataFrame([(1, "x")], "id long, video_id string")}, scratch)
    row = read_table(spark, scratch, "videos").first()
    assert (row.status, row.is_physical, row.duration, row.rel_path) == ("pending", 1, 0, None)
