"""Syncing a live folder with empty files and odd names."""

import json
import os

from pyspark.sql import functions as F

from reelhouse.operators import ingest, reports
from reelhouse.plans.media_folder import sync_media_folder
from reelhouse.sources.tables import read_table, write_catalog


def test_every_file_is_seen(spark, scratch):
    root, base, out = (os.path.join(scratch, name) for name in ("VIDEOS", "in", "out"))
    write_catalog({"videos": spark.createDataFrame([(1, "old", "VIDEOS/ana/old.mp4", "ana", 1), (2, "lost", "VIDEOS/ana/lost.mp4", "ana", 1)],
                                                   "id long, video_id string, rel_path string, account string, is_physical int"),
                   "accounts": spark.createDataFrame([(1, "ana")], "account_id long, username string")}, base)
    names = ["_under", ".dotted", "a b+c%20d", "\N{LATIN SMALL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE} #1", "ana"]
    for i, name in enumerate(names):
        os.makedirs(os.path.join(root, name, "deeper"))
        with open(os.path.join(root, name, f"v{i}.info.json"), "w") as file:
            json.dump({"id": f"v{i}", "uploader": name}, file)
        open(os.path.join(root, name, f"v{i}.mp4"), "w").close()
    for path, body in (("ana/old.mp4", b""), ("ana/bad.info.json", b"{\xff"), ("loose.txt", b"x"), ("ana/deeper/_x.part", b"xy")):
        with open(os.path.join(root, path), "wb") as file:
            file.write(body)
    videos = {r.video_id: r for r in sync_media_folder(spark, base, f"file://{root}", out).collect()}
    assert {v for v in videos} == {"old", "lost", *(f"v{i}" for i in range(5))}
    assert [videos[f"v{i}"].account for i in range(5)] == names
    listing = {r.rel_path: r.length for r in read_table(spark, out, "media_files").collect()}
    assert len(listing) == 14 and listing["VIDEOS/ana/old.mp4"] == 0 and listing["VIDEOS/ana/deeper/_x.part"] == 2
    assert spark.read.json(f"{out}/rejects").count() == 1 and read_table(spark, out, "accounts").count() == 5
    after = reports.mark_missing_files(read_table(spark, out, "videos"), read_table(spark, out, "media_files"))
    assert {r.video_id for r in after.collect() if r.is_physical == 0} == {"lost"}


def test_records_that_arrive_in_one_minute_are_numbered_in_many_parts(spark):
    arrived = spark.range(120).select("id", F.expr("timestamp_ntz'2024-05-01 10:00:00' + make_dt_interval(0, 0, 0, id / 2.0)").alias("ts"))
    buckets = [r.b for r in arrived.select("id", ingest._arrival_bucket(F.col("ts")).alias("b")).orderBy("id").collect()]
    assert buckets == sorted(buckets) and len(set(buckets)) == 60
