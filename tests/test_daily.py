import os

from reelhouse.plans import daily
from reelhouse.sources.tables import read_table


def test_daily_run_writes_a_consistent_catalog(spark, small, scratch):
    out = os.path.join(scratch, "run")
    health = {r.check_name: (r.severity, r.value) for r in daily.daily_curation_run(spark, small, out).collect()}
    assert health["schema"] == ("ok", 0)
    videos = read_table(spark, out, "videos")
    assert videos.select("id").distinct().count() == videos.count()
    playlist = read_table(spark, out, "playlist_queue")
    n = playlist.count()
    assert sorted(r.sort_order for r in playlist.collect()) == list(range(1, n + 1))
    lines = spark.read.text(os.path.join(out, "playlist.m3u")).count()
    assert lines == playlist.where("rel_path IS NOT NULL").count()
