import pytest
from pyspark.sql import functions as F

from reelhouse.operators import ingest as ops
from reelhouse.sources.tables import read_table


def test_rejects_carry_one_reason(spark):
    # Made-up sidecar bodies for the test, including a truncated one.
    rows = [("a", '{"id": "1", "uploader": "x"}'), ("b", '{"id": "2", "uploader": "", "uploader_id": "9"}'),
            ("c", '{"id": "", "uploader": "x"}'), ("d", '{"id": "3", "uploader": ""}'),
            ("e", '{"id": "4", "upl'), ("f", "[1, 2]")]
    df = spark.createDataFrame([(p, None, b) for p, b in rows],
                               "file_path string, modified_at timestamp_ntz, body string")
    got = {r.file_path: r.reason for r in ops.sidecar_rejects(df).collect()}
    assert got == {"c": "no_id", "d": "no_uploader", "e": "bad_json", "f": "bad_json"}
    norm = {r.file_path: r.account for r in ops.normalize_sidecars(df).collect()}
    assert norm == {"a": "x", "b": "9"}


def test_duration_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", '{"id": "1", "uploader": "x", "duration": 12.5}'),
         ("b", '{"id": "2", "uploader": "x", "duration": 12.49, "upload_date": "20250230"}')],
        "file_path string, body string").withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.file_path: (r.duration, r.upload_date) for r in ops.normalize_sidecars(df).collect()}
    assert got == {"a": (13, None), "b": (12, None)}


def test_alias_groups_on_a_long_chain(spark):
    from reelhouse.operators import aliases

    # A made-up chain of renames: u0 - i0 - u1 - i1 - ... - u30.
    n = 30
    nodes = [(f"0u{i:02d}",) for i in range(n + 1)] + [(f"1i{i:02d}",) for i in range(n)] + [("1lonely",)]
    edges = [(f"0u{i:02d}", f"1i{i:02d}") for i in range(n)] + [(f"0u{i + 1:02d}", f"1i{i:02d}") for i in range(n)]
    labels = aliases.connected_labels(spark.createDataFrame(nodes, "node string"),
                                      spark.createDataFrame(edges, "a string, b string"))
    got = {r.node: r.label for r in labels.collect()}
    assert all(v == "0u00" for k, v in got.items() if k != "1lonely")
    assert got["1lonely"] == "1lonely"


def test_planned_summary_equals_summary_of_the_merge(spark, odd):
    videos = read_table(spark, odd, "videos")
    records = ops.normalize_sidecars(read_table(spark, odd, "sidecars"), keep_body=True)
    merged = ops.upsert_videos(videos, records)
    assert ops.planned_summary(videos, records).collect() == ops.ingest_summary(videos, merged).collect()


def test_odd_values_and_bodies(spark):
    # Made-up sidecar bodies for the test, deliberately malformed or with values of the wrong type.
    bodies = {
        "text": '{"id": 7, "uploader": "x", "duration": "12", "width": "640"}',
        "flag": '{"id": "1", "uploader": "x", "width": true, "view_count": {"n": 1}}',
        "huge": '{"id": "1", "uploader": "x", "duration": 1e12, "view_count": 1e30}',
        "spaced": ' {"id": "1", "uploader": "x", "height": 1080.0}\n',
        "junk": '{"id": "1", "uploader": "x"} junk', "two": '{"id": "1", "uploader": "x"}{"id": "2"}',
        "pair": '{"id": "1", "uploader": "x"},{"id": "2"}', "closed": '{"id": "1", "uploader": "x"}] {}',
        "null": "null", "empty": "", "none": None, "text only": '"x"'}
    df = spark.createDataFrame([(k, None, b) for k, b in bodies.items()],
                               "file_path string, modified_at timestamp_ntz, body string")
    got = {r.file_path: (r.video_id, r.duration, r.width, r.height, r.view_count) for r in ops.normalize_sidecars(df).collect()}
    assert got == {"text": ("7", 12, 640, 0, 0), "flag": ("1", 0, 0, 0, 0), "huge": ("1", 0, 0, 0, 0), "spaced": ("1", 0, 0, 1080, 0)}
    assert {(r.file_path, r.reason) for r in ops.sidecar_rejects(df).collect()} == {(k, "bad_json") for k in bodies.keys() - got.keys()}
