import pytest
from pyspark.sql import functions as F

from reelhouse.functions import formats
from reelhouse.plans import feeds
from tests.support import assert_same_rows, duck_rows

CASES = [
    (feeds.feed_entries, feeds.FEED_ENTRIES_SQL),
    (feeds.entry_stream_urls, feeds.ENTRY_STREAM_URLS_SQL),
    (feeds.preferred_formats, feeds.PREFERRED_FORMATS_SQL),
    (feeds.unseen_entries, feeds.UNSEEN_ENTRIES_SQL),
    (feeds.discover_live_batch, feeds.DISCOVER_LIVE_BATCH_SQL),
    (feeds.fetch_plan, feeds.FETCH_PLAN_SQL),
    (feeds.skip_list, feeds.SKIP_LIST_SQL),
    (feeds.fetch_manifest, feeds.FETCH_MANIFEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("catalog", ["medium", "odd"])
def test_matches_reference_sql(spark, request, catalog, query, sql):
    location = request.getfixturevalue(catalog)
    assert_same_rows(query(spark, location), sql, location)


def test_stream_url_stops_at_first_format_with_both_codecs(spark):
    fmts = "array<struct<format_id:string,url:string,vcodec:string,acodec:string,ext:string>>"
    df = spark.createDataFrame(
        [(None, [("a", None, "h264", "aac", "mp4"), ("b", "u2", "h264", "aac", "mp4"),
                 ("c", "u3", "none", "aac", "m4a")]),
         ("", [("a", "", None, None, "mp4"), ("b", "u2", "h264", "aac", "mp4")]),
         ("own", []), (None, None)],
        f"url string, formats {fmts}")
    got = [r[0] for r in df.select(formats.stream_url(F.col("url"), F.col("formats"))).collect()]
    assert got == ["u3", "u2", "own", None]


def test_approx_distinct_ids_within_five_percent(spark, medium):
    got = {r.account: r for r in feeds.approx_distinct_feed_ids(spark, medium).collect()}
    exact = dict(duck_rows(f"""
        WITH {feeds._ENTRIES}
        SELECT account, count(DISTINCT video_id) FROM ent2 WHERE coalesce(video_id, '') <> '' GROUP BY account
    """, medium))
    assert set(got) >= set(exact)
    for account, n in exact.items():
        assert abs(got[account].approx_ids - n) <= 0.05 * n


def test_accounts_that_share_a_name(spark):
    from reelhouse.operators import feeds as ops
    from reelhouse.operators import roster
    accounts = spark.createDataFrame([(1, "ana", 1), (2, "ANA", 0), (3, "bob", 1), (4, "Bob ", 1)],
                                     "account_id long, username string, is_valid int")
    videos = spark.createDataFrame([(str(i), "Ana") for i in range(120)], "video_id string, account string")
    feeds = spark.createDataFrame([(n, None, f'{{"entries": [{{"id": "new-{n}"}}]}}') for n in ("ana", "bob")],
                                  "account string, fetched_at timestamp_ntz, body string")
    archive = spark.createDataFrame([], "value string")
    both_active = accounts.replace(0, 1, "is_valid")
    got = ops.fetch_manifest(feeds, both_active, videos, archive).collect()
    assert [(r.username, r.video_id) for r in got] == [("bob", "new-bob")]
    names = spark.createDataFrame([("ana",), ("BOB",)], "name string")
    got = {(r.name_key, r.outcome, r.account_id) for r in roster.validity_changes(accounts, names).collect()}
    assert got == {("ana", "UPDATE", 1), ("bob", "SKIP", 3)}
