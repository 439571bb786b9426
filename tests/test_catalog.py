import math

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import browse as browse_ops
from reelhouse.operators import predict
from reelhouse.plans import browse, quality, ratings, roster
from reelhouse.sources.tables import read_table, write_catalog
from tests.support import assert_same_rows, duck_rows

CASES = [
    (ratings.apply_ratings, ratings.APPLY_RATINGS_SQL),
    (ratings.rating_outcomes, ratings.RATING_OUTCOMES_SQL),
    (roster.roster_names, roster.ROSTER_NAMES_SQL),
    (roster.set_account_validity, roster.SET_ACCOUNT_VALIDITY_SQL),
    (roster.sync_roster, roster.SYNC_ROSTER_SQL),
    (quality.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (browse.browse_items, browse.BROWSE_ITEMS_SQL),
    (browse.shuffle_sample, browse.SHUFFLE_SAMPLE_SQL),
    (browse.item_links, browse.ITEM_LINKS_SQL),
    (browse.item_labels, browse.ITEM_LABELS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("catalog", ["medium", "odd"])
def test_matches_reference_sql(spark, request, catalog, query, sql):
    location = request.getfixturevalue(catalog)
    assert_same_rows(query(spark, location), sql, location)


def test_audit_of_sample_catalog(spark, medium):
    assert_same_rows(quality.audit_tables(spark, medium), quality.AUDIT_TABLES_SQL, medium)


def test_audit_reports_absent_tables(spark, medium, scratch):
    write_catalog({"accounts": read_table(spark, medium, "accounts")}, f"{scratch}/part")
    got = {r.table_name: r.ok for r in quality.audit_tables(spark, f"{scratch}/part").collect()}
    assert got.pop("accounts") and not any(got.values())


def test_health_report_flags_schema_and_counts(spark, medium):
    got = {r.check_name: (r.severity, r.value) for r in quality.health_report(spark, medium).collect()}
    assert set(got) == {"active_accounts", "total_videos", "missing_files", "review_queue",
                        "playlist_queue", "schema"}
    assert got["schema"] == ("ok", 0)
    n = duck_rows("SELECT count(*) FROM videos", medium)[0][0]
    assert got["total_videos"] == ("ok", n)
    q = duck_rows("SELECT count(*) FROM presort_queue", medium)[0][0]
    assert got["review_queue"] == ("ok" if q > 0 else "warn", q)


def test_health_report_warns_on_empty_queues(spark, medium, scratch):
    from reelhouse.operators import quality as ops
    from reelhouse.operators.reports import file_totals, video_counts

    videos = read_table(spark, medium, "videos")
    accounts = read_table(spark, medium, "accounts")
    empty_pre = read_table(spark, medium, "presort_queue").limit(0)
    empty_pl = read_table(spark, medium, "playlist_queue").limit(0)
    audit = quality.audit_tables(spark, medium)
    got = {r.check_name: (r.severity, r.value) for r in ops.health_report(
        accounts, videos, empty_pre, empty_pl, file_totals(videos, read_table(spark, medium, "media_files")),
        audit).collect()}
    pending_valid = video_counts(videos, accounts).first().pending_valid
    assert got["review_queue"] == ("warn" if pending_valid > 0 else "ok", 0)
    assert got["playlist_queue"][0] == "warn"


def test_roster_cleaning_examples(spark):
    # Made-up roster lines for the test.
    lines = spark.createDataFrame([("[2026-01-01] ana",), ("[a] x [b] ben",), ("  cy  ",), ("# note",), ("",),
                                   ("\tDee\t  Two ",)], "value string")
    got = [r.name for r in roster.roster.roster_names(lines).collect()]
    assert got == ["ana", "ben", "cy", "Dee Two"]


def test_browse_status_list_parsing():
    assert browse_ops.status_list("all") == []
    assert browse_ops.status_list(" gut , ,e3") == ["gut", "e3"]
    assert browse_ops.status_list(",") == []


def test_duration_quantiles_within_one_percent_rank(spark, medium):
    got = {r.status: r for r in browse.duration_quantiles(spark, medium).collect()}
    rows = duck_rows("SELECT status, list(duration ORDER BY duration) FROM videos "
                     "WHERE is_physical = 1 AND duration > 0 AND status IS NOT NULL GROUP BY status", medium)
    assert set(got) == {s for s, _ in rows}
    for status, values in rows:
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        assert got[status].n == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = set(values[max(0, target - 1 - tol): target + tol])
            assert getattr(got[status], name) in allowed


def test_prediction_beats_majority_on_held_out_rows(spark, medium):
    videos = read_table(spark, medium, "videos")
    labelled = videos.where(F.col("status").isin(*predict.LABELS))
    train = labelled.where(F.col("id") % 2 == 0)
    test = labelled.where(F.col("id") % 2 == 1)
    scored = predict.train_and_score(train, test.withColumnRenamed("status", "truth")
                                     .withColumn("status", F.lit(None).cast("string")))
    acc = scored.agg(F.avg((F.col("predicted") == F.col("truth")).cast("double"))).first()[0]
    majority = test.groupBy("status").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority
    probs = scored.agg(F.min("p_positive"), F.max("p_positive")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_own_rating_changes_no_feature(spark, medium):
    labelled = read_table(spark, medium, "videos").where(F.col("status").isin(*predict.LABELS))
    one = labelled.agg(F.min("id")).first()[0]

    def features(items):
        rows = predict.with_features(items, predict.visible_counts(items), predict.own_fold(), ["id"])
        return rows.where(F.col("id") == one).collect()

    for status in predict.LABELS:
        changed = labelled.withColumn("status", F.when(F.col("id") == one, F.lit(status)).otherwise(F.col("status")))
        assert features(changed) == features(labelled)


def test_predict_rating_covers_pending_items(spark, medium):
    got = browse.predict_rating(spark, medium)
    n = duck_rows("SELECT count(*) FROM videos WHERE status = 'pending'", medium)[0][0]
    assert got.count() == n
    assert got.where(~F.col("predicted").isin(*predict.LABELS)).count() == 0
