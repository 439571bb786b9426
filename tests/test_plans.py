"""Plan checks: queries stay in the JVM and push their filters into the scan."""

import pytest

from reelhouse.plans import browse, decisions, feeds, quality, queues, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [
    queues.build_playlist, queues.build_review_queue, queues.build_playlist_by_config,
    reports.video_stats, reports.video_counts, reports.reconcile_files,
    
    decisions.apply_decision_log, decisions.next_in_queue, decisions.picked_items,
    
    feeds.discover_live_batch, feeds.fetch_manifest, feeds.approx_distinct_feed_ids,
    quality.constraint_violations, browse.shuffle_sample, browse.predict_rating,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, small, query):
    plan = _plan(query(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_browse_filters_reach_the_scan(spark, small):
    df = browse.browse_items(spark, small)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(is_physical,1)" in plan
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "description" not in read_schema and "status" in read_schema


def test_playlist_limits_each_account_before_the_shuffle(spark, small):
    from pyspark.sql import functions as F, Window

    from reelhouse.operators.queues import _active_items, playlist_predicate
    from reelhouse.plans.queues import load_playlist_config
    from reelhouse.sources.tables import read_table

    cfg = load_playlist_config(spark, small)
    videos = read_table(spark, small, "videos")
    items = videos.where((F.col("is_physical") == 1) & playlist_predicate(F.col("status"), cfg.columns()))
    items = _active_items(items.select("id", "account", "rel_path"), read_table(spark, small, "accounts"))
    ranked = items.withColumn("round", F.row_number().over(Window.partitionBy("account_id").orderBy("id")))
    plan = _plan(ranked.where(F.col("round") <= cfg.cap))
    assert "WindowGroupLimit" in plan
