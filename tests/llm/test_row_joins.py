"""Choosing and repeating rows leaves the texts where they are."""

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.mixing import repeat_documents
from reelhouse.llm.near_duplicates import keep_one_per_group


@pytest.mark.parametrize("step", [repeat_documents, keep_one_per_group], ids=lambda step: step.__name__)
def test_texts_are_not_shuffled_to_their_row_numbers(spark, step):
    # Made-up texts, all different.
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.sha2(F.col("id").cast("string"), 256), "id").alias("text"),
                                      F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        rows = step(docs)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        texts = {r.text for r in rows.select("text").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert len(texts) == 20_000 if step is keep_one_per_group else 0 < len(texts) <= 20_000
