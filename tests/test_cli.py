import os

from reelhouse.__main__ import main
from reelhouse.sources.tables import read_table


def test_command_line_writes_a_query_result(spark, small, scratch):
    out = os.path.join(scratch, "counts")
    main(["account_counts", "--catalog", small, "--out", out])
    row = spark.read.parquet(out).first()
    assert row.total == read_table(spark, small, "accounts").count()
