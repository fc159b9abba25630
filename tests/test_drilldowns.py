import pytest
from pyspark.sql import functions as F

from feeledger.operators.ranking import number_rows
from feeledger.plans.cities import load_lines
from feeledger.plans.satellite import satellite_cube


def test_positions_run_through_all_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = number_rows(spark.range(5000).selectExpr("id", "id % 7 AS k"), [F.col("k").desc(), F.col("id").asc()]).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = rows.sort_values(["k", "id"], ascending=[False, True])
    assert want.pos.tolist() == list(range(1, 5001))
    assert number_rows(spark.range(0), [F.col("id")]).count() == 0
