import datetime as dt
import os

import pytest

from feeledger.plans import backfill, build
from feeledger.sinks import tables


def test_withdrawn_partitions_go(spark, scratch):
    tables.write_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, month string"), scratch, "t", ["month"])
    tables.write_table(spark.createDataFrame([(1, "a")], "x int, month string"), scratch, "t", ["month"])
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_backfill_remembers_sources_finished_before_a_stop(spark, scratch):
    day = dt.date(2024, 5, 3)
    good = spark.createDataFrame([(day, 1)], "day date, x int")
    bad = good.selectExpr("day", "raise_error('stopped') AS x")
    with pytest.raises(Exception, match="stopped"):
        backfill.backfill(spark, {"one": good, "two": bad}, scratch, day, days=3)
    log = backfill.backfill(spark, {"one": good, "two": good}, scratch, day, days=3).collect()
    assert {(r["source"], r["action"]) for r in log} == {("one", "skipped"), ("two", "written")}
    assert {r["action"] for r in backfill.backfill(spark, {"two": good}, scratch, day, days=3).collect()} == {"skipped"}


def test_headline_figures_do_not_sort_the_lines_by_month(spark, tiny_dir, scratch):
    build.headline_figures(spark, tiny_dir, scratch)
    assert not [p for p in os.listdir(f"{scratch}/fee_lines") if p.startswith("month_date=")]
