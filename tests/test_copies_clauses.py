import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feeledger.operators.copies import mark_copies
from feeledger.plans import  fee_copies
from feeledger.plans.cities import load_lines
from feeledger.plans.contract_import import import_contract_export
from feeledger.plans.contracts import DuplicateContracts
from feeledger.sources import read_table
from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_clean_fee_lines_match_sql_and_removed_rows_add_up(spark, sf_dir, odd_dir, scratch, which):
    d = sf_dir if which == "sf" else odd_dir
    fee = read_table(spark, d, "fee_actuals")
    clean = fee_copies.clean_fee_actuals(fee, scratch)
    assert_same(clean.select(*sorted(clean.columns)), duck(d, fee_copies.FEE_ACTUALS_CLEAN_SQL)[sorted(clean.columns)])
    removed = spark.read.parquet(f"{scratch}/fee_actuals_removed").toPandas()
    assert removed.copies.sum() + clean.count() == fee.count() == clean.toPandas().copies.sum()
    notes = spark.read.parquet(f"{scratch}/notes").toPandas()
    assert len(notes) == removed.insert_ds_ist.dt.strftime("%Y-%m").nunique()
    again = fee_copies.clean_fee_actuals(clean.drop("copies"), f"{scratch}/again")
    assert again.where("copies > 1").count() == 0 and again.drop("copies").exceptAll(clean.drop("copies")).count() == 0


def test_copies_of_usual_and_very_frequent_rows_are_marked_alike(spark):
    few = [("a", 1.0, "x"), ("a", 1.0, "x"), ("a", 1.0, "w-late"), ("a", 2.0, "x"), (None, None, "y"), (None, None, None),
           ("b", -0.0, "x-late"), ("b", 0.0, "y-late"), ("c", 5.0, None)]
    want = {("a", 1.0, "x", 2, 3, True), ("a", 1.0, "w-late", 1, 3, False), ("a", 2.0, "x", 1, 1, True),
            (None, None, None, 1, 2, True), (None, None, "y", 1, 2, False),
            ("b", 0.0, "x-late", 1, 2, True), ("b", 0.0, "y-late", 1, 2, False), ("c", 5.0, None, 1, 1, True)}
    other = [(f"n{i}", float(i), "x") for i in range(2000)]
    for rows, more in ((few, set()), (few + other, {(*r, 1, 1, True) for r in other}),
                       (few + other + 900 * [("hot", 1.0, "x")] + [("hot", 1.0, "v")],
                        {(*r, 1, 1, True) for r in other} | {("hot", 1.0, "v", 1, 901, True), ("hot", 1.0, "x", 900, 901, False)})):
        marked = mark_copies(spark.createDataFrame(rows, "name string, fee double, file string"), "file", F.contains("file", F.lit("late")))
        got = [tuple(r) for r in marked.collect()]
        assert len(got) == len(set(got)) and set(got) == want | more
        assert "-0.0" not in str(got)


def test_rows_move_once_to_be_marked(spark):
    lines = spark.range(5000).selectExpr("concat('line ', id) AS name", "id / 2 AS fee", "'x' AS file")
    plan = mark_copies(lines, "file", F.contains("file", F.lit("late")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_export_is_imported_as_written_or_not_at_all(spark, scratch):
    # A made-up export with awkward text.
    head = 'Payout_Frequency,"Damages/ Lost provision",contract_id,manufacturer_id,manufacturer,contract_state,complaints_penalty_enable1,updated_at'
    body = ['" monthly, then\n""yearly"" ",NaN,7,1001,"A, B",DRAFT,Yes,2024-05-01 10:00:00', ',"",8,1002,C,APPROVED,,']
    for name, lines in {"good": [head, *body], "repeated": [head, *body, body[1]], "nameless": [head.replace("contract_id", "number"), *body]}.items():
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("\n".join(lines))
    table = import_contract_export(spark, f"{scratch}/good.csv", scratch)
    a, b = table.orderBy("contract_id").collect()
    assert (a.payout_frequency, a.damages_lost_provision, a.manufacturer) == (' monthly, then\n"yearly" ', "NaN", "A, B")
    assert a.updated_at == dt.datetime(2024, 5, 1, 10) and b.payout_frequency is None and b.damages_lost_provision is None
    assert "complaints_penalty_enable1" not in table.columns and a.margin_comment is None
    with pytest.raises(DuplicateContracts, match="2 rows"):
        import_contract_export(spark, f"{scratch}/repeated.csv", scratch)
    assert spark.read.parquet(f"{scratch}/contract_master").count() == 2
    with pytest.raises(ValueError, match="contract_id"):
        import_contract_export(spark, f"{scratch}/nameless.csv", f"{scratch}/new")
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/new/contract_master")
