import os

import pytest
from pyspark.sql import functions as F

from feeledger.plans import checks
from feeledger.sinks import exports
from feeledger.sources.contract_export import read_contract_export
from feeledger.sources.tolerant import read_tolerant
from oracle import assert_same, duck


@pytest.mark.parametrize("name", ["campaign_type_probe", "taxonomy_alignment"])
def test_checks_match_sql(spark, sf_dir, name):
    assert_same(getattr(checks, f"run_{name}")(spark, sf_dir), duck(sf_dir, getattr(checks, f"{name.upper()}_SQL")))


def test_probes_run(spark, sf_dir):
    p = checks.run_fan_out_probes(spark, sf_dir).toPandas()
    assert set(p.probe) == {"manufacturers per item", "manufacturers per contract", "payments per invoice"}
    d = checks.run_recall_drift(spark, sf_dir).first()
    assert 0 <= d.chargeable_share <= 1
    a = checks.run_clause_value_audit(spark, sf_dir)
    assert a.where("non_numeric AND question_id = 'kam_monthly_charge_rs' AND value = 'Rs 1,500'").count() <= 1


def test_contract_csv_round_trip(spark, sf_dir, scratch):
    # Export the contract table as CSV with a byte-order mark in the header, read it back.
    cm = spark.read.parquet(f"{sf_dir}/contract_master.parquet")
    path = os.path.join(scratch, "contracts.csv")
    pdf = cm.toPandas()
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿")
        pdf.to_csv(fh, index=False, date_format="%Y-%m-%d %H:%M:%S")
    back = read_contract_export(spark, path)
    assert back.count() == cm.count()
    assert back.schema["execution_date"].dataType.typeName() == "timestamp_ntz"
    j = back.select("contract_id", "execution_date").join(cm.select("contract_id", F.col("execution_date").alias("e")),
                                                           "contract_id")
    assert j.where(F.col("execution_date") != F.col("e")).count() == 0
    assert "margin_comment" in back.columns


def test_tolerant_read_skips_broken_part(spark, tiny_dir, scratch):
    good = os.path.join(tiny_dir, "recall_parts.parquet")
    broken = os.path.join(scratch, "broken.parquet")
    with open(broken, "wb") as fh:
        fh.write(b"not a parquet file")  # made-up corrupt part for the test
    df, bad = read_tolerant(spark, [good, broken])
    assert bad == [broken] and df.count() == spark.read.parquet(good).count()


def test_exports(spark, sf_dir, scratch):
    from feeledger.plans.defects import load_defect_lines
    lines = load_defect_lines(spark, sf_dir)
    p = exports.export_between(lines, "day", "2024-05-01", "2024-05-31", os.path.join(scratch, "may"))
    back = spark.read.option("header", True).csv(p)
    assert back.count() == lines.where(F.col("day").between("2024-05-01", "2024-05-31")).count()
    b = exports.export_bounds({"defects": (lines, "day")}).first()
    assert str(b.first_day) == "2024-04-01"


def test_profiles_and_shares(spark, odd_dir):
    import pandas as pd
    df = spark.read.parquet(f"{odd_dir}/complaint_returns.parquet")
    pdf = pd.read_parquet(f"{odd_dir}/complaint_returns.parquet")
    nulls = {r.column: r.nulls for r in checks.null_profile(df).collect()}
    assert nulls == {c: int(pdf[c].isna().sum()) for c in pdf.columns}
    prof = {r.column: r for r in checks.numeric_profile(df).collect()}
    assert prof["gmv"]["count"] == pdf.gmv.notna().sum() and abs(prof["gmv"]["max"] - pdf.gmv.max()) < 1e-9
    s = checks.shares(df.groupBy("complaint_type").agg(F.sum("penalty").alias("p")), "p").toPandas()
    assert abs(s.pct.sum() - 100) < 0.1 * len(s)


def test_older_options(spark, sf_dir):
    from feeledger.plans import older
    o = older.older_filter_options(older.older_tables(spark, sf_dir)).toPandas()
    assert set(o.option) == {"city", "manufacturer", "complaint_type"}
    assert (o.groupby("option")["rank"].max() <= 200).all()


def test_read_table_layouts(spark, tiny_dir, scratch):
    from feeledger.sources import read_table
    base = spark.read.parquet(f"{tiny_dir}/recall_parts.parquet")
    # month sub-folders of part files, and a key=value partitioned folder
    base.where("duration < '2024-06-01'").write.parquet(f"{scratch}/a/recall_parts/2024-05")
    base.where("duration >= '2024-06-01' OR duration IS NULL").write.parquet(f"{scratch}/a/recall_parts/2024-06")
    assert read_table(spark, f"{scratch}/a", "recall_parts").count() == base.count()
    base.withColumn("m", F.date_format("duration", "yyyy-MM")).write.partitionBy("m").parquet(
        f"{scratch}/b/recall_parts")
    back = read_table(spark, f"{scratch}/b", "recall_parts")
    assert "m" in back.columns and back.count() == base.count()


@pytest.mark.parametrize("name", ["recall_drift", "fan_out_probes"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_probes_match_sql(spark, sf_dir, odd_dir, name, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(getattr(checks, f"run_{name}")(spark, d), duck(d, getattr(checks, f"{name.upper()}_SQL")))
