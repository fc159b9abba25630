import pytest
from pyspark.sql import functions as F

from feeledger.plans import contracts, quality, recall, stores


def test_city_flags_laws(spark, sf_dir):
    f = stores.run_city_distance_flags(spark, sf_dir).toPandas()
    assert (~f["all_beyond"] | f["any_beyond"]).all() and (f["min_km"] <= f["max_km"]).all()


def test_grain_law(spark, sf_dir):
    r = quality.run_fee_grain_duplicates(spark, sf_dir).first()
    assert (r.extra_rows == 0) == (r.dup_grains == 0)


def test_section_rebuild_leaves_other_sections(spark, sf_dir, scratch):
    from feeledger.plans import build
    out = scratch + "/b"
    for s in ("cities", "contracts", "recall"):
        build.rebuild(spark, sf_dir, out, s)
    before = spark.read.parquet(out + "/_kpis").toPandas().sort_values(["section", "key"]).reset_index(drop=True)
    build.rebuild(spark, sf_dir, out, "recall")
    after = spark.read.parquet(out + "/_kpis").toPandas().sort_values(["section", "key"]).reset_index(drop=True)
    assert before.equals(after)
    assert set(after.section) == {"cities", "contracts", "recall"}


def test_missing_optional_dataset_is_a_note(spark, tiny_dir, scratch):
    import shutil
    from feeledger.plans import build
    data = scratch + "/in"
    import os
    os.makedirs(data)
    for t in ("fee_actuals", "sat_cities"):
        shutil.copy(f"{tiny_dir}/{t}.parquet", data)
    notes = build.rebuild(spark, data, scratch + "/out", "recall").collect()
    assert len(notes) == 1 and "recall_parts" in notes[0].note


def test_build_meta_orders_notes_first(spark, sf_dir, scratch):
    from feeledger.plans import build
    out = scratch + "/m"
    for s in ("cities", "recall"):
        build.rebuild(spark, sf_dir, out, s)
    from feeledger.sinks import write_table
    write_table(build.provenance(spark, sf_dir), out, "_provenance")
    m = build.meta(spark, out).toPandas()
    kinds = list(m.kind)
    assert kinds.index("kpi") > max(i for i, k in enumerate(kinds) if k.startswith("note:"))
    assert kinds[-1] == "file"


def test_recall_notes(spark, sf_dir):
    n = recall.recall_check_notes(recall.run_recall_checks(spark, sf_dir)).toPandas()
    assert {"fee identity", "off-schedule rates"} <= set(n.label)
    assert set(n.level) <= {"error", "warning", "info"}


def test_contract_rollups_against_pandas(spark, sf_dir):
    import pandas as pd
    pdf = pd.read_parquet(f"{sf_dir}/contract_master.parquet")
    def yes(s):
        return s.fillna("").str.strip().str.upper() == "YES"
    cl = contracts.run_contract_clauses(spark, sf_dir).toPandas().set_index("clause")
    for key, *_ in contracts.CLAUSES:
        if key in pdf.columns:
            assert cl.loc[key, "enabled"] == yes(pdf[key]).sum()
            assert cl.loc[key, "contracts"] == len(pdf)
    dims = contracts.run_contract_dims(spark, sf_dir).toPandas()
    for dim in dims.dim.unique():
        assert dims[dims.dim == dim].contracts.sum() == len(pdf)
    terms = contracts.run_contract_terms(spark, sf_dir).toPandas()
    num = pd.to_numeric(pdf["rtv_days"].str.strip(), errors="coerce")
    num = num[pdf["rtv_days"].str.strip().str.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", na=False)]
    assert terms[terms.term == "rtv_days"].contracts.sum() == num.notna().sum()


def test_contract_load_keeps_missing_optional_columns(spark, sf_dir):
    from feeledger.sources import read_table
    raw = read_table(spark, sf_dir, "contract_master").drop("po_clubbing", "clause_comments")
    out = contracts.contract_load(raw)
    assert out.columns[-1] == "mfr_key" and "po_clubbing" in out.columns
    assert out.where(F.col("po_clubbing").isNotNull()).count() == 0
    notes = contracts.missing_clause_notes(raw).toPandas()
    assert any("po_clubbing" in n for n in notes.note)
