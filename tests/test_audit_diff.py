import pytest
from pyspark.sql import functions as F
from feeledger.plans.export_diff import export_diff


def test_export_diff_lists_every_change(spark, scratch):
    schema = "contract_id string, contract_state string, kam_charges string, updated_at string"
    # Made-up exports: NULL, '' and 'NaN' differ, spaces count, and the older row of id 6 does not.
    old = [("1", "APPROVED", None, None), ("2", "DRAFT", "", None), ("3", "DRAFT", "5", None), ("4", "DRAFT", "NaN", None), ("5", "DRAFT", None, None), ("6", "DRAFT", "1", None)]
    new = [("2", "APPROVED", None, None), ("3", "DRAFT", "5 ", None), ("4", "DRAFT", "NaN", None), ("5", "DRAFT", None, None), ("6", "DRAFT", "1", None), ("6", "OLD", "1", None), ("7", None, None, None)]
    old, new = ([r[:3] + (f"2024-05-{'01' if r[1] == 'OLD' else '02'} 00:00:00",) for r in rows] for rows in (old, new))
    old, new = (spark.createDataFrame(rows, schema).withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz")) for rows in (old, new))
    got = {tuple(r) for r in export_diff(old, new, f"{scratch}/a").collect()}
    assert got == {("1", "removed", None, None, None), ("7", "added", None, None, None), ("2", "changed", "contract_state", "DRAFT", "APPROVED"),
                   ("2", "changed", "kam_charges", "", None), ("3", "changed", "kam_charges", "5", "5 ")}
    notes = {r.label: r.note for r in spark.read.parquet(f"{scratch}/a/notes").collect()}
    assert notes == {"ids": "1 ids were added, 1 removed, 2 changed, 3 stayed the same", "DRAFT to APPROVED": "1 ids"}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {tuple(r) for r in export_diff(new.select(*reversed(new.columns)), old, f"{scratch}/b").collect()}
    assert back == {(i, swap[s], c, b, a) for i, s, c, a, b in got}
    assert export_diff(old.drop("kam_charges"), old, f"{scratch}/c").count() == 4
