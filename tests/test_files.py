import os

import pytest
from pyspark.sql import functions as F

from feeledger.plans.build import rebuild
from feeledger.sources.conform import read_by_keywords
from feeledger.sources.files import files_named, list_files, path_exists
from feeledger.sources.tables import find_table, read_table
from feeledger.sources.tolerant import read_tolerant, unreadable_notes, unreadable_parts


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_files_in_sub_folders_are_found_by_name(spark, tiny_dir, scratch, scheme):
    base = spark.read.parquet(f"{tiny_dir}/recall_parts.parquet").select("item_id", "prn_qty")
    os.makedirs(f"{scratch}/ads+50% 2024/May")
    for name, rows in {"ads+50% 2024/May/Keyword-Report.parquet": base.limit(3), "ads+50% 2024/keyword.parquet": base.limit(4).withColumn("more", F.lit(1)),
                       "other.parquet": base.limit(5)}.items():
        rows.toPandas().to_parquet(f"{scratch}/{name}")
    folder = scheme + scratch
    assert [os.path.basename(p) for p in files_named(spark, folder, ["KEYWORD"])] == ["Keyword-Report.parquet", "keyword.parquet"]
    both = read_by_keywords(spark, folder, ["keyword"])
    assert both.count() == 7 and both.where("more = 1").count() == 4
    assert read_by_keywords(spark, folder, ["keyword", "june"]) is None
    assert path_exists(spark, f"{folder}/other.parquet") and not path_exists(spark, f"{folder}/none.parquet")


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_dataset_is_a_file_or_a_folder_on_any_file_system(spark, tiny_dir, scratch, scheme):
    base = spark.read.parquet(f"{tiny_dir}/recall_parts.parquet")
    base.write.parquet(f"{scratch}/a/recall_parts/2024=old/part")
    base.write.parquet(f"{scratch}/b/recall_parts/2024-05")
    assert read_table(spark, f"{scheme}{scratch}/b/", "recall_parts").count() == base.count()
    assert "2024" in read_table(spark, f"{scheme}{scratch}/a", "recall_parts").columns
    assert find_table(spark, scheme + tiny_dir, "recall_parts").endswith(".parquet") and find_table(spark, scheme + scratch, "recall_parts") is None


def test_missing_dataset_leaves_a_note(spark, scratch):
    notes = rebuild(spark, f"file://{scratch}", f"{scratch}/out", "recall").collect()
    assert [(n.level, "recall_parts is missing" in n.note) for n in notes] == [("warning", True)]


def test_every_unreadable_part_has_a_reason(spark, tiny_dir, scratch):
    # Made-up damage: an empty file, text, a part that was cut off and one whose footer is overwritten.
    whole = open(f"{tiny_dir}/recall_parts.parquet", "rb").read()
    parts = {"good.parquet": whole, "nothing.parquet": b"", "text.parquet": b"no table at all", "cut.parquet": whole[:-100],
             "deep/footer.parquet": whole[:-200] + b"x" * 196 + b"PAR1"}
    os.makedirs(f"{scratch}/deep")
    for name, content in parts.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(content)
    bad = unreadable_parts(spark, [scratch])
    assert {os.path.relpath(r.path, scratch): r.reason for r in bad.collect()} == {
        "nothing.parquet": "the file is empty", "text.parquet": "it is no Parquet file, or was cut off",
        "cut.parquet": "it is no Parquet file, or was cut off", "deep/footer.parquet": "it has no rows, or its footer is damaged"}
    assert unreadable_notes("recall", bad).where("note LIKE '%left out: the file is empty'").count() == 1
    rows, left_out = read_tolerant(spark, [scratch])
    assert rows.count() == spark.read.parquet(f"{scratch}/good.parquet").count() and len(left_out) == 4
    assert list_files(spark, scratch).count() == 5
