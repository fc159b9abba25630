import datetime as dt

import pytest
from pyspark.sql import functions as F

from feeledger.plans.cities import fee_lines_wide, load_master
from feeledger.plans.cube_refresh import read_cube, refresh_cube
from feeledger.plans.satellite import satellite_cube
from feeledger.sources import read_table

MEASURES = ["month_date", "city_key", "mfr_id", "variant_id", "fee", "net_qty", "qty_sold", "qty_returned", "n_rows"]


def _same_cube(got, want):
    a, b = ({tuple(r)[:4]: tuple(r)[4:] for r in df.select(MEASURES).collect()} for df in (got, want))
    assert a.keys() == b.keys() and len(a)
    assert all(x == pytest.approx(b[k], abs=0.011) for k, x in a.items())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_late_files_rebuild_only_their_months(spark, sf_dir, odd_dir, scratch, which):
    d = sf_dir if which == "sf" else odd_dir
    fee, master = read_table(spark, d, "fee_actuals"), load_master(spark, d)
    month = F.trunc("insert_ds_ist", "month")
    newest = fee.agg(F.max(month)).first()[0]
    # Without the files of the last month's last day and of one other file, as if they came late.
    late = fee.where(month == newest).agg(F.max("src_file")).first()[0]
    first = fee.where((F.col("src_file") != late) | (month != newest))
    refresh_cube(first, master, scratch)
    _same_cube(read_cube(spark, scratch), satellite_cube(fee_lines_wide(first, master)))

    changes = refresh_cube(fee, master, scratch).toPandas()
    _same_cube(read_cube(spark, scratch), satellite_cube(fee_lines_wide(fee, master)))
    assert set(changes.month_date) == {newest}
    versions = spark.read.parquet(f"{scratch}/cube").groupBy("version").agg(F.collect_set("month_date").alias("m")).orderBy("version").collect()
    assert len(versions) == 2 and versions[1].m == [newest]
    now, before = (df.where(month == newest).toPandas().groupby("manufacturer_id_x").sat_fee_applicable.agg(["sum", "size"]) for df in (fee, first))
    for r in changes.itertuples():
        old = tuple(before.loc[r.mfr_id]) if r.mfr_id in before.index else (0, 0)
        assert (r.fee, r.n_rows) == pytest.approx(tuple(now.loc[r.mfr_id]), abs=0.011)
        assert (r.fee_before, r.rows_before) == pytest.approx(old, abs=0.011) and r.change == pytest.approx(r.fee - r.fee_before, abs=0.011)
    assert len(changes) == len(now)
    notes = spark.read.parquet(f"{scratch}/notes").where("version LIKE 'v00000002%'").collect()
    assert [n.label for n in notes] == [f"{newest:%Y-%m}"] and late in notes[0].note

    assert refresh_cube(fee, master, scratch).count() == 0
    assert spark.read.parquet(f"{scratch}/files").select("version").distinct().count() == 2


def test_month_that_lost_its_files_leaves_the_cube(spark, tiny_dir, scratch):
    fee, master = read_table(spark, tiny_dir, "fee_actuals"), load_master(spark, tiny_dir)
    gone = fee.agg(F.min(F.trunc("insert_ds_ist", "month"))).first()[0]
    refresh_cube(fee, master, scratch)
    rest = fee.where(F.trunc("insert_ds_ist", "month") != F.lit(gone))
    changes = refresh_cube(rest, master, scratch).toPandas()
    assert set(changes.month_date) == {gone} and (changes.fee == 0).all() and (changes.n_rows == 0).all() and (changes.rows_before > 0).all()
    _same_cube(read_cube(spark, scratch), satellite_cube(fee_lines_wide(rest, master)))
    assert refresh_cube(rest, master, scratch).count() == 0


def test_interrupted_refresh_leaves_the_stored_cube(spark, tiny_dir, scratch):
    fee, master = read_table(spark, tiny_dir, "fee_actuals"), load_master(spark, tiny_dir)
    refresh_cube(fee, master, scratch)
    before = read_cube(spark, scratch).count()
    # A version without its list of files was never finished.
    read_cube(spark, scratch).drop("month_date").write.parquet(f"{scratch}/cube/version=v00000002-unfinished/month_date={dt.date(2024, 5, 1)}")
    assert read_cube(spark, scratch).count() == before
