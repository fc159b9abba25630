import datetime as dt

from pyspark.sql import functions as F

from feeledger.plans import backfill, star
from feeledger.sources import read_table


def _facts(spark, d):
    return star.natural_facts(read_table(spark, d, "order_lines"), read_table(spark, d, "ads_daily"))


def test_star_round_trip(spark, sf_dir):
    facts = _facts(spark, sf_dir)
    tables = star.encode_star(facts)
    assert tables["fact_sales"].count() == facts["fact_sales"].count()
    for name in star.FACT_KEYS:
        back = star.decode(tables, name).select(*facts[name].columns)
        assert back.exceptAll(facts[name]).count() == 0 and facts[name].exceptAll(back).count() == 0
    assert star.id_collisions(tables).count() == 0


def test_star_null_members_keep_apart(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), (None, None)], "x string, y string")
    ids = df.select(star.surrogate(["x", "y"]).alias("id")).distinct().count()
    assert ids == 3


def test_backfill_resumes(spark, sf_dir, scratch):
    sources = backfill.daily_sources(spark, sf_dir)
    end = backfill.latest_day(spark, sf_dir)
    out = scratch + "/bf"
    first = backfill.backfill(spark, sources, out, end - dt.timedelta(days=10), days=20).toPandas()
    assert set(first.action) == {"written"}
    done = backfill.finished(spark, out)
    second = backfill.backfill(spark, sources, out, end, days=30).toPandas()
    for _, r in second.iterrows():
        assert (r.action == "skipped") == (r.day.isoformat() in done.get(r.source, set()))
    sales = spark.read.parquet(out + "/sales")
    want = sources["sales"].where((F.col("day") >= end - dt.timedelta(days=29)) & (F.col("day") <= end))
    assert sales.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(sales.select(*want.columns)).count() == 0
    third = backfill.backfill(spark, sources, out, end, days=30).toPandas()
    assert set(third.action) <= {"skipped", "written"}
    assert backfill.pending(spark, out, ["sales"], backfill.window(end, 30)).count() == \
        (third[third.source == "sales"].action == "written").sum()
