import pytest
from pyspark.sql import functions as F

from feeledger.plans import cities, satellite
from oracle import assert_same, duck


def test_city_master(spark, sf_dir):
    assert_same(cities.run_city_master(spark, sf_dir), duck(sf_dir, cities.CITY_MASTER_SQL), ignore=("city",))


def test_fee_lines(spark, sf_dir):
    assert_same(cities.run_fee_lines(spark, sf_dir), duck(sf_dir, cities.FEE_LINES_SQL))


@pytest.mark.parametrize("name,ignore", [
    ("satellite_cube", ("city", "mfr", "item_name")),
    ("satellite_daily", ()),
    ("satellite_coverage", ()),
    ("satellite_facility", ("facility_name",)),
    ("satellite_split", ()),
    ("satellite_rate_histogram", ()),
    ("satellite_sources", ()),
    ("city_month", ()),
    ("city_stats", ()),
    ("city_validation", ()),
    ("city_bands", ()),
    ("city_stats_period", ()),
    ("satellite_city_ranking", ()),
])
def test_rollup_matches_sql(spark, sf_dir, name, ignore):
    run = getattr(satellite, f"run_{name}")
    sql = getattr(satellite, f"{name.upper()}_SQL")
    assert_same(run(spark, sf_dir), duck(sf_dir, sql), ignore=ignore)


def test_coverage_flags_the_missing_day(spark, sf_dir):
    cov = satellite.run_satellite_coverage(spark, sf_dir)
    june = cov.where(F.col("month_date") == "2024-06-01").first()
    assert june.days == 29 and not june.complete


def test_city_month_approx_within_error(spark, sf_dir):
    exact = satellite.run_city_month(spark, sf_dir)
    est = satellite.run_city_month_approx(spark, sf_dir)
    cond = (exact.month_date == est.month_date) & exact.city_key.eqNullSafe(est.city_key)
    j = exact.join(est, cond, "full").toPandas()
    assert len(j) == exact.count()
    for e, x in (("outlets_est", "outlets"), ("mfrs_est", "mfrs"), ("items_est", "items")):
        err = (j[e] - j[x]).abs() / j[x]
        assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_daily_scopes_add_up(spark, sf_dir):
    d = satellite.run_satellite_daily(spark, sf_dir).toPandas()
    p = d.pivot(index="day", columns="scope", values="n_rows").fillna(0)
    assert (p["all"] == p.get("sat", 0) + p.get("off", 0)).all()


def test_ranking_period_and_paging(spark, sf_dir):
    m, lines = cities.load_master(spark, sf_dir), cities.load_lines(spark, sf_dir)
    full = satellite.satellite_city_ranking(m, lines, "2024-05", "2024-07", n=1000).toPandas()
    page = satellite.satellite_city_ranking(m, lines, "2024-05", "2024-07", n=3, offset=2).toPandas()
    assert list(page["rank"]) == [3, 4, 5]
    assert list(page["city_key"]) == list(full["city_key"].iloc[2:5])


def test_day_city_mfr_adds_up_to_trend(spark, sf_dir):
    lines = cities.load_lines(spark, sf_dir)
    g = satellite.satellite_day_city_mfr(lines).where("scope = 'sat'").groupBy("day").agg(F.sum("fee").alias("f"))
    t = satellite.satellite_trend(lines).select("day", "fee_sat")
    j = t.join(g, "day", "left").toPandas().fillna(0)
    assert ((j.fee_sat - j.f).abs() <= 0.01 * (1 + j.f.abs() / 1000)).all()
    dims = [satellite.dim_city(lines), satellite.dim_mfr(lines), satellite.dim_item(lines)]
    keys = ["city_key", "mfr_id", "variant_id"]
    for d, k in zip(dims, keys):
        assert d.count() == lines.select(k).distinct().count()
