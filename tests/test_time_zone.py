import pytest

from feeledger.plans import ads, cities, recall, satellite
from feeledger.sources import read_table


@pytest.mark.parametrize("run", [
    ads.run_ads_keyword_daily, ads.run_campaign_dim, ads.run_ads_missing_days, satellite.run_satellite_coverage,
    recall.run_recall_month,
    lambda s, d: satellite.satellite_city_ranking(cities.load_master(s, d), cities.load_lines(s, d, "2024-05", "2024-06")),
])
def test_results_do_not_depend_on_session_time_zone(spark, sf_dir, run):
    base = run(spark, sf_dir).toPandas()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        other = run(spark, sf_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    cols = list(base.columns)
    a = base.sort_values(cols).reset_index(drop=True).astype(str)
    b = other.sort_values(cols).reset_index(drop=True).astype(str)
    assert a.equals(b)
