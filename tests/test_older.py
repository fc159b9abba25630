import pytest

from feeledger.plans import older
from oracle import assert_same, duck


@pytest.mark.parametrize("name", ["o_sat_dist", "o_sat_city", "o_returns_item"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_older_tables_match_sql(spark, sf_dir, odd_dir, name, which):
    d = sf_dir if which == "sf" else odd_dir
    t = older.older_tables(spark, d)
    assert_same(t[name], duck(d, getattr(older, f"{name.upper()}_SQL")), atol=1e-6)


def test_long_form_keeps_every_measure(spark, sf_dir):
    t = older.older_tables(spark, sf_dir)
    lf = older.long_form({"o_sat_daily": t["o_sat_daily"]})
    assert lf.count() == t["o_sat_daily"].count() * 5
