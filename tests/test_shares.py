import pytest

from feeledger.plans import shares
from oracle import assert_same, duck


@pytest.mark.parametrize("name", ["brand_market_share", "keyword_share_of_voice"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_shares_match_sql_and_add_up(spark, sf_dir, odd_dir, which, name):
    d = sf_dir if which == "sf" else odd_dir
    got = getattr(shares, f"run_{name}")(spark, d)
    assert_same(got, duck(d, getattr(shares, f"{name.upper()}_SQL")))
    group, share = (["month_date", "city", "l2"], "share") if name == "brand_market_share" else (["week_start", "keyword"], "share_impressions")
    total = got.toPandas().groupby(group, dropna=False)[share].sum(min_count=1).dropna()
    assert len(total) and (total - 100).abs().max() < 1e-6
