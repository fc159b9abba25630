import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from feeledger.operators.components import components
from feeledger.plans import  storage_fee, vendor_groups
from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_vendor_groups_match_sql(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(vendor_groups.run_vendor_groups(spark, d), duck(d, vendor_groups.VENDOR_GROUPS_SQL))


def test_long_chains_and_large_stars_are_one_component_each(spark):
    names = [f"n{i * 7919 % 1000:04d}" for i in range(1000)]
    chain = list(zip(names[:600], names[1:600]))
    star = [(names[600], n) for n in names[601:]]
    odd = [("z", "z"), ("z", None), (names[3], names[4])]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain + star + odd, "x string, y string"), "x", "y").collect()}
    for group in (names[:600], names[600:]):
        assert {found.get(n, n) for n in group} == {min(group)}
    assert len(found) == 998
    assert components(spark.createDataFrame([], "x string, y string"), "x", "y").count() == 0


def _late_units(receipts, sales, start_day, last_day):
    """Plain simulation: a list of batches, oldest first, from which every day's sales are taken."""
    batches, late, days = [], 0, sorted({*receipts, *sales, *(d + dt.timedelta(start_day) for d in receipts)})
    for day in days:
        if receipts.get(day):
            batches.append([day, receipts[day]])
        asked = sales.get(day, 0)
        for b in batches:
            taken = min(b[1], asked)
            b[1], asked = b[1] - taken, asked - taken
        late += sum(left for d, left in batches if d + dt.timedelta(start_day) == day and day <= last_day)
    return late


def _check_storage(po, orders, terms, got):
    last_day = orders.created_at.max().date()
    receipts, sales = defaultdict(lambda: defaultdict(float)), defaultdict(lambda: defaultdict(float))
    for r in po.itertuples():
        receipts[r.manufacturer_id, r.item_id][r.expiry_date.date()] += max(0, 0 if pd.isna(r.grn_qty) else r.grn_qty)
    once = orders.drop_duplicates(["order_id", "line_no"])
    for r in once[once.invoice_type_id.isin([1, 19]) & (once.order_status == "DELIVERED")].itertuples():
        sales[r.manufacturer_id, r.product_id][r.created_at.date()] += max(0, r.qty)
    want = {(m, i, t.row_no): (sum(days.values()), _late_units(days, sales[m, i], int(t.start_day), last_day), t.rate_lt_1_cuft)
            for (m, i), days in receipts.items() for t in terms[terms.mfr_id == m].itertuples()}
    assert {(r.mfr_id, r.item_id, r.row_no) for r in got.itertuples()} == set(want) and len(got) == len(want)
    for r in got.itertuples():
        received, late, rate = want[r.mfr_id, r.item_id, r.row_no]
        assert (r.received, r.late_units) == (received, late)
        assert pd.isna(r.fee) if pd.isna(rate) else r.fee == pytest.approx(late * rate, abs=0.006)


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_storage_fee_equals_a_simulation(spark, data_root, which):
    d = f"{data_root}/{which}"
    got = storage_fee.run_storage_fee(spark, d).toPandas()
    _check_storage(pd.read_parquet(f"{d}/po_lines.parquet"), pd.read_parquet(f"{d}/order_lines.parquet"), duck(d, storage_fee.NEWEST_STORAGE_TERMS_SQL), got)


def test_sales_take_the_oldest_units_and_nothing_from_later_receipts(spark):
    day = [dt.datetime(2024, 5, 1) + dt.timedelta(i) for i in range(40)]
    po = [("m", "a", day[2], 10.0), ("m", "a", day[5], 4.0), ("m", "a", day[5], -3.0), ("m", "b", day[0], None), ("m", "a", day[35], 9.0)]
    # Three units asked for before anything came, more than the stock on day 4, and a repeated line.
    sold = [(1, day[0], 3.0), (2, day[3], 2.0), (3, day[4], 20.0), (4, day[8], 1.0), (4, day[8], 1.0), (5, day[39], 1.0)]
    orders = [(n, 1, 1, "DELIVERED", "m", "a", when, q) for n, when, q in sold]
    terms = [("m", 7, 1, 1.0, 2.5), ("m", 7, 2, 10.0, None), ("m", 6, 1, 0.0, 1.0)]
    po, orders, terms = (spark.createDataFrame(rows, schema) for rows, schema in (
        (po, "manufacturer_id string, item_id string, expiry_date timestamp_ntz, grn_qty double"),
        (orders, "order_id long, line_no int, invoice_type_id int, order_status string, manufacturer_id string, product_id string, created_at timestamp_ntz, qty double"),
        (terms, "mfr_id string, contract_id long, row_no int, start_day double, rate_lt_1_cuft double")))
    got = storage_fee.storage_fee(po, orders, terms).toPandas()
    _check_storage(po.toPandas(), orders.toPandas(), terms.where("contract_id = 7").toPandas(), got)
    # Two of the first ten are sold by day 3; the four of day 5 lose none by day 6; the last nine none by day 36.
    assert got[(got.item_id == "a") & (got.row_no == 1)].late_units.item() == 8 + 4 + 9
