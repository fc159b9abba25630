import datetime as dt

from pyspark.sql import functions as F

from feeledger.functions import (band_order, city_block_km, distance_band, distance_band_seven, entity_token,
                                 first_number, is_enabled, is_no, is_yes, norm_key, not_set, plain_decimal)
from feeledger.functions.labels import any_contains, any_date_between, asset_label, default_label, live_contracts
from feeledger.sources.conform import conform, needs_refresh, stamp_months


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_norm_key(spark):
    got = _one(spark, norm_key("c"), [("  new   delhi ",), ("X (East)",), (None,), ("\tpune\n",)], "c string")
    assert got == ["NEW DELHI", "X (EAST)", None, "PUNE"]


def test_switches(spark):
    rows = [("Yes",), (" yes",), ("NO ",), ("",), ("NaN",), (None,), ("TRUE",)]
    assert _one(spark, is_yes("c"), rows, "c string") == [True, True, False, False, False, False, False]
    assert _one(spark, is_no("c"), rows, "c string") == [False, False, True, False, False, False, False]
    assert _one(spark, not_set("c"), rows, "c string") == [False, False, False, True, True, True, True]
    assert _one(spark, is_enabled("c"), rows, "c string") == [True, True, False, False, False, False, True]


def test_numbers(spark):
    rows = [("Rs 1,500",), ("10000.0",), ("TBD",), ("NaN",), ("5d",), (" 7 ",), (None,), ("2.5 per unit",)]
    assert _one(spark, plain_decimal("c"), rows, "c string") == [None, 10000.0, None, None, None, 7.0, None, None]
    assert _one(spark, first_number("c"), rows, "c string") == [1500.0, 10000.0, None, None, 5.0, 7.0, None, 2.5]


def test_bands(spark):
    rows = [(None,), (100.0,), (149.9,), (150.0,), (299.0,), (300.0,), (520.0,)]
    assert _one(spark, distance_band("d"), rows, "d double") == [
        "Unknown", "100-150 km", "100-150 km", "150-200 km", "250-300 km", "300+ km", "300+ km"]
    assert _one(spark, band_order("d"), rows, "d double") == [9, 1, 1, 2, 4, 5, 5]
    assert _one(spark, distance_band_seven("d"), rows, "d double") == [
        "Distance not mapped", "100-150 km", "100-150 km", "150-200 km", "250-350 km", "250-350 km", "500+ km"]


def test_distance_and_tokens(spark):
    got = _one(spark, city_block_km("a", "b", "c", "d"), [(1.0, 2.0, 0.5, 3.0)], "a double, b double, c double, d double")
    assert abs(got[0] - 166.5) < 1e-9
    assert _one(spark, entity_token("c"), [("Quick-cart Stores LLP",)], "c string") == ["QUICKCARTSTORESLLP"]


def test_labels_and_predicates(spark):
    assert _one(spark, default_label("c"), [("",), (None,), ("x",)], "c string") == ["Not set", "Not set", "x"]
    assert _one(spark, asset_label("c"), [("PRODUCT_SHELF",), ("HOME_CAROUSEL",)], "c string") == [
        "Product shelf", "HOME_CAROUSEL"]
    df = spark.createDataFrame([("Acme Foods", "x", dt.date(2024, 5, 1)), ("Zed", "acme", dt.date(2023, 1, 1))],
                               "mfr string, brand string, d date")
    assert [r[0] for r in df.select(any_contains(df, ["mfr", "brand"], "ACME")).collect()] == [True, True]
    assert [r[0] for r in df.select(any_date_between(df, "2024-01-01", "2024-12-31")).collect()] == [True, False]
    c = spark.createDataFrame([("APPROVED",), ("ARCHIVED",), ("DRAFT",)], "contract_state string")
    assert live_contracts(c).count() == 2 and live_contracts(c, "whitelist").count() == 1


def test_conform_and_refresh(spark):
    df = spark.createDataFrame([("1", "2.5", "2024-01-02", "x")], "a string, n string, d string, extra string")
    out = conform(df, ["a", "n", "d", "missing", "a"], numeric=["n"], dates=["d"], stamp={"batch": "b1"})
    r = out.first()
    assert out.columns == ["a", "n", "d", "missing", "batch"] and r.n == 2.5 and r.d == dt.datetime(2024, 1, 2)
    assert needs_refresh(None, None, ["a"]) and needs_refresh(df, dt.date(2024, 1, 1), ["zz"])
    assert not needs_refresh(df, dt.date(2024, 1, 5), ["a"], today=dt.date(2024, 1, 8))
    s = stamp_months(spark.createDataFrame([(dt.date(2024, 5, 3),), (dt.date(2024, 6, 3),)], "d date"), "d",
                     ["2024-05"])
    assert s.count() == 1
