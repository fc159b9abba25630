import re

from hypothesis import given, settings, strategies as st

from feeledger.functions import first_number, norm_key, plain_decimal
from feeledger.functions.geo import band_order, distance_band

TEXT = st.text(alphabet=st.sampled_from(list("aB ( )\t\n1,.5-+Rsx")), max_size=12)


def _py_norm(s):
    return None if s is None else re.sub(r"\s+", " ", s.upper()).strip(" ")


def _py_plain(s):
    if s is None:
        return None
    t = s.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def _py_first(s):
    if s is None:
        return None
    m = re.search(r"[0-9]+(\.[0-9]+)?", s.replace(",", ""))
    return float(m.group(0)) if m else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_text_functions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    rows = df.select(norm_key("c").alias("k"), plain_decimal("c").alias("p"), first_number("c").alias("f")).collect()
    for v, r in zip(values, rows):
        assert r.k == _py_norm(v)
        assert r.p == _py_plain(v)
        assert r.f == _py_first(v)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=1000, allow_nan=False)), min_size=1,
                max_size=60))
def test_bands_are_ordered(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    rows = df.select("d", distance_band("d").alias("b"), band_order("d").alias("o")).collect()
    for r in rows:
        if r.d is None:
            assert (r.b, r.o) == ("Unknown", 9)
        else:
            assert r.o == 1 + sum(r.d >= x for x in (150, 200, 250, 300))
