import pytest
from pyspark.sql import functions as F

from feeledger.plans import answers
from oracle import assert_same, duck

CASES = [
    ("contract_answer_values", ()),
    ("kam_terms_from_answers", ()),
    ("ads_spend_terms", ()),
    ("turnover_discount_terms", ()),
    ("sp_benchmarking_terms", ()),
    ("epod_terms", ()),
    ("satellite_fee_terms", ()),
    ("storage_terms", ()),
    ("rtv_days_terms", ()),
]


@pytest.mark.parametrize("name,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, ignore, which):
    d = sf_dir if which == "sf" else odd_dir
    run = getattr(answers, f"run_{name}")
    assert_same(run(spark, d), duck(d, getattr(answers, f"{name.upper()}_SQL")), ignore=ignore)


def test_answer_shapes(spark):
    # Made-up answers covering every shape the questionnaire produces.
    rows = [
        (1, 10, "APPROVED", "VENDOR_TERMS", "s", "q", '{"values": ["a", "b"]}', None, False),
        (2, 10, "APPROVED", "VENDOR_TERMS", "s", "q2", '{"Values": [{"level": "All"}]}', None, False),
        (3, 10, "APPROVED", "VENDOR_TERMS", "s", "q3", '{"values": []}', None, False),
        (4, 10, "APPROVED", "VENDOR_TERMS", "s", "q4", '"5000"', None, False),
        (5, 10, "APPROVED", "VENDOR_TERMS", "s", "q5", "Yes ", None, False),
        (6, 10, "ARCHIVED", "VENDOR_TERMS", "s", "q6", '"x"', None, False),
        (7, 10, "APPROVED", "VENDOR_TERMS", "s", "q7", '"y"', None, True),
    ]
    schema = ("answer_id long, contract_id long, contract_state string, contract_type string, section string, "
              "question_id string, answer string, meta string, is_deleted boolean")
    df = spark.createDataFrame(rows, schema)
    got = {(r.answer_id, r.pos): r.value for r in answers.unnest_answers(answers.live_answers(df)).collect()}
    assert got == {(1, 1): "a", (1, 2): "b", (2, 1): '{"level":"All"}', (3, 1): None, (4, 1): "5000",
                   (5, 1): "Yes "}


def test_pivot_has_one_row_per_contract(spark, sf_dir):
    p = answers.run_contract_terms_pivot(spark, sf_dir)
    assert p.count() == p.select("contract_id").distinct().count()
    assert p.where(F.col("mfr_id").isNotNull()).count() > 0


def test_numbers_keep_their_form(spark):
    # Made-up answers: bare and quoted scalars, and numbers inside a list.
    rows = [("12.50",), ("12000000.0",), ('"Rs 1,500.00"',), ('{"values": [12000000.0, "1.50", {"a": 1}]}',), ("not json",)]
    got = spark.createDataFrame(rows, "answer string").select(answers.answer_elements(F.col("answer"))).collect()
    assert [r[0] for r in got] == [["12.50"], ["12000000.0"], ["Rs 1,500.00"], ["12000000", "1.50", '{"a":1}'], ["not json"]]
