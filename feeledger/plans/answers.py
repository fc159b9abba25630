"""Contract questionnaire answers: the shared unnest preamble and the term
extracts built on it (KAM, ads spend, turnover, proof of delivery, price
benchmarking, satellite fee and storage schedules, return-to-vendor days, and
a wide pivot of every answer).

Answers are JSON of several shapes: ``{"values": [..]}``, ``{"Values": [..]}``,
an empty array, a quoted scalar, or bare text that is not JSON. All parsing
is done with Spark's JSON functions; nothing leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions import first_number, plain_decimal
from feeledger.sources import read_table

DEAD_STATES = ("ARCHIVED", "REJECTED")

CONTRACT_ANSWER_VALUES_SQL = """
WITH live AS (
  SELECT * FROM contract_answers WHERE contract_state NOT IN ('ARCHIVED', 'REJECTED') AND NOT is_deleted),
arr AS (
  SELECT *, CASE WHEN (CASE WHEN json_valid(answer) THEN json_type(answer) END) = 'OBJECT' THEN
              CASE WHEN json_exists(answer, '$.values') THEN json_extract(answer, '$.values')
                   WHEN json_exists(answer, '$.Values') THEN json_extract(answer, '$.Values') END END AS a
  FROM live),
el AS (
  SELECT answer_id, contract_id, contract_state, section, question_id, 1 AS pos,
         CASE WHEN (CASE WHEN json_valid(answer) THEN json_type(answer) END) = 'VARCHAR'
              THEN json_extract_string(answer, '$')
              ELSE answer END AS value
  FROM arr WHERE a IS NULL
  UNION ALL
  SELECT answer_id, contract_id, contract_state, section, question_id, 1, NULL FROM arr
  WHERE a IS NOT NULL AND json_array_length(a) = 0
  UNION ALL
  SELECT answer_id, contract_id, contract_state, section, question_id, CAST(i + 1 AS INTEGER),
         CASE WHEN json_type(a, '$[' || i || ']') = 'VARCHAR' THEN json_extract_string(a, '$[' || i || ']')
              ELSE CAST(json_extract(a, '$[' || i || ']') AS VARCHAR) END
  FROM arr, range(0, CAST(json_array_length(a) AS BIGINT)) t(i) WHERE a IS NOT NULL),
first_mfr AS (
  SELECT contract_id, min_by(mid, answer_id) AS m
  FROM (SELECT *, CASE WHEN json_valid(value) THEN json_extract_string(value, '$.Manufacturer.id') END AS mid FROM el
        WHERE question_id = 'mfr_list_v2' AND pos = 1)
  WHERE mid IS NOT NULL GROUP BY contract_id),
link AS (SELECT contract_id, min(mapped_id) AS m FROM contract_links WHERE mapping_type = 'MANUFACTURER'
         GROUP BY contract_id)
SELECT el.answer_id, el.contract_id, el.contract_state, el.section, el.question_id, CAST(el.pos AS INTEGER) AS pos,
       el.value, coalesce(first_mfr.m, link.m) AS mfr_id
FROM el LEFT JOIN first_mfr USING (contract_id) LEFT JOIN link USING (contract_id)
"""


def live_answers(answers: DataFrame) -> DataFrame:
    return answers.where(~F.col("contract_state").isin(*DEAD_STATES) & ~F.col("is_deleted"))


def _scalar_text(answer: Column) -> Column:
    """Text of a quoted JSON answer without its quotes; any other answer as it is written."""
    text = F.get_json_object(F.concat(F.lit('{"v":'), answer, F.lit("}")), "$.v")
    return F.when(F.trim(answer).startswith('"'), F.coalesce(text, answer)).otherwise(answer)


def _plain(element: Column) -> Column:
    """A number in E notation, as the JSON reader gives large ones, as a plain decimal."""
    exact = F.regexp_replace(element.try_cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    return F.when(element.rlike(r"^-?[0-9.]+E-?[0-9]+$"), F.coalesce(exact, element)).otherwise(element)


def answer_elements(answer: Column) -> Column:
    """The elements of an answer as an array of text: the array under
    ``values``, else under ``Values``, else the whole answer as one element.
    An empty array stays empty."""
    # get_json_object matches keys exactly, so 'values' and 'Values' stay apart.
    lower = F.from_json(F.get_json_object(answer, "$.values"), "array<string>")
    upper = F.from_json(F.get_json_object(answer, "$.Values"), "array<string>")
    arr = F.transform(F.when(F.trim(answer).startswith("{"), F.coalesce(lower, upper)), _plain)
    return F.coalesce(arr, F.array(_scalar_text(answer)))


def unnest_answers(answers: DataFrame) -> DataFrame:
    """One row per answer element (``pos`` from 1); an empty array gives one NULL value.

    A single explode over the element array: one pass over the answers.
    """
    e = answers.select("answer_id", "contract_id", "contract_state", "section", "question_id",
                       F.posexplode_outer(answer_elements(F.col("answer"))).alias("_p", "value"))
    return e.select("answer_id", "contract_id", "contract_state", "section", "question_id",
                    F.coalesce(F.col("_p") + 1, F.lit(1)).cast("int").alias("pos"), "value")


def contract_manufacturer(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Per contract: the first listed manufacturer of its mfr_list_v2 answer
    (the smallest answer_id when answered twice), else the smallest
    MANUFACTURER link. Reads only the mfr_list_v2 answers."""
    lists = answers.where(F.col("question_id") == "mfr_list_v2")
    mid = F.get_json_object(F.try_element_at(answer_elements(F.col("answer")), F.lit(1)), "$.Manufacturer.id")
    first = (lists.select("contract_id", "answer_id", mid.alias("_m")).where(F.col("_m").isNotNull())
             .groupBy("contract_id").agg(F.min_by("_m", "answer_id").alias("_m1")))
    link = (links.where(F.col("mapping_type") == "MANUFACTURER").groupBy("contract_id")
            .agg(F.min("mapped_id").alias("_m2")))
    return (first.join(link, "contract_id", "full")
            .select("contract_id", F.coalesce("_m1", "_m2").alias("mfr_id")))


def contract_answer_values(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Live answers unnested, with the contract's manufacturer on every row."""
    live = live_answers(answers)
    vals = unnest_answers(live)
    mfr = contract_manufacturer(live, links)
    return (vals.join(mfr, "contract_id", "left")
            .select("answer_id", "contract_id", "contract_state", "section", "question_id", "pos", "value",
                    "mfr_id"))


def _pivot(values: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per contract answering any listed question: the smallest trimmed
    value text per question (a fixed list, so no distinct-value pass)."""
    qs = [q for _, q in columns]
    df = values.where(F.col("question_id").isin(*qs))
    aggs = [F.min(F.when(F.col("question_id") == q, F.trim("value"))).alias(out) for out, q in columns]
    return df.groupBy("contract_id").agg(F.min("mfr_id").alias("mfr_id"),
                                         F.min("contract_state").alias("contract_state"), *aggs)


def _terms_sql(columns: Sequence[tuple[str, str]], extra_where: str = "", extra_cols: str = "") -> str:
    qs = ", ".join(f"'{q}'" for _, q in columns)
    cols = ", ".join(f"min(trim(value)) FILTER (WHERE question_id = '{q}') AS {o}" for o, q in columns)
    return f"""WITH v AS ({CONTRACT_ANSWER_VALUES_SQL}),
p AS (SELECT contract_id, min(mfr_id) AS mfr_id, min(contract_state) AS contract_state, {cols}
      FROM v WHERE question_id IN ({qs}) GROUP BY contract_id)
SELECT * {extra_cols} FROM p {extra_where}"""


KAM_COLUMNS = [("kam_support", "kam_support_enable"), ("kam_charges", "kam_monthly_charge_rs")]
ADS_COLUMNS = [("ads_enable", "ads_spend_enable"), ("ads_percent", "ads_spend_pct"),
               ("credit_days", "ads_credit_days"), ("basis", "ads_basis")]
TURNOVER_COLUMNS = [("incentive_enable", "turnover_incentive_enable"), ("payout_frequency", "payout_frequency")]
SP_COLUMNS = [("sp_enable", "sp_benchmark_enable"), ("aligned_margin_percent", "sp_aligned_margin_pct")]

_FIRST_NUMBER_SQL = ("CAST(nullif(regexp_extract(replace(kam_charges, ',', ''), '[0-9]+(\\.[0-9]+)?', 0), '') "
                     "AS DOUBLE)")
KAM_TERMS_FROM_ANSWERS_SQL = _terms_sql(KAM_COLUMNS, "WHERE upper(kam_support) = 'YES'",
                                        f", {_FIRST_NUMBER_SQL} AS kam_charge_rs")
ADS_SPEND_TERMS_SQL = _terms_sql(ADS_COLUMNS)
TURNOVER_DISCOUNT_TERMS_SQL = _terms_sql(TURNOVER_COLUMNS)
SP_BENCHMARKING_TERMS_SQL = _terms_sql(SP_COLUMNS)


def kam_terms_from_answers(values: DataFrame) -> DataFrame:
    p = _pivot(values, KAM_COLUMNS).where(F.upper("kam_support") == "YES")
    return p.withColumn("kam_charge_rs", first_number("kam_charges"))


def ads_spend_terms(values: DataFrame) -> DataFrame:
    return _pivot(values, ADS_COLUMNS)


def turnover_discount_terms(values: DataFrame) -> DataFrame:
    return _pivot(values, TURNOVER_COLUMNS)


def sp_benchmarking_terms(values: DataFrame) -> DataFrame:
    return _pivot(values, SP_COLUMNS)


_NUM_SQL = ("CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            "THEN CAST(trim(value) AS DOUBLE) END")

EPOD_TERMS_SQL = f"""WITH v AS ({CONTRACT_ANSWER_VALUES_SQL})
SELECT contract_id, min(mfr_id) AS mfr_id, min(contract_state) AS contract_state,
       min({_NUM_SQL}) FILTER (WHERE question_id = 'epod_outer_case_days') AS outer_case_days,
       min({_NUM_SQL}) FILTER (WHERE question_id = 'epod_inner_case_days') AS inner_case_days,
       max({_NUM_SQL}) FILTER (WHERE question_id = 'epod_dispute_days') AS dispute_days
FROM v WHERE question_id IN ('epod_outer_case_days', 'epod_inner_case_days', 'epod_dispute_days')
GROUP BY contract_id
"""


def epod_terms(values: DataFrame) -> DataFrame:
    """Outer and inner case timelines (smallest) and dispute days (largest)."""
    qs = ("epod_outer_case_days", "epod_inner_case_days", "epod_dispute_days")
    n = plain_decimal("value")
    q = F.col("question_id")
    return (values.where(q.isin(*qs)).groupBy("contract_id")
            .agg(F.min("mfr_id").alias("mfr_id"), F.min("contract_state").alias("contract_state"),
                 F.min(F.when(q == qs[0], n)).alias("outer_case_days"),
                 F.min(F.when(q == qs[1], n)).alias("inner_case_days"),
                 F.max(F.when(q == qs[2], n)).alias("dispute_days")))


# Fee-table rows of the satellite schedule and of the storage schedule.
_SAT_ROWS = ("struct<value: struct<rows: array<struct<product_type: string, bucket: string, item_mrp: string, "
             "charge_type: string, value: string, max_fee_per_month: string>>>>")
_STORAGE_ROWS = ("struct<value: struct<rows: array<struct<rule: string, start_day: string, "
                 "rate_ge_1_cuft: string, rate_lt_1_cuft: string>>>>")


def _enabled_contracts(values: DataFrame, question: str) -> DataFrame:
    return (values.where((F.col("question_id") == question) & (F.upper(F.trim("value")) == "YES"))
            .select("contract_id").distinct())


def _table_answer(answers: DataFrame, question: str) -> DataFrame:
    """The latest table answer per contract (greatest answer_id)."""
    return (answers.where(F.col("question_id") == question).groupBy("contract_id")
            .agg(F.max_by("answer", "answer_id").alias("answer")))


def satellite_fee_terms(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Satellite fee schedule rows of contracts with the satellite fee switched on."""
    live = live_answers(answers)
    vals = contract_answer_values(answers, links)
    meta = vals.groupBy("contract_id").agg(F.min("mfr_id").alias("mfr_id"),
                                           F.min("contract_state").alias("contract_state"))
    on = _enabled_contracts(vals, "satellite_fee_enable")
    table = _table_answer(live, "satellite_fee_table").withColumn(
        "_rows", F.from_json("answer", _SAT_ROWS).getField("value").getField("rows"))
    j = on.join(meta, "contract_id", "left").join(table, "contract_id", "left")
    e = j.select("contract_id", "mfr_id", "contract_state", F.posexplode_outer("_rows").alias("_p", "r"))
    return e.select("contract_id", "mfr_id", "contract_state", (F.col("_p") + 1).cast("int").alias("row_no"),
                    F.col("r.product_type").alias("product_type"), F.col("r.bucket").alias("bucket"),
                    plain_decimal(F.col("r.item_mrp")).alias("item_mrp"), F.col("r.charge_type").alias("charge_type"),
                    plain_decimal(F.col("r.value")).alias("value"),
                    plain_decimal(F.col("r.max_fee_per_month")).alias("max_fee_per_month"))


SATELLITE_FEE_TERMS_SQL = f"""WITH v AS ({CONTRACT_ANSWER_VALUES_SQL}),
meta AS (SELECT contract_id, min(mfr_id) AS mfr_id, min(contract_state) AS contract_state FROM v GROUP BY contract_id),
onc AS (SELECT DISTINCT contract_id FROM v WHERE question_id = 'satellite_fee_enable' AND upper(trim(value)) = 'YES'),
t AS (SELECT contract_id, max_by(answer, answer_id) AS answer FROM contract_answers
      WHERE question_id = 'satellite_fee_table' AND contract_state NOT IN ('ARCHIVED', 'REJECTED') AND NOT is_deleted
      GROUP BY contract_id),
r AS (SELECT onc.contract_id, meta.mfr_id, meta.contract_state,
             CASE WHEN json_valid(t.answer) THEN json_extract(t.answer, '$.value.rows') END AS rows
      FROM onc LEFT JOIN meta USING (contract_id) LEFT JOIN t USING (contract_id)),
n AS (SELECT *, coalesce(CASE WHEN json_type(rows) = 'ARRAY' THEN json_array_length(rows) END, 0) AS len FROM r),
e AS (SELECT contract_id, mfr_id, contract_state, CAST(i + 1 AS INTEGER) AS row_no,
             json_extract(rows, '$[' || i || ']') AS x
      FROM n, range(0, CAST(len AS BIGINT)) t(i)
      UNION ALL SELECT contract_id, mfr_id, contract_state, NULL, NULL FROM n WHERE len = 0)
SELECT contract_id, mfr_id, contract_state, row_no, json_extract_string(x, '$.product_type') AS product_type,
       json_extract_string(x, '$.bucket') AS bucket,
       {_NUM_SQL.replace('value', "json_extract_string(x, '$.item_mrp')")} AS item_mrp,
       json_extract_string(x, '$.charge_type') AS charge_type,
       {_NUM_SQL.replace('value', "json_extract_string(x, '$.value')")} AS value,
       {_NUM_SQL.replace('value', "json_extract_string(x, '$.max_fee_per_month')")} AS max_fee_per_month
FROM e
"""


def storage_terms(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Storage fee rules of approved or pending contracts with the storage fee on."""
    states = ("APPROVED", "PENDING APPROVAL")
    ans = answers.where(F.col("contract_state").isin(*states))
    vals = contract_answer_values(ans, links)
    meta = vals.groupBy("contract_id").agg(F.min("mfr_id").alias("mfr_id"),
                                           F.min("contract_state").alias("contract_state"))
    on = _enabled_contracts(vals, "storage_fee_enable")
    table = _table_answer(live_answers(ans), "storage_fee_table").withColumn(
        "_rows", F.from_json("answer", _STORAGE_ROWS).getField("value").getField("rows"))
    j = on.join(meta, "contract_id", "left").join(table, "contract_id", "inner")
    e = j.select("contract_id", "mfr_id", "contract_state", F.posexplode("_rows").alias("_p", "r"))
    return e.select("contract_id", "mfr_id", "contract_state", (F.col("_p") + 1).cast("int").alias("row_no"),
                    F.col("r.rule").alias("rule"), plain_decimal(F.col("r.start_day")).alias("start_day"),
                    plain_decimal(F.col("r.rate_ge_1_cuft")).alias("rate_ge_1_cuft"),
                    plain_decimal(F.col("r.rate_lt_1_cuft")).alias("rate_lt_1_cuft"))


STORAGE_TERMS_SQL = f"""WITH contract_answers AS (SELECT * FROM contract_answers
                                                  WHERE contract_state IN ('APPROVED', 'PENDING APPROVAL')),
v AS ({CONTRACT_ANSWER_VALUES_SQL}),
meta AS (SELECT contract_id, min(mfr_id) AS mfr_id, min(contract_state) AS contract_state FROM v GROUP BY contract_id),
onc AS (SELECT DISTINCT contract_id FROM v WHERE question_id = 'storage_fee_enable' AND upper(trim(value)) = 'YES'),
t AS (SELECT contract_id, max_by(answer, answer_id) AS answer FROM contract_answers
      WHERE question_id = 'storage_fee_table' AND NOT is_deleted GROUP BY contract_id),
r AS (SELECT onc.contract_id, meta.mfr_id, meta.contract_state,
             CASE WHEN json_valid(t.answer) THEN json_extract(t.answer, '$.value.rows') END AS rows
      FROM onc LEFT JOIN meta USING (contract_id) JOIN t USING (contract_id)),
e AS (SELECT contract_id, mfr_id, contract_state, CAST(i + 1 AS INTEGER) AS row_no,
             json_extract(rows, '$[' || i || ']') AS x
      FROM r, range(0, CAST(CASE WHEN json_type(rows) = 'ARRAY' THEN json_array_length(rows) ELSE 0 END AS BIGINT)) t(i))
SELECT contract_id, mfr_id, contract_state, row_no, json_extract_string(x, '$.rule') AS rule,
       {_NUM_SQL.replace('value', "json_extract_string(x, '$.start_day')")} AS start_day,
       {_NUM_SQL.replace('value', "json_extract_string(x, '$.rate_ge_1_cuft')")} AS rate_ge_1_cuft,
       {_NUM_SQL.replace('value', "json_extract_string(x, '$.rate_lt_1_cuft')")} AS rate_lt_1_cuft
FROM e
"""


def rtv_days_terms(values: DataFrame) -> DataFrame:
    """Return-to-vendor and sale-or-return days per contract and category level."""
    el = values.where((F.col("question_id") == "rtv_days_by_l2") & F.trim("value").startswith("{"))
    lvl = F.trim(F.get_json_object("value", "$.level"))
    level = F.when(lvl.isNull() | (lvl == ""), F.lit("All")).otherwise(lvl)
    return (el.groupBy("contract_id", level.alias("level"))
            .agg(F.min("mfr_id").alias("mfr_id"), F.min("contract_state").alias("contract_state"),
                 F.max(plain_decimal(F.get_json_object("value", "$.rtv_days"))).alias("rtv_days"),
                 F.max(plain_decimal(F.get_json_object("value", "$.sor_days"))).alias("sor_days")))


RTV_DAYS_TERMS_SQL = f"""WITH v AS ({CONTRACT_ANSWER_VALUES_SQL}),
e AS (SELECT *, trim(json_extract_string(value, '$.level')) AS lv FROM v
      WHERE question_id = 'rtv_days_by_l2' AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT contract_id, CASE WHEN lv IS NULL OR lv = '' THEN 'All' ELSE lv END AS level, min(mfr_id) AS mfr_id,
       min(contract_state) AS contract_state,
       max({_NUM_SQL.replace('value', "json_extract_string(value, '$.rtv_days')")}) AS rtv_days,
       max({_NUM_SQL.replace('value', "json_extract_string(value, '$.sor_days')")}) AS sor_days
FROM e GROUP BY ALL
"""

# The questionnaire's question ids, one pivot column each.
QUESTIONS = [
    "mfr_list_v2", "kam_support_enable", "kam_monthly_charge_rs", "recall_assist_enable", "recall_charge_per_unit",
    "ads_spend_enable", "ads_spend_pct", "ads_credit_days", "ads_basis", "turnover_incentive_enable",
    "payout_frequency", "epod_outer_case_days", "epod_inner_case_days", "epod_dispute_days",
    "sp_benchmark_enable", "sp_aligned_margin_pct", "fill_rate_enable", "fill_rate_threshold_pct",
    "fill_rate_penalty_pct", "satellite_fee_enable", "satellite_fee_table", "storage_fee_enable",
    "storage_fee_table", "rtv_days_by_l2",
]


def contract_terms_pivot(answers: DataFrame, links: DataFrame, contracts: DataFrame,
                         questions: Sequence[str] = QUESTIONS) -> DataFrame:
    """One wide row per contract: a column per question (its values joined with
    ' | ' in element order), the manufacturer id and name, validity and comments.

    Questions outside the fixed list are kept in an ``other_answers`` map so
    nothing answered is lost and no distinct-value pass is needed.
    """
    vals = contract_answer_values(answers, links)
    q = F.col("question_id")
    joined = (vals.groupBy("contract_id", "question_id", "mfr_id", "contract_state")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", F.trim("value").alias("v")))),
                                            lambda s: s["v"]), " | ").alias("text")))
    cols = [F.max(F.when(q == name, F.col("text"))).alias(name) for name in questions]
    other = F.map_from_entries(F.filter(F.collect_list(F.struct(q, F.col("text"))),
                                        lambda s: ~s["question_id"].isin(*questions)))
    wide = joined.groupBy("contract_id").agg(F.min("mfr_id").alias("mfr_id"),
                                             F.min("contract_state").alias("contract_state"), *cols,
                                             other.alias("other_answers"))
    first_name = (vals.where((q == "mfr_list_v2") & (F.col("pos") == 1))
                  .groupBy("contract_id")
                  .agg(F.min_by(F.get_json_object("value", "$.Manufacturer.name"), F.col("answer_id")).alias("_n1")))
    link_name = (links.where(F.col("mapping_type") == "MANUFACTURER").groupBy("contract_id")
                 .agg(F.min_by("mapped_value", "mapped_id").alias("_n2")))
    comments = (live_answers(answers)
                .select("contract_id", F.get_json_object("meta", "$.comment").alias("c"))
                .where(F.col("c").isNotNull()).groupBy("contract_id")
                .agg(F.array_join(F.sort_array(F.collect_set("c")), "; ").alias("comments")))
    validity = contracts.select(F.col("contract_id").cast("long").alias("contract_id"),
                                F.col("valid_until_cancelled"), F.to_date("effective_date").alias("effective_date"))
    return (wide.join(first_name, "contract_id", "left").join(link_name, "contract_id", "left")
            .join(comments, "contract_id", "left").join(validity, "contract_id", "left")
            .withColumn("mfr_name", F.coalesce("_n1", "_n2")).drop("_n1", "_n2"))


def load_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_answer_values(read_table(spark, data_dir, "contract_answers"),
                                  read_table(spark, data_dir, "contract_links"))


def run_contract_answer_values(spark, data_dir):
    return load_values(spark, data_dir)


def run_kam_terms_from_answers(spark, data_dir):
    return kam_terms_from_answers(load_values(spark, data_dir))


def run_ads_spend_terms(spark, data_dir):
    return ads_spend_terms(load_values(spark, data_dir))


def run_turnover_discount_terms(spark, data_dir):
    return turnover_discount_terms(load_values(spark, data_dir))


def run_sp_benchmarking_terms(spark, data_dir):
    return sp_benchmarking_terms(load_values(spark, data_dir))


def run_epod_terms(spark, data_dir):
    return epod_terms(load_values(spark, data_dir))


def run_satellite_fee_terms(spark, data_dir):
    return satellite_fee_terms(read_table(spark, data_dir, "contract_answers"),
                               read_table(spark, data_dir, "contract_links"))


def run_storage_terms(spark, data_dir):
    return storage_terms(read_table(spark, data_dir, "contract_answers"),
                         read_table(spark, data_dir, "contract_links"))


def run_rtv_days_terms(spark, data_dir):
    return rtv_days_terms(load_values(spark, data_dir))


def run_contract_terms_pivot(spark, data_dir):
    return contract_terms_pivot(read_table(spark, data_dir, "contract_answers"),
                                read_table(spark, data_dir, "contract_links"),
                                read_table(spark, data_dir, "contract_master"))
