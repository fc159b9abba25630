"""The rollup build: every section's tables, notes, figures and provenance.

Sections (cities, sat, defects, kam, recall, contracts) are independent
jobs. Each writes its tables whole, and its notes and key-value figures
into section partitions of ``_notes`` and ``_kpis``, so rebuilding one
section replaces only that section's rows. The fee-line table is written
before the satellite rollups and they read it back: the large fact is
normalised once and the lineage is cut there. Optional datasets that are
missing skip their section with a note instead of failing the build.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.notes import empty_notes, note_rows, union_notes
from feeledger.plans import (cities, contracts, defects, kam, kpis, quality, recall, remarks, satellite)
from feeledger.session import work_root
from feeledger.sinks import write_section_rows, write_table, write_tables
from feeledger.sinks.tables import exists
from feeledger.sources.tables import read_table, find_table

REQUIRED = {"fee_actuals": "Satellite fee actuals", "sat_cities": "Satellite city master"}
OPTIONAL = {"complaint_returns": "Defective returns", "contract_master": "Contracts master",
            "recall_parts": "Recall assistance fee"}
SECTION_INPUTS = {
    "cities": ["sat_cities"],
    "sat": ["fee_actuals", "sat_cities"],
    "defects": ["complaint_returns"],
    "kam": ["contract_master"],
    "recall": ["recall_parts"],
    "contracts": ["contract_master"],
}
SECTIONS = list(SECTION_INPUTS)


@dataclass
class SectionResult:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    notes: DataFrame | None = None
    kpis: DataFrame | None = None


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def build_cities(spark, data_dir, out_dir) -> SectionResult:
    master = cities.city_master(_read(spark, data_dir, "sat_cities"))
    write_table(master, out_dir, "city_master")
    master = spark.read.parquet(f"{out_dir}/city_master")
    k = kpis.key_values(master.agg(F.count(F.lit(1)).alias("master_cities")))
    return SectionResult({"city_master": master}, cities.city_master_notes(master), k)


def build_sat(spark, data_dir, out_dir) -> SectionResult:
    master_path = f"{out_dir}/city_master"
    master = spark.read.parquet(master_path) if exists(spark, master_path) else \
        cities.city_master(_read(spark, data_dir, "sat_cities"))
    fee = _read(spark, data_dir, "fee_actuals")
    # Month partitions, days clustered inside them: month rollups read whole
    # partitions and day ranges prune on the row-group statistics of ``day``.
    wide = cities.fee_lines_wide(fee, master).withColumn("month_date", F.trunc("day", "month"))
    write_table(wide.sortWithinPartitions("month_date", "day"), out_dir, "fee_lines", partition_by=["month_date"],
                max_records_per_file=5_000_000)
    lines = spark.read.parquet(f"{out_dir}/fee_lines").drop("month_date")
    tables = {
        "sat_cube": satellite.satellite_cube(lines),
        "sat_daily": satellite.satellite_daily(lines),
        "sat_coverage": satellite.satellite_coverage(fee),
        "sat_facility": satellite.satellite_facility(lines),
        "sat_split": satellite.satellite_split(lines),
        "sat_rate": satellite.satellite_rate_histogram(lines),
        "sat_sources": satellite.satellite_sources(fee),
        "city_month": satellite.city_month(lines),
        "city_stats": satellite.city_stats(master, lines),
        "sat_day_city_mfr": satellite.satellite_day_city_mfr(lines),
        "dim_city": satellite.dim_city(lines), "dim_mfr": satellite.dim_mfr(lines),
        "dim_item": satellite.dim_item(lines),
    }
    write_tables(tables, out_dir)
    t = {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}
    t["city_validation"] = satellite.city_validation(t["city_stats"])
    write_table(t["city_validation"], out_dir, "city_validation")
    t["fee_lines"] = lines
    notes = union_notes(spark, [
        cities.fee_line_notes(lines), satellite.coverage_notes(t["sat_coverage"]),
        satellite.sources_notes(t["sat_sources"]), satellite.city_validation_notes(t["city_validation"]),
        quality.grain_notes(quality.fee_grain_duplicates(fee))])
    headline = kpis.satellite_headline(master, t["city_stats"], t["sat_cube"], t["sat_daily"])
    write_table(headline, out_dir, "kpis")
    return SectionResult(t, notes, kpis.key_values(spark.read.parquet(f"{out_dir}/kpis")))


def build_defects(spark, data_dir, out_dir) -> SectionResult:
    raw = _read(spark, data_dir, "complaint_returns")
    with_remarks = defects.defect_lines(raw, keep_remarks=True)
    write_table(with_remarks.drop("remarks"), out_dir, "def_line")
    lines = spark.read.parquet(f"{out_dir}/def_line")
    # Two tables count the terms. Cleaning the remarks costs most of the section, so it is done once.
    work = f"{work_root(spark)}/remarks-{uuid.uuid4().hex[:10]}"
    term_rows = spark.read.parquet(write_table(remarks.terms(remarks.tokenize(with_remarks)), work, "terms"))
    tables = {
        "def_item": defects.defect_by_item(lines), "def_item_type": defects.defect_by_item_type(lines),
        "def_mfr": defects.defect_by_manufacturer(lines),
        "def_mfr_type": defects.defect_by_manufacturer_type(lines),
        "def_type": defects.defect_by_type(lines), "def_daily": defects.defect_daily(lines),
        "def_entity": defects.defect_by_entity(lines),
        "def_terms": remarks.defect_terms(term_rows), "def_type_terms": remarks.defect_type_terms(term_rows),
    }
    write_tables(tables, out_dir)
    t = {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}
    t["def_line"] = lines
    k = kpis.defect_kpis(t["def_item"], t["def_mfr"], t["def_type"], t["def_daily"], t["def_terms"],
                         defects.DEFAULT_RATE)
    return SectionResult(t, defects.defect_line_notes(lines), k)


def build_kam(spark, data_dir, out_dir) -> SectionResult:
    cm = _read(spark, data_dir, "contract_master")
    kc = kam.kam_contracts(cm)
    write_table(kc, out_dir, "kam_contracts")
    kc = spark.read.parquet(f"{out_dir}/kam_contracts")
    month = kam.kam_accrual(cm)
    write_table(month, out_dir, "kam_month")
    month = spark.read.parquet(f"{out_dir}/kam_month")
    tables = {"kam_month_total": kam.kam_month_total(month), "kam_coverage": kam.kam_coverage(cm)}
    write_tables(tables, out_dir)
    t = {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}
    t.update({"kam_contracts": kc, "kam_month": month})
    return SectionResult(t, kam.kam_contract_notes(kc), kpis.kam_kpis(kc, month, t["kam_month_total"]))


def build_recall(spark, data_dir, out_dir) -> SectionResult:
    lines = recall.recall_lines(_read(spark, data_dir, "recall_parts"))
    write_table(lines, out_dir, "rtv_claim_all")
    lines = spark.read.parquet(f"{out_dir}/rtv_claim_all")
    write_table(lines.where(~F.col("excluded")), out_dir, "rtv_claim")
    write_table(lines.where(F.col("excluded")), out_dir, "rtv_excluded")
    month = recall.recall_month(lines)
    write_table(month, out_dir, "rtv_month")
    month = spark.read.parquet(f"{out_dir}/rtv_month")
    tables = {"rtv_month_total": recall.recall_month_total(month), "rtv_rate": recall.recall_rate(lines),
              "rtv_checks": recall.recall_checks(lines)}
    write_tables(tables, out_dir)
    t = {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}
    t.update({"rtv_claim": spark.read.parquet(f"{out_dir}/rtv_claim"), "rtv_month": month})
    notes = recall.recall_line_notes(lines).unionByName(recall.recall_check_notes(t["rtv_checks"]))
    return SectionResult(t, notes, kpis.recall_kpis(month, t["rtv_month_total"], t["rtv_rate"]))


def build_contracts(spark, data_dir, out_dir) -> SectionResult:
    loaded = contracts.contract_load(_read(spark, data_dir, "contract_master"))
    write_table(loaded, out_dir, "contracts")
    c = spark.read.parquet(f"{out_dir}/contracts")
    tables = {"contract_list": contracts.contract_list(c), "contract_clauses": contracts.contract_clauses(c),
              "contract_dims": contracts.contract_dims(c), "contract_terms": contracts.contract_terms(c),
              "contract_timeline": contracts.contract_timeline(c)}
    write_tables(tables, out_dir)
    t = {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}
    t["contracts"] = c
    return SectionResult(t, contracts.missing_clause_notes(c), kpis.contract_kpis(t["contract_list"], c))


BUILDERS = {"cities": build_cities, "sat": build_sat, "defects": build_defects, "kam": build_kam,
            "recall": build_recall, "contracts": build_contracts}


def _missing_note(spark: SparkSession, section: str, name: str, required: bool) -> DataFrame:
    one = spark.range(1)
    level = "error" if required else "warning"
    label = {**REQUIRED, **OPTIONAL}.get(name, name)
    return note_rows(one, section, level, label,
                     F.lit(f"dataset {name} is missing; the {section} section was not built"))


def _section(spark: SparkSession, data_dir: str, out_dir: str, section: str,
             keep_going: bool) -> tuple[DataFrame, DataFrame]:
    """Write one section's tables; return its notes and key-value figures."""
    if section not in BUILDERS:
        raise ValueError(f"section must be one of {SECTIONS}")
    missing = [n for n in SECTION_INPUTS[section] if find_table(spark, data_dir, n) is None]
    no_kv = spark.createDataFrame([], "key string, value string")
    if missing:
        if any(n in REQUIRED for n in missing):
            raise FileNotFoundError(f"required dataset(s) missing: {missing}")
        return union_notes(spark, [_missing_note(spark, section, n, False) for n in missing]), no_kv
    try:
        res = BUILDERS[section](spark, data_dir, out_dir)
    except contracts.DuplicateContracts as exc:
        if not keep_going:
            raise
        # A rejected input fails only its own section; the rest of the build goes on.
        return note_rows(spark.range(1), section, "error", "section not built", F.lit(str(exc))), no_kv
    notes = res.notes if res.notes is not None else empty_notes(spark)
    return notes, (res.kpis if res.kpis is not None else no_kv)


def _write_section_rows(out_dir: str, section: str, notes: DataFrame, kv: DataFrame) -> None:
    write_section_rows(notes.drop("section"), out_dir, "_notes", section)
    write_section_rows(kv, out_dir, "_kpis", section)


def rebuild(spark: SparkSession, data_dir: str, out_dir: str, section: str, keep_going: bool = False) -> DataFrame:
    """Build one section: its tables, and its rows of ``_notes`` and ``_kpis`` only.

    Returns the section's notes. A rejected contract export raises, unless
    ``keep_going`` (as in a full build), where it becomes an error note.
    """
    out_dir = out_dir.rstrip("/")
    notes, kv = _section(spark, data_dir, out_dir, section, keep_going)
    _write_section_rows(out_dir, section, notes, kv)
    return spark.read.parquet(f"{out_dir}/_notes").where(F.col("section") == section)


def provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset, file, size and rows of every file read by the build."""
    parts = []
    for name in [*REQUIRED, *OPTIONAL]:
        if find_table(spark, data_dir, name) is None:
            continue
        df = read_table(spark, data_dir, name)
        parts.append(df.select(F.lit(name).alias("dataset"), F.col("_metadata.file_path").alias("file"),
                               F.col("_metadata.file_size").alias("bytes"))
                     .groupBy("dataset", "file", "bytes").agg(F.count(F.lit(1)).alias("rows")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def catalogue(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """Table name, rows and columns of written tables (rows counted from the files)."""
    parts = []
    for n in names:
        df = spark.read.parquet(f"{out_dir}/{n}")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(n).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def full_build(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build every section, the provenance manifest and the file audit; return the catalogue."""
    from concurrent.futures import ThreadPoolExecutor
    out_dir = out_dir.rstrip("/")
    # The city master comes first (the satellite section reads it); the other
    # sections are independent jobs and run side by side. Notes and figures
    # are written after all sections finish, one section partition at a time.
    done = {"cities": _section(spark, data_dir, out_dir, "cities", True)}
    rest = [s for s in SECTIONS if s != "cities"]
    with ThreadPoolExecutor(max_workers=len(rest)) as pool:
        futures = {s: pool.submit(_section, spark, data_dir, out_dir, s, True) for s in rest}
        done.update({s: f.result() for s, f in futures.items()})
    for section in SECTIONS:
        _write_section_rows(out_dir, section, *done[section])
    write_table(provenance(spark, data_dir), out_dir, "_provenance")
    fee = read_table(spark, data_dir, "fee_actuals").select("src_file", F.to_date("insert_ds_ist").alias("day"))
    files = {"fee": fee}
    if find_table(spark, data_dir, "recall_parts"):
        files["recall"] = read_table(spark, data_dir, "recall_parts").select(
            "src_file", F.to_date("duration").alias("day"))
    audit = quality.source_file_audit(files)
    write_table(audit, out_dir, "source_audit")
    write_section_rows(quality.source_file_notes(spark.read.parquet(f"{out_dir}/source_audit")).drop("section"),
                       out_dir, "_notes", "provenance")
    return written_catalogue(spark, out_dir)


def written_catalogue(spark: SparkSession, out_dir: str) -> DataFrame:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in store.listStatus(path) if s.isDirectory())
    return catalogue(spark, out_dir, names)


def headline_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sections' key-value figures of a written build."""
    return spark.read.parquet(f"{out_dir}/_kpis").select("section", "key", "value")


def headline_figures(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every section's headline figures as (section, key, value), computed
    from the inputs without writing a build. With ``work_dir`` the fee lines
    are written there once and the satellite figures read them back."""
    parts = []
    master = cities.city_master(_read(spark, data_dir, "sat_cities"))
    lines = cities.fee_lines_wide(_read(spark, data_dir, "fee_actuals"), master)
    if work_dir is not None:
        # Every figure reads all months. Month partitions would only have the wide lines sorted before they are written.
        lines = spark.read.parquet(write_table(lines, work_dir, "fee_lines"))
    head = kpis.satellite_headline(master, satellite.city_stats(master, lines), satellite.satellite_cube(lines),
                                   satellite.satellite_daily(lines))
    parts.append(kpis.key_values(head).withColumn("section", F.lit("sat")))
    if find_table(spark, data_dir, "recall_parts"):
        rl = recall.recall_lines(_read(spark, data_dir, "recall_parts"))
        m = recall.recall_month(rl)
        parts.append(kpis.recall_kpis(m, recall.recall_month_total(m), recall.recall_rate(rl))
                     .withColumn("section", F.lit("recall")))
    if find_table(spark, data_dir, "contract_master"):
        cm = _read(spark, data_dir, "contract_master")
        kc, km = kam.kam_contracts(cm), kam.kam_accrual(cm)
        parts.append(kpis.kam_kpis(kc, km, kam.kam_month_total(km)).withColumn("section", F.lit("kam")))
        c = contracts.contract_load(cm, check_duplicates=False)
        parts.append(kpis.contract_kpis(contracts.contract_list(c), c).withColumn("section", F.lit("contracts")))
    if find_table(spark, data_dir, "complaint_returns"):
        dl = defects.defect_lines(_read(spark, data_dir, "complaint_returns"), keep_remarks=True)
        plain = dl.drop("remarks")
        parts.append(kpis.defect_kpis(defects.defect_by_item(plain), defects.defect_by_manufacturer(plain),
                                      defects.defect_by_type(plain), defects.defect_daily(plain),
                                      remarks.defect_terms(remarks.terms(remarks.tokenize(dl))),
                                      defects.DEFAULT_RATE).withColumn("section", F.lit("defects")))
    return reduce(lambda a, b: a.unionByName(b), parts).select("section", "key", "value")


def run_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_build(spark, data_dir, f"{work_root(spark)}/build-{uuid.uuid4().hex[:10]}")


def run_section_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cities, contracts and recall sections, then rebuild recall
    alone; returns every section's notes and figures, so the untouched
    sections can be compared with the first build."""
    out = f"{work_root(spark)}/build-{uuid.uuid4().hex[:10]}"
    for section in ("cities", "contracts", "recall"):
        rebuild(spark, data_dir, out, section, keep_going=True)
    rebuild(spark, data_dir, out, "recall", keep_going=True)
    notes = spark.read.parquet(f"{out}/_notes").select(
        "section", F.lit("note").alias("kind"), F.col("label").alias("key"), F.col("note").alias("value"))
    kv = spark.read.parquet(f"{out}/_kpis").select("section", F.lit("kpi").alias("kind"), "key", "value")
    return notes.unionByName(kv)


def run_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return headline_figures(spark, data_dir, f"{work_root(spark)}/figures-{uuid.uuid4().hex[:10]}")


def meta(spark: SparkSession, out_dir: str) -> DataFrame:
    """What a build tells its reader: notes ordered by severity, then figures,
    then the files it read, as (kind, section, key, value) rows."""
    from feeledger.operators.notes import LEVEL_ORDER
    notes = spark.read.parquet(f"{out_dir}/_notes")
    order = F.coalesce(*[F.when(F.col("level") == k, F.lit(v)) for k, v in LEVEL_ORDER.items()], F.lit(9))
    n = notes.select(F.concat(F.lit("note:"), F.col("level")).alias("kind"), "section", F.col("label").alias("key"),
                     F.col("note").alias("value"), order.alias("_o"))
    k = spark.read.parquet(f"{out_dir}/_kpis").select(F.lit("kpi").alias("kind"), "section", "key", "value",
                                                      F.lit(10).alias("_o"))
    p = spark.read.parquet(f"{out_dir}/_provenance").select(
        F.lit("file").alias("kind"), F.col("dataset").alias("section"), F.col("file").alias("key"),
        F.format_string("%d rows, %d bytes", "rows", "bytes").alias("value"), F.lit(11).alias("_o"))
    return n.unionByName(k).unionByName(p).orderBy("_o", "section", "key").drop("_o")
