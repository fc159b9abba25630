"""Satellite fee lines without re-pulled and repeated rows, so that each is billed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.copies import mark_copies
from feeledger.operators.notes import note_rows
from feeledger.session import scratch_path
from feeledger.sinks.tables import write_section_rows, write_tables
from feeledger.sources import read_table


def clean_fee_actuals(fee: DataFrame, out_dir: str) -> DataFrame:
    """Write ``fee_actuals_clean``, ``fee_actuals_removed`` and notes under ``out_dir``; return the clean lines.

    Rows that differ only in ``src_file`` are copies of one fee line. The line keeps its smallest file that is not
    a recovered pull, and ``copies`` counts the rows it stands for. The removed table has the other rows, with
    ``copies`` as the number removed of each. A note for each month states the removed rows and their fee.
    """
    spark, folder = fee.sparkSession, scratch_path(fee.sparkSession, "fee-copies")
    mark_copies(fee, "src_file", F.contains("src_file", F.lit("recovered"))).write.parquet(folder)
    marked = spark.read.parquet(folder)
    removed = marked.withColumn("copies", F.col("rows") - F.col("kept").cast("long")).where("copies > 0")
    clean, gone = write_tables({"fee_actuals_clean": marked.where("kept").select(*fee.columns, "copies"),
                                "fee_actuals_removed": removed.select(*fee.columns, "copies")}, out_dir)
    months = spark.read.parquet(gone).groupBy(F.date_format("insert_ds_ist", "yyyy-MM").alias("month")).agg(
        F.sum("copies").alias("rows"), F.round(F.sum(F.col("sat_fee_applicable") * F.col("copies")), 2).alias("fee"))
    write_section_rows(note_rows(months, "fee copies", "info", F.col("month"),
                                 F.format_string("%d copies with a fee of %.2f were removed", "rows", "fee")).drop("section"),
                       out_dir, "notes", "fee copies")
    return spark.read.parquet(clean)


def run_clean_fee_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_fee_actuals(read_table(spark, data_dir, "fee_actuals"), scratch_path(spark, "clean-fees"))


FEE_ACTUALS_CLEAN_SQL = """
SELECT * EXCLUDE (src_file), coalesce(min(src_file) FILTER (WHERE NOT contains(src_file, 'recovered')), min(src_file)) AS src_file,
       count(*) AS copies
FROM fee_actuals GROUP BY ALL
"""
