"""The contract export as the source system writes it: CSV with headers of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Headers of the export that are not the column's name in other case.
HEADERS = {
    "Damages/ Lost provision": "damages_lost_provision",
    "For Complaints Penalty (Festive)": "complaints_penalty_festive",
    "puchase_margin_off_invoice_enable": "purchase_margin_off_invoice_enable",
    "Target based incentives": "target_based_incentives",
}
# The export repeats complaints_penalty_enable under this header.
DROPPED = "complaints_penalty_enable1"
DATE_COLUMNS = ("execution_date", "effective_date", "updated_at")
# Comments that later exports carry; NULL in earlier ones.
COMMENT_COLUMNS = ("margin_comment", "non_margin_comment")


def column_name(header: str) -> str:
    """Table column of a header: 'Payout_Frequency' and 'Payout Frequency' are payout_frequency."""
    header = header.replace("﻿", "").strip()
    return HEADERS.get(header, header.lower().replace(" ", "_"))


def read_contract_export(spark: SparkSession, path: str) -> DataFrame:
    """The export's records under the table's column names: text, but for three dates.

    Text is kept as written, with its commas, quotes, line breaks and outer spaces; empty text is NULL.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    table = raw.toDF(*[column_name(c) for c in raw.columns]).drop(DROPPED)
    columns = {c: F.nullif(c, F.lit("")) for c in table.columns}
    for c in DATE_COLUMNS:
        if c in columns:
            text = F.trim(c)
            columns[c] = F.coalesce(text.try_cast("timestamp_ntz"), F.try_to_timestamp(text, F.lit("dd/MM/yyyy")).cast("timestamp_ntz"))
    missing = {c: F.lit(None).cast("string") for c in COMMENT_COLUMNS if c not in columns}
    return table.select(*[v.alias(c) for c, v in (columns | missing).items()])
