"""Label expressions: defaults for blank values, asset and targeting labels,
column-group predicates over several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Targeting types that are recommendation assets; they are shown as words.
ASSETS = ("REPEAT_ORDER_SUGGESTION", "PRODUCT_SHELF", "RECOMMENDATION", "NEXT_PRODUCT_RECOMMENDATION",
          "CONTINUE_BROWSING_RECOMMENDATION")


def default_label(c, text: str = "Not set") -> Column:
    """NULL or blank text becomes ``text``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(F.trim(col), F.lit("")), F.lit(text))


def asset_label(c) -> Column:
    """A recommendation asset in words ('Product shelf'); other values pass through."""
    col = F.col(c) if isinstance(c, str) else c
    words = F.lower(F.replace(col, F.lit("_"), F.lit(" ")))
    shown = F.concat(F.upper(F.substring(words, 1, 1)), F.substring(words, 2, 100))
    return F.when(col.isin(*ASSETS), shown).otherwise(col)


def chain_label(product_type) -> Column:
    col = F.col(product_type) if isinstance(product_type, str) else product_type
    return F.when(col == "Cold", F.lit("Cold chain")).otherwise(F.lit("Ambient"))


def any_contains(df: DataFrame, columns: Sequence[str], text: str) -> Column:
    """True when any of the (text) columns contains ``text``, case-insensitive."""
    t = text.lower()
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.instr(F.lower(F.col(c).cast("string")), t) > 0, F.lit(False))
    return cond


def any_date_between(df: DataFrame, start, end) -> Column:
    """True when any date or timestamp column (by declared type) lies in [start, end]."""
    cond = F.lit(False)
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            cond = cond | F.coalesce(F.to_date(F.col(f.name)).between(F.lit(start), F.lit(end)), F.lit(False))
    return cond


def to_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the listed text columns to timestamps; unparseable values become NULL."""
    for c in columns:
        df = df.withColumn(c, F.try_to_timestamp(F.col(c).cast("string")))
    return df


LIVE_BLACKLIST = ("ARCHIVED", "REJECTED")
LIVE_WHITELIST = ("APPROVED", "PENDING APPROVAL")


def live_contracts(df: DataFrame, mode: str = "blacklist", state_col: str = "contract_state") -> DataFrame:
    """Contracts that count: all but archived and rejected ('blacklist'), or
    only approved and pending ('whitelist')."""
    if mode == "whitelist":
        return df.where(F.col(state_col).isin(*LIVE_WHITELIST))
    return df.where(~F.col(state_col).isin(*LIVE_BLACKLIST))
