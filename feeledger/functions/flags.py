"""Yes / No / not-set switches of contract clauses.

Clause switches arrive as 'Yes', ' yes', 'NO ', '', 'NaN' or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _norm(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(F.coalesce(col, F.lit(""))))


def is_yes(c) -> Column:
    """True when the switch reads YES after trim and upper case (never NULL)."""
    return _norm(c) == "YES"


def is_no(c) -> Column:
    return _norm(c) == "NO"


def not_set(c) -> Column:
    """Neither yes nor no: NULL, blank and 'NaN' all count as not set."""
    return ~_norm(c).isin("YES", "NO")


# Wider enable test used by the recall extract.
ENABLED_WORDS = ("YES", "TRUE", "Y", "1")


def is_enabled(c) -> Column:
    return _norm(c).isin(*ENABLED_WORDS)
