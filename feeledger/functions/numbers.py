"""Numbers written as text in contract terms ('Rs 1,500', '10000.0', 'TBD', 'NaN')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction. 'NaN', '5d' and
# '1e3' are not plain decimals (Spark's try_cast would accept some of them).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c) -> Column:
    """The trimmed text as a double when it is a plain decimal, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def numeric_text(c) -> Column:
    """Alias of :func:`plain_decimal` for readability at call sites."""
    return plain_decimal(c)


def first_number(c) -> Column:
    """First run of digits with an optional decimal part after removing commas.

    'Rs 1,500' gives 1500, '2.5 per unit' gives 2.5, 'nil' gives NULL.
    """
    found = F.regexp_extract(F.regexp_replace(_col(c), ",", ""), r"[0-9]+(\.[0-9]+)?", 0)
    return F.when(found != "", found.try_cast("double"))
