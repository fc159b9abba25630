"""Calendar helpers: days, months and the IST day of epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IST_OFFSET_SECONDS = 19800  # +05:30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c) -> Column:
    """Calendar date of a timestamp (no zone shift)."""
    return F.to_date(_col(c))


def month_start(c) -> Column:
    """First day of the month as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_text(c) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def month_index(c) -> Column:
    """Months since year 0, so differences count month boundaries."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d)


SECONDS_PER_DAY = 86400


def ist_day(epoch_seconds) -> Column:
    """Calendar date of epoch seconds shifted to IST, read as UTC.

    Day arithmetic on the number itself, so the result does not depend on the
    session time zone.
    """
    days = F.floor((_col(epoch_seconds) + IST_OFFSET_SECONDS) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def month_text_to_date(text: str | None):
    """'yyyy-MM' parameter to the first day of that month (a Python date)."""
    import datetime as _dt
    if text is None or text == "":
        return None
    y, m = text.split("-")[:2]
    return _dt.date(int(y), int(m), 1)
