"""Key normalisation and text matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c) -> Column:
    """Upper case, runs of white space collapsed to one space, trimmed.

    Parentheses are part of a name, so 'X (East)' and 'X (West)' stay apart.
    NULL stays NULL.
    """
    return F.trim(F.regexp_replace(F.upper(_col(c)), r"\s+", " "))


def lower_trim(c) -> Column:
    """The older dashboard's city key."""
    return F.lower(F.trim(_col(c)))


def entity_token(c) -> Column:
    """Upper case with every non-alphanumeric character removed."""
    return F.regexp_replace(F.upper(_col(c)), "[^A-Z0-9]", "")


def contains_literal(c, term: str | None) -> Column:
    """Case-insensitive literal substring test; a blank term matches all rows.

    ``%`` and ``_`` in the term are plain characters.
    """
    if term is None or not term.strip():
        return F.lit(True)
    return F.coalesce(F.instr(F.lower(_col(c)), term.lower()) > 0, F.lit(False))
