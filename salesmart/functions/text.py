"""Text tidying for names and codes typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, line breaks.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only spaces); inner text unchanged."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def name_key(c: str | Column) -> Column:
    """Grouping key for names: stripped and lower-cased; accents stay significant."""
    return F.lower(strip_space(c))


def tidy_code(c: str | Column) -> Column:
    """Product codes as keyed: stripped and upper-cased."""
    return F.upper(strip_space(c))


def equals_ignore_case(c: str | Column, value: str | None) -> Column:
    """Case-insensitive equality with a parameter; a null parameter matches nothing."""
    if value is None:
        return F.lit(False)
    return F.lower(_col(c)) == F.lit(value.lower())
