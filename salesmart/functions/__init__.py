"""Column expressions: fiscal calendar, exact money and name keys."""

from salesmart.functions.fiscal import (
    fiscal_quarter,
    fiscal_year,
    in_fiscal_quarter,
    in_fiscal_year,
    month_start,
    register_sql_functions,
)
from salesmart.functions.money import gross_total, in_millions, less_rate, percent_of
from salesmart.functions.text import name_key, strip_space, tidy_code

__all__ = [
    "fiscal_quarter",
    "fiscal_year",
    "gross_total",
    "in_fiscal_quarter",
    "in_fiscal_year",
    "in_millions",
    "less_rate",
    "month_start",
    "name_key",
    "percent_of",
    "register_sql_functions",
    "strip_space",
    "tidy_code",
]
