"""The fiscal calendar: years run September to August, named for the year they end in.

September 2020 opens fiscal 2021.  Quarters are Sep-Nov Q1, Dec-Feb Q2,
Mar-May Q3 and Jun-Aug Q4.

The expressions are native Column expressions, so they stay inside whole-stage
code generation.  Filters use half-open date ranges rather than
``fiscal_year(date) = y``: a range on the raw ``date`` column is pushed into
the Parquet scan, a function of it is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Months added to a calendar date to land in its fiscal year.
FISCAL_SHIFT_MONTHS = 4
# First calendar month of a fiscal year.
FISCAL_START_MONTH = 9
QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(date: str | Column) -> Column:
    """Fiscal year of a date: the calendar year of the date plus four months."""
    return F.year(F.add_months(_col(date), FISCAL_SHIFT_MONTHS)).cast("int")


def fiscal_quarter(date: str | Column) -> Column:
    """'Q1' for Sep-Nov, 'Q2' Dec-Feb, 'Q3' Mar-May, 'Q4' Jun-Aug (and for a null date)."""
    m = F.month(_col(date))
    return (
        F.when(m.isin(9, 10, 11), F.lit("Q1"))
        .when(m.isin(12, 1, 2), F.lit("Q2"))
        .when(m.isin(3, 4, 5), F.lit("Q3"))
        .otherwise(F.lit("Q4"))
    )


def month_start(date: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(date), "month")


def month_index(date: str | Column) -> Column:
    """Months since year 0, so that calendar months can be counted and compared."""
    return (F.year(_col(date)) * 12 + F.month(_col(date)) - 1).cast("int")


def fiscal_year_of_index(index: str | Column) -> Column:
    """Fiscal year of a month given by :func:`month_index`."""
    return F.floor((_col(index) + FISCAL_SHIFT_MONTHS) / 12).cast("int")


def fiscal_year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """Half-open calendar range ``[start, end)`` of a fiscal year."""
    return dt.date(year - 1, FISCAL_START_MONTH, 1), dt.date(year, FISCAL_START_MONTH, 1)


def fiscal_quarter_bounds(year: int, quarter: str) -> tuple[dt.date, dt.date]:
    """Half-open calendar range ``[start, end)`` of a fiscal quarter."""
    index = QUARTERS.index(quarter.strip().upper())
    start_month = FISCAL_START_MONTH + 3 * index
    start = dt.date(year - 1 + (start_month - 1) // 12, (start_month - 1) % 12 + 1, 1)
    end_month = start_month + 3
    end = dt.date(year - 1 + (end_month - 1) // 12, (end_month - 1) % 12 + 1, 1)
    return start, end


def in_fiscal_year(date: str | Column, year: int) -> Column:
    """Predicate on the raw date that Parquet scans can use to skip row groups."""
    start, end = fiscal_year_bounds(year)
    d = _col(date)
    return (d >= F.lit(start)) & (d < F.lit(end))


def in_fiscal_quarter(date: str | Column, year: int, quarter: str) -> Column:
    start, end = fiscal_quarter_bounds(year, quarter)
    d = _col(date)
    return (d >= F.lit(start)) & (d < F.lit(end))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``fiscal_year(d)`` and ``fiscal_quarter(d)`` as SQL functions.

    They are SQL-bodied temporary functions, which Catalyst inlines into native
    expressions; no Python runs per row.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fiscal_year(d DATE) RETURNS INT "
        f"RETURN CAST(year(add_months(d, {FISCAL_SHIFT_MONTHS})) AS INT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fiscal_quarter(d DATE) RETURNS STRING RETURN "
        "CASE WHEN month(d) IN (9, 10, 11) THEN 'Q1' WHEN month(d) IN (12, 1, 2) THEN 'Q2' "
        "WHEN month(d) IN (3, 4, 5) THEN 'Q3' ELSE 'Q4' END"
    )
