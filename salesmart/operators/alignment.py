"""Pairing actual sales with forecasts, and forecast error measures.

``cell_pairs`` aggregates each side to one row per sales cell before one full
outer join.  Both aggregations hash-partition on the cell columns, so the join
reuses that partitioning and adds no further exchange; partial aggregation runs
before each shuffle, so repeated rows and a hot customer are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.fiscal import in_fiscal_year
from salesmart.functions.money import percent_of
from salesmart.sources.schema import CELL


def cell_pairs(sales: DataFrame, forecasts: DataFrame, fiscal_year: int | None = None) -> DataFrame:
    """One row per cell found in either fact, with each side's summed quantity.

    ``sold_quantity`` / ``forecast_quantity`` are null when all of the side's
    rows are null and null (not zero) when the side has no row; ``has_sales`` and
    ``has_forecast`` tell the two apart.
    """
    if fiscal_year is not None:
        sales = sales.where(in_fiscal_year("date", fiscal_year))
        forecasts = forecasts.where(in_fiscal_year("date", fiscal_year))
    sold = sales.groupBy(*CELL).agg(
        F.sum("sold_quantity").alias("sold_quantity"), F.lit(True).alias("has_sales")
    )
    planned = forecasts.groupBy(*CELL).agg(
        F.sum("forecast_quantity").alias("forecast_quantity"), F.lit(True).alias("has_forecast")
    )
    paired = sold.join(planned, CELL, "full")
    return paired.select(
        "date",
        fiscal_year_of("date").alias("fiscal_year"),
        "product_code",
        "customer_code",
        "sold_quantity",
        "forecast_quantity",
        F.coalesce("has_sales", F.lit(False)).alias("has_sales"),
        F.coalesce("has_forecast", F.lit(False)).alias("has_forecast"),
    )


def aligned(sales: DataFrame, forecasts: DataFrame, fiscal_year: int | None = None) -> DataFrame:
    """Actuals and forecasts per cell, keeping every key; a missing side counts as zero."""
    pairs = cell_pairs(sales, forecasts, fiscal_year)
    return pairs.select(
        "date",
        "fiscal_year",
        "product_code",
        "customer_code",
        F.when(F.col("has_sales"), F.col("sold_quantity"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("sold_quantity"),
        F.when(F.col("has_forecast"), F.col("forecast_quantity"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("forecast_quantity"),
    )


def key_losing_union(
    sales: DataFrame, forecasts: DataFrame, fiscal_year: int | None = None
) -> DataFrame:
    """The original report's pairing, kept for comparison.

    Sales rows pair with matching forecast rows (or a null forecast); forecast
    rows pair with matching sales rows but take every column except the forecast
    from the sales side, so an unmatched forecast loses its keys.  The distinct
    union of both halves is one full outer join of the rows followed by
    ``distinct``: matched pairs appear in both halves identically.
    """
    if fiscal_year is not None:
        sales = sales.where(in_fiscal_year("date", fiscal_year))
        forecasts = forecasts.where(in_fiscal_year("date", fiscal_year))
    s = sales.select(*CELL, "sold_quantity", F.lit(True).alias("_sale"))
    f = forecasts.select(
        *[F.col(c).alias(f"_f_{c}") for c in CELL], "forecast_quantity"
    )
    cond = [s[c] == f[f"_f_{c}"] for c in CELL]
    paired = s.join(f, cond, "full")
    return paired.select(
        "date",
        fiscal_year_of("date").alias("fiscal_year"),
        "product_code",
        "customer_code",
        F.col("sold_quantity").cast("bigint").alias("sold_quantity"),
        F.col("forecast_quantity").cast("bigint").alias("forecast_quantity"),
    ).distinct()


def error_measures(rows: DataFrame, group: list[str | Column]) -> DataFrame:
    """Forecast totals and errors per group, in one aggregation.

    err = forecast - sold (positive means over-forecast), counted only where both
    quantities are present; the absolute value is taken per row before summing.
    Both percentages divide by the total forecast, and are null when it is zero
    or null.
    """
    both = F.col("sold_quantity").isNotNull() & F.col("forecast_quantity").isNotNull()
    err = F.when(both, F.col("forecast_quantity") - F.col("sold_quantity"))
    totals = rows.groupBy(*group).agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"),
        F.sum("forecast_quantity").cast("bigint").alias("forecast_quantity"),
        F.sum(err).cast("bigint").alias("net_err"),
        F.sum(F.abs(err)).cast("bigint").alias("abs_err"),
    )
    return totals.withColumn(
        "net_err_pct", percent_of("net_err", "forecast_quantity")
    ).withColumn("abs_err_pct", percent_of("abs_err", "forecast_quantity"))


def accuracy(abs_err_pct: str | Column = "abs_err_pct") -> Column:
    """100 - abs_err_pct, floored at 0 above 100% error; null stays null."""
    pct = F.col(abs_err_pct) if isinstance(abs_err_pct, str) else abs_err_pct
    return F.when(pct > F.lit(100.0), F.lit(0.0)).otherwise(F.lit(100.0) - pct)
