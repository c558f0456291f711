"""Supply-chain reports: actuals against forecasts, error and accuracy.

Two pairings exist.  The aligned pairing keeps every cell key and counts a
missing side as zero, so unforecast sales and unsold forecasts both count as
error; it is the default input of every report.  The key-losing union
reproduces the original report's pairing, in which forecasts without a sale
lose their keys and drop out of any per-customer or per-year view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.alignment import (
    accuracy,
    aligned,
    cell_pairs,
    error_measures,
    key_losing_union,
)
from salesmart.functions.money import less_rate
from salesmart.session import checkpoint_root
from salesmart.sources.star import Star

_FY = "CAST(year({d} + INTERVAL 4 MONTH) AS INTEGER)"

ALIGNED_CTE = f"""
sold AS (
  SELECT date, product_code, customer_code, sum(sold_quantity) AS q, true AS present
  FROM fact_sales_monthly GROUP BY 1, 2, 3
),
planned AS (
  SELECT date, product_code, customer_code, sum(forecast_quantity) AS q, true AS present
  FROM fact_forecast_monthly GROUP BY 1, 2, 3
),
cells AS (
  SELECT coalesce(s.date, f.date) AS date, coalesce(s.product_code, f.product_code) AS product_code,
         coalesce(s.customer_code, f.customer_code) AS customer_code,
         s.q AS sold, f.q AS planned, s.present IS NOT NULL AS has_sales,
         f.present IS NOT NULL AS has_forecast
  FROM sold s FULL JOIN planned f
    ON s.date = f.date AND s.product_code = f.product_code AND s.customer_code = f.customer_code
),
actuals_forecast_aligned AS (
  SELECT date, {_FY.format(d='date')} AS fiscal_year, product_code, customer_code,
         CAST(CASE WHEN has_sales THEN sold ELSE 0 END AS BIGINT) AS sold_quantity,
         CAST(CASE WHEN has_forecast THEN planned ELSE 0 END AS BIGINT) AS forecast_quantity
  FROM cells
)"""

UNION_CTE = f"""
actuals_forecast_union AS (
  SELECT s.date, {_FY.format(d='s.date')} AS fiscal_year, s.product_code, s.customer_code,
         CAST(s.sold_quantity AS BIGINT) AS sold_quantity,
         CAST(f.forecast_quantity AS BIGINT) AS forecast_quantity
  FROM fact_sales_monthly s LEFT JOIN fact_forecast_monthly f
    ON s.date = f.date AND s.product_code = f.product_code AND s.customer_code = f.customer_code
  UNION
  SELECT s.date, {_FY.format(d='s.date')} AS fiscal_year, s.product_code, s.customer_code,
         CAST(s.sold_quantity AS BIGINT) AS sold_quantity,
         CAST(f.forecast_quantity AS BIGINT) AS forecast_quantity
  FROM fact_forecast_monthly f LEFT JOIN fact_sales_monthly s
    ON s.date = f.date AND s.product_code = f.product_code AND s.customer_code = f.customer_code
)"""

ERROR_COLUMNS_SQL = """
  CAST(sum(sold_quantity) AS BIGINT) AS sold_quantity,
  CAST(sum(forecast_quantity) AS BIGINT) AS forecast_quantity,
  CAST(sum(CASE WHEN sold_quantity IS NOT NULL AND forecast_quantity IS NOT NULL
                THEN forecast_quantity - sold_quantity END) AS BIGINT) AS net_err,
  CAST(sum(CASE WHEN sold_quantity IS NOT NULL AND forecast_quantity IS NOT NULL
                THEN abs(forecast_quantity - sold_quantity) END) AS BIGINT) AS abs_err"""

PCT_COLUMNS_SQL = """
  CAST(net_err AS DOUBLE) * 100.0 / NULLIF(CAST(forecast_quantity AS DOUBLE), 0) AS net_err_pct,
  CAST(abs_err AS DOUBLE) * 100.0 / NULLIF(CAST(forecast_quantity AS DOUBLE), 0) AS abs_err_pct"""

ACCURACY_SQL = "CASE WHEN abs_err_pct > 100 THEN 0.0 ELSE 100.0 - abs_err_pct END"

ACTUALS_FORECAST_ALIGNED_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM actuals_forecast_aligned"
ACTUALS_FORECAST_UNION_SQL = f"WITH {UNION_CTE} SELECT * FROM actuals_forecast_union"

FORECAST_ERROR_2021_SQL = f"""
WITH {ALIGNED_CTE}, e AS (
  SELECT customer_code, {ERROR_COLUMNS_SQL}
  FROM actuals_forecast_aligned WHERE fiscal_year = 2021 GROUP BY customer_code
)
SELECT customer_code, net_err, abs_err, {PCT_COLUMNS_SQL}
FROM e ORDER BY abs_err_pct ASC NULLS FIRST"""

FORECAST_ERROR_SNAPSHOT_2021_SQL = f"""
WITH {ALIGNED_CTE}, e AS (
  SELECT customer_code, {ERROR_COLUMNS_SQL}
  FROM actuals_forecast_aligned WHERE fiscal_year = 2021 GROUP BY customer_code
)
SELECT customer_code, sold_quantity, forecast_quantity, net_err, abs_err, {PCT_COLUMNS_SQL}
FROM e"""


def _accuracy_by_customer_sql(source_cte: str, source: str) -> str:
    return f"""
WITH {source_cte}, e AS (
  SELECT customer_code, {ERROR_COLUMNS_SQL}
  FROM {source} WHERE fiscal_year = 2021 GROUP BY customer_code
), p AS (SELECT *, {PCT_COLUMNS_SQL} FROM e)
SELECT p.customer_code, p.sold_quantity, p.forecast_quantity, c.customer, c.market,
       {ACCURACY_SQL} AS forecast_accuracy
FROM p JOIN dim_customer c ON c.customer_code = p.customer_code
ORDER BY forecast_accuracy DESC"""


FORECAST_ACCURACY_2021_SQL = _accuracy_by_customer_sql(ALIGNED_CTE, "actuals_forecast_aligned")
FORECAST_ACCURACY_UNION_FORM_2021_SQL = _accuracy_by_customer_sql(UNION_CTE, "actuals_forecast_union")

FORECAST_ACCURACY_BY_MARKET_SQL = f"""
WITH {ALIGNED_CTE}, e AS (
  SELECT c.market, a.fiscal_year, {ERROR_COLUMNS_SQL}
  FROM actuals_forecast_aligned a JOIN dim_customer c ON c.customer_code = a.customer_code
  GROUP BY 1, 2
), p AS (SELECT *, {PCT_COLUMNS_SQL} FROM e)
SELECT market, fiscal_year, sold_quantity, forecast_quantity, net_err_pct, abs_err_pct,
       {ACCURACY_SQL} AS forecast_accuracy
FROM p"""

FORECAST_ACCURACY_BY_DIVISION_SQL = f"""
WITH {ALIGNED_CTE}, e AS (
  SELECT d.division, a.fiscal_year, {ERROR_COLUMNS_SQL}
  FROM actuals_forecast_aligned a JOIN dim_product d ON d.product_code = a.product_code
  GROUP BY 1, 2
), p AS (SELECT *, {PCT_COLUMNS_SQL} FROM e)
SELECT division, fiscal_year, sold_quantity, forecast_quantity, net_err_pct, abs_err_pct,
       {ACCURACY_SQL} AS forecast_accuracy
FROM p"""

FORECAST_BIAS_BY_MONTH_SQL = f"""
WITH {ALIGNED_CTE}, e AS (
  SELECT date, {ERROR_COLUMNS_SQL} FROM actuals_forecast_aligned GROUP BY date
)
SELECT date, sold_quantity, forecast_quantity, net_err,
       CAST(net_err AS DOUBLE) * 100.0 / NULLIF(CAST(forecast_quantity AS DOUBLE), 0) AS net_err_pct
FROM e"""

FORECAST_COVERAGE_GAPS_SQL = f"""
WITH {ALIGNED_CTE}
SELECT c.market, {_FY.format(d='x.date')} AS fiscal_year,
       CAST(count(*) FILTER (WHERE has_sales AND NOT has_forecast) AS BIGINT) AS unforecast_cells,
       CAST(coalesce(sum(sold) FILTER (WHERE has_sales AND NOT has_forecast), 0) AS BIGINT)
         AS unforecast_units,
       CAST(count(*) FILTER (WHERE has_forecast AND NOT has_sales) AS BIGINT) AS unsold_cells,
       CAST(coalesce(sum(planned) FILTER (WHERE has_forecast AND NOT has_sales), 0) AS BIGINT)
         AS unsold_units
FROM cells x JOIN dim_customer c ON c.customer_code = x.customer_code
GROUP BY 1, 2"""


FORECAST_VALUE_AT_RISK_SQL = f"""
WITH {ALIGNED_CTE}, priced AS (
  SELECT c.market, a.fiscal_year, a.forecast_quantity - a.sold_quantity AS err,
         CAST(g.gross_price * (1 - pre.pre_invoice_discount_pct) AS DECIMAL(22,8)) AS unit_value
  FROM actuals_forecast_aligned a
  JOIN dim_customer c ON c.customer_code = a.customer_code
  LEFT JOIN fact_gross_price g ON g.product_code = a.product_code AND g.fiscal_year = a.fiscal_year
  LEFT JOIN fact_pre_invoice_deductions pre
    ON pre.customer_code = a.customer_code AND pre.fiscal_year = a.fiscal_year
  WHERE a.sold_quantity IS NOT NULL AND a.forecast_quantity IS NOT NULL
)
SELECT market, fiscal_year,
       CAST(coalesce(sum(greatest(err, 0)), 0) AS BIGINT) AS over_forecast_units,
       CAST(coalesce(sum(greatest(-err, 0)), 0) AS BIGINT) AS under_forecast_units,
       CAST(coalesce(sum(CAST(greatest(err, 0) AS DECIMAL(15,0)) * unit_value), 0) AS DECIMAL(38,8))
         AS over_forecast_value,
       CAST(coalesce(sum(CAST(greatest(-err, 0) AS DECIMAL(15,0)) * unit_value), 0) AS DECIMAL(38,8))
         AS under_forecast_value,
       CAST(coalesce(sum(abs(err)) FILTER (WHERE unit_value IS NULL), 0) AS BIGINT) AS unpriced_error_units
FROM priced GROUP BY 1, 2"""


def actuals_forecast_aligned(spark: SparkSession, path: str) -> DataFrame:
    """Actuals and forecasts per sales cell, keeping every key; a missing side is zero."""
    star = Star.read(spark, path)
    return aligned(star.sales, star.forecasts)


def actuals_forecast_union(spark: SparkSession, path: str) -> DataFrame:
    """The original report's key-losing pairing of actuals and forecasts."""
    star = Star.read(spark, path)
    return key_losing_union(star.sales, star.forecasts)


def _customer_errors(star: Star, fiscal_year: int, source: str) -> DataFrame:
    if source == "aligned":
        rows = aligned(star.sales, star.forecasts, fiscal_year)
    elif source == "union":
        rows = key_losing_union(star.sales, star.forecasts, fiscal_year).where(
            F.col("customer_code").isNotNull()
        )
    else:
        raise ValueError(f"unknown pairing {source!r}; use 'aligned' or 'union'")
    return error_measures(rows, ["customer_code"])


def forecast_error(spark: SparkSession, path: str, fiscal_year: int = 2021) -> DataFrame:
    """Net and absolute forecast error per customer code, smallest absolute error first."""
    errors = _customer_errors(Star.read(spark, path), fiscal_year, "aligned")
    return errors.select(
        "customer_code", "net_err", "abs_err", "net_err_pct", "abs_err_pct"
    ).orderBy(F.col("abs_err_pct").asc_nulls_first())


def _accuracy_by_customer(star: Star, fiscal_year: int, source: str) -> DataFrame:
    errors = _customer_errors(star, fiscal_year, source)
    customers = star.customers.select("customer_code", "customer", "market")
    return (
        errors.join(customers, "customer_code", "inner")
        .select(
            "customer_code",
            "sold_quantity",
            "forecast_quantity",
            "customer",
            "market",
            accuracy().alias("forecast_accuracy"),
        )
        .orderBy(F.col("forecast_accuracy").desc())
    )


def forecast_accuracy(
    spark: SparkSession, path: str, fiscal_year: int = 2021, source: str = "aligned"
) -> DataFrame:
    """Forecast accuracy per customer, floored at zero, with name and market, best first."""
    return _accuracy_by_customer(Star.read(spark, path), fiscal_year, source)


def forecast_accuracy_union_form(spark: SparkSession, path: str, fiscal_year: int = 2021) -> DataFrame:
    """Forecast accuracy per customer over the original key-losing pairing."""
    return _accuracy_by_customer(Star.read(spark, path), fiscal_year, "union")


def forecast_error_snapshot(
    spark: SparkSession, path: str, fiscal_year: int = 2021, view: str = "forecast_error_snapshot"
) -> DataFrame:
    """Per-customer totals and errors frozen for the session as temp view ``view``.

    The rows are written to the shared checkpoint folder (reliable checkpoint),
    so later changes to the inputs do not alter them and the snapshot survives
    the loss of an executor.
    """
    checkpoint_root(spark)
    errors = _customer_errors(Star.read(spark, path), fiscal_year, "aligned")
    frozen = errors.select(
        "customer_code",
        "sold_quantity",
        "forecast_quantity",
        "net_err",
        "abs_err",
        "net_err_pct",
        "abs_err_pct",
    ).checkpoint(eager=True)
    frozen.createOrReplaceTempView(view)
    return frozen


def _grouped_accuracy(star: Star, dim: DataFrame, key: str, attribute: str) -> DataFrame:
    rows = aligned(star.sales, star.forecasts).join(dim.select(key, attribute), key, "inner")
    errors = error_measures(rows, [attribute, "fiscal_year"])
    return errors.select(
        attribute,
        "fiscal_year",
        "sold_quantity",
        "forecast_quantity",
        "net_err_pct",
        "abs_err_pct",
        accuracy().alias("forecast_accuracy"),
    )


def forecast_accuracy_by_market(spark: SparkSession, path: str) -> DataFrame:
    """Forecast error and accuracy per market and fiscal year."""
    star = Star.read(spark, path)
    return _grouped_accuracy(star, star.customers, "customer_code", "market")


def forecast_accuracy_by_division(spark: SparkSession, path: str) -> DataFrame:
    """Forecast error and accuracy per product division and fiscal year."""
    star = Star.read(spark, path)
    return _grouped_accuracy(star, star.products, "product_code", "division")


def forecast_bias_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Monthly totals of actuals and forecasts with net forecast bias in percent."""
    star = Star.read(spark, path)
    errors = error_measures(aligned(star.sales, star.forecasts), ["date"])
    return errors.select("date", "sold_quantity", "forecast_quantity", "net_err", "net_err_pct")


def forecast_coverage_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Per market and year: sales cells without a forecast and forecast cells without a sale."""
    star = Star.read(spark, path)
    cells = cell_pairs(star.sales, star.forecasts).join(
        star.customers.select("customer_code", "market"), "customer_code", "inner"
    )
    unforecast = F.col("has_sales") & ~F.col("has_forecast")
    unsold = F.col("has_forecast") & ~F.col("has_sales")
    return cells.groupBy("market", "fiscal_year").agg(
        F.count_if(unforecast).cast("bigint").alias("unforecast_cells"),
        F.coalesce(F.sum(F.when(unforecast, F.col("sold_quantity"))), F.lit(0))
        .cast("bigint")
        .alias("unforecast_units"),
        F.count_if(unsold).cast("bigint").alias("unsold_cells"),
        F.coalesce(F.sum(F.when(unsold, F.col("forecast_quantity"))), F.lit(0))
        .cast("bigint")
        .alias("unsold_units"),
    )


def forecast_value_at_risk(spark: SparkSession, path: str) -> DataFrame:
    """Money tied up in forecast error per market and fiscal year.

    Over the aligned pairing, each cell's error (forecast less actual, where both
    are known) is split into over-forecast units (stock built for no sale) and
    under-forecast units (demand not planned for), each priced at the cell's net
    invoice unit value: the product's gross price for the fiscal year less the
    customer's pre-invoice discount.  Both exist for a forecast without a sale,
    unlike post-invoice rates.  Error in cells with no price or no discount rate
    is reported as ``unpriced_error_units`` instead of being valued at zero.

    Columns: market, fiscal_year, over_forecast_units, under_forecast_units,
    over_forecast_value, under_forecast_value (exact, decimal(38,8)),
    unpriced_error_units.
    """
    star = Star.read(spark, path)
    prices = star.gross_prices.select("product_code", "fiscal_year", "gross_price")
    rates = star.pre_invoice.select("customer_code", "fiscal_year", "pre_invoice_discount_pct")
    cells = (
        aligned(star.sales, star.forecasts)
        .where(F.col("sold_quantity").isNotNull() & F.col("forecast_quantity").isNotNull())
        .join(star.customers.select("customer_code", "market"), "customer_code", "inner")
        .join(prices, ["product_code", "fiscal_year"], "left")
        .join(rates, ["customer_code", "fiscal_year"], "left")
    )
    err = F.col("forecast_quantity") - F.col("sold_quantity")
    over = F.greatest(err, F.lit(0))
    under = F.greatest(-err, F.lit(0))
    # price x (1 - rate) is exact at scale 8; units as decimal(15,0) keep the
    # product within 38 digits, so no scale is dropped.
    unit_value = less_rate("gross_price", "pre_invoice_discount_pct", "decimal(22,8)")

    def valued(units):
        return F.coalesce(F.sum(units.cast("decimal(15,0)") * unit_value), F.lit(0)).cast("decimal(38,8)")

    def total(units):
        return F.coalesce(F.sum(units), F.lit(0)).cast("bigint")

    return cells.groupBy("market", "fiscal_year").agg(
        total(over).alias("over_forecast_units"),
        total(under).alias("under_forecast_units"),
        valued(over).alias("over_forecast_value"),
        valued(under).alias("under_forecast_value"),
        total(F.when(unit_value.isNull(), F.abs(err))).alias("unpriced_error_units"),
    )
