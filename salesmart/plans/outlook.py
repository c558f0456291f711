"""What the planners' forecasts mean: expected revenue, units to produce, and how good they were at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.money import NET_INVOICE, NET_SALES, gross_total, less_rate
from salesmart.operators.as_of import as_of
from salesmart.sources.schema import CELL
from salesmart.sources.star import Star

SERVICE_FACTOR = 1.645  # standard deviations of stock that cover 95 % of months

REVENUE_OUTLOOK_SQL = """
WITH f AS (
  SELECT f.*, c.market, year(f.date + INTERVAL 4 MONTH) AS fy FROM fact_forecast_monthly f JOIN dim_customer c USING (customer_code)
  WHERE f.forecast_quantity IS NOT NULL AND date_trunc('month', f.date) > (SELECT date_trunc('month', max(date)) FROM fact_sales_monthly)
), v AS (
  SELECT f.market, f.date, f.forecast_quantity AS q,
    (SELECT arg_max(g.gross_price, g.fiscal_year) FROM fact_gross_price g
     WHERE g.product_code = f.product_code AND g.fiscal_year <= f.fy) AS price,
    (SELECT arg_max(i.pre_invoice_discount_pct, i.fiscal_year) FROM fact_pre_invoice_deductions i
     WHERE i.customer_code = f.customer_code AND i.fiscal_year <= f.fy) AS pre,
    (SELECT arg_max(o.discounts_pct + o.other_deductions_pct, o.date) FROM fact_post_invoice_deductions o
     WHERE o.product_code = f.product_code AND o.customer_code = f.customer_code AND o.date <= f.date
       AND o.other_deductions_pct IS NOT NULL) AS post
  FROM f
), g AS (SELECT *, CASE WHEN pre + post IS NOT NULL THEN round(q * price, 2)::DECIMAL(18,2) END AS gross FROM v)
SELECT market, date, sum(q)::BIGINT, coalesce(sum(q) FILTER (WHERE gross IS NULL), 0)::BIGINT,
  coalesce(sum(gross), 0), coalesce(sum(((gross * (1 - pre))::DECIMAL(25,6) * (1 - post))::DECIMAL(38,10)), 0)
FROM g GROUP BY ALL"""

PRODUCTION_PLAN_SQL = """
WITH last AS (SELECT date_trunc('month', max(date))::DATE AS m FROM fact_sales_monthly),
units AS (
  SELECT product_code, date_trunc('month', date)::DATE AS month, sum(sold) AS sold, sum(forecast) AS forecast, sum(planned) AS planned
  FROM (SELECT product_code, date, coalesce(sold_quantity, 0) AS sold, 0 AS forecast, 0 AS planned FROM fact_sales_monthly
        UNION ALL SELECT product_code, date, 0, coalesce(forecast_quantity, 0), 1 FROM fact_forecast_monthly)
  WHERE product_code IN (SELECT product_code FROM dim_product) GROUP BY ALL
), stock AS (
  SELECT product_code, 1.645 * sqrt(avg(((sold - forecast) * (sold - forecast))::DOUBLE)) AS safety_stock FROM units, last
  WHERE month > m - INTERVAL 12 MONTH AND month <= m GROUP BY product_code
)
SELECT product_code, month, forecast::BIGINT, safety_stock, forecast::DOUBLE + safety_stock
FROM units CROSS JOIN last LEFT JOIN stock USING (product_code) WHERE month > m AND planned > 0"""

FORECAST_ACCURACY_AS_KNOWN_20220228_SQL = """
WITH known AS (
  SELECT date, product_code, customer_code, arg_max(forecast_quantity, created_on) AS forecast FROM fact_forecast_versions
  WHERE created_on <= DATE '2022-02-28' AND forecast_quantity IS NOT NULL
    AND date > DATE '2022-02-28' AND date <= (SELECT max(date) FROM fact_sales_monthly) GROUP BY ALL
), sold AS (SELECT date, product_code, customer_code, sum(sold_quantity) AS sold FROM fact_sales_monthly GROUP BY ALL),
t AS (
  SELECT customer_code, sum(coalesce(sold, 0))::BIGINT AS s, sum(forecast)::BIGINT AS f, sum(abs(forecast - coalesce(sold, 0)))::BIGINT AS e
  FROM known LEFT JOIN sold USING (date, product_code, customer_code) GROUP BY ALL
)
SELECT customer_code, customer, market, s, f, e, greatest(100 - (e * 100)::DOUBLE / nullif(f, 0), CASE WHEN f <> 0 THEN 0 END)
FROM t JOIN dim_customer USING (customer_code)"""


def _month(date: str | Column) -> Column:
    return F.trunc(date, "month")


def _last_sale(star: Star) -> Column:
    return star.sales.agg(F.max("date")).scalar()


def revenue_outlook(spark: SparkSession, path: str) -> DataFrame:
    """Expected gross and net sales per market and coming month, at the latest known prices, discounts and deductions.

    Forecasts that lack any of these are counted in ``unvalued_quantity`` and add no revenue.
    """
    star = Star.read(spark, path)
    coming = star.forecasts.where(F.col("forecast_quantity").isNotNull() & (_month("date") > _month(_last_sale(star))))
    rows = coming.join(star.customers.select("customer_code", "market"), "customer_code").withColumn("fiscal_year", fiscal_year_of("date"))
    post = star.post_invoice.where(F.col("other_deductions_pct").isNotNull()).select(
        *CELL, (F.col("discounts_pct") + F.col("other_deductions_pct")).cast("decimal(6,4)").alias("post_invoice_discount")
    )
    priced = as_of(rows, star.gross_prices, ["product_code"], "fiscal_year", "fiscal_year")
    priced = as_of(priced, star.pre_invoice, ["customer_code"], "fiscal_year", "fiscal_year")
    priced = as_of(priced, post, ["product_code", "customer_code"], "date", "date")
    known = F.col("pre_invoice_discount_pct").isNotNull() & F.col("post_invoice_discount").isNotNull()
    valued = (
        priced.withColumn("gross", F.when(known, gross_total("forecast_quantity", "gross_price")))
        .withColumn("net_invoice", less_rate("gross", "pre_invoice_discount_pct", NET_INVOICE))
        .withColumn("net", less_rate("net_invoice", "post_invoice_discount", NET_SALES))
    )
    unvalued = F.when(F.col("gross").isNull(), F.col("forecast_quantity")).otherwise(0)
    return valued.groupBy("market", "date").agg(
        F.sum("forecast_quantity").alias("forecast_quantity"),
        F.sum(unvalued).alias("unvalued_quantity"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(38,2)").alias("gross_sales"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,10)").alias("net_sales"),
    )


def production_plan(spark: SparkSession, path: str) -> DataFrame:
    """Units to have ready per product and coming month: the forecast and a safety stock for its past errors."""
    star = Star.read(spark, path)
    last = _month(_last_sale(star))
    products = star.products.select("product_code").distinct()

    def monthly(rows: DataFrame, quantity: str, name: str) -> DataFrame:
        units = F.sum(F.coalesce(quantity, F.lit(0))).alias(name)
        return rows.groupBy("product_code", _month("date").alias("month")).agg(units).join(products, "product_code", "left_semi")

    forecast = monthly(star.forecasts, "forecast_quantity", "forecast_quantity")
    both = monthly(star.sales, "sold_quantity", "sold").join(forecast, ["product_code", "month"], "full")
    past = both.where((F.col("month") > F.add_months(last, -12)) & (F.col("month") <= last))
    error = (F.coalesce("sold", F.lit(0)) - F.coalesce("forecast_quantity", F.lit(0))).cast("double")
    stock = past.groupBy("product_code").agg((SERVICE_FACTOR * F.sqrt(F.avg(error * error))).alias("safety_stock"))
    coming = forecast.where(F.col("month") > last).join(stock, "product_code", "left")
    needed = F.col("forecast_quantity") + F.col("safety_stock")
    return coming.select("product_code", "month", "forecast_quantity", "safety_stock", needed.alias("needed_quantity"))


def forecast_accuracy_as_known(spark: SparkSession, path: str, day: dt.date = dt.date(2022, 2, 28)) -> DataFrame:
    """Accuracy per customer of the forecasts as they stood on ``day``, for the months sold since; best first.

    Of each cell's archived versions the newest up to that day counts.  It is found by an
    aggregation, so the archive is read once and its versions never meet the sales.
    """
    star = Star.read(spark, path)
    made = (F.col("created_on") <= day) & F.col("forecast_quantity").isNotNull()
    judged = (F.col("date") > day) & (F.col("date") <= _last_sale(star))
    known = star.forecast_versions.where(made & judged).groupBy(CELL).agg(F.max_by("forecast_quantity", "created_on").alias("forecast"))
    sold = star.sales.where(F.col("date") > day).groupBy(CELL).agg(F.sum("sold_quantity").alias("sold"))
    cells = known.join(sold, CELL, "left").withColumn("sold", F.coalesce("sold", F.lit(0)))
    totals = cells.groupBy("customer_code").agg(
        F.sum("sold").alias("sold_quantity"),
        F.sum("forecast").alias("forecast_quantity"),
        F.sum(F.abs(F.col("forecast") - F.col("sold"))).alias("abs_err"),
    )
    accuracy = 100 - F.try_divide((F.col("abs_err") * 100).cast("double"), F.col("forecast_quantity").cast("double"))
    named = totals.join(star.customers.select("customer_code", "customer", "market"), "customer_code")
    return named.select(
        *["customer_code", "customer", "market", "sold_quantity", "forecast_quantity", "abs_err"],
        F.when(accuracy < 0, 0.0).otherwise(accuracy).alias("forecast_accuracy"),
    ).orderBy(F.desc("forecast_accuracy"))
