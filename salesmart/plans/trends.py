"""Trend reports: growth, running and moving totals, customer churn, price changes, ABC classes.

Windows here are always partitioned by a business key whose partitions are
bounded by the calendar (a market's months in one fiscal year, a product's
months), never by the amount of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.fiscal import month_start
from salesmart.functions.money import change_percent, percent_of
from salesmart.operators import waterfall
from salesmart.operators.running import global_running_sum
from salesmart.plans.revenue import WATERFALL_CTES
from salesmart.sources.star import Star

_FY = "CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER)"

YOY_NET_SALES_GROWTH_BY_MARKET_SQL = f"""
WITH {WATERFALL_CTES}, t AS (
  SELECT market, fiscal_year, CAST(sum(net_sales) AS DECIMAL(38,10)) AS net_sales
  FROM net_sales GROUP BY 1, 2
)
SELECT t.market, t.fiscal_year, t.net_sales, p.net_sales AS prev_net_sales,
       CAST(t.net_sales - p.net_sales AS DOUBLE) * 100.0 / NULLIF(CAST(p.net_sales AS DOUBLE), 0)
         AS growth_pct
FROM t LEFT JOIN t p ON p.market = t.market AND p.fiscal_year = t.fiscal_year - 1"""

RUNNING_YTD_NET_SALES_SQL = f"""
WITH {WATERFALL_CTES}, t AS (
  SELECT market, date, fiscal_year,
         CAST(coalesce(sum(net_sales), 0) AS DECIMAL(38,10)) AS net_sales
  FROM net_sales GROUP BY 1, 2, 3
)
SELECT market, date, fiscal_year, net_sales,
       CAST(sum(net_sales) OVER (PARTITION BY market, fiscal_year ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,10)) AS ytd_net_sales
FROM t"""

ROLLING_QUANTITY_3M_SQL = """
WITH t AS (
  SELECT product_code, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(coalesce(sum(sold_quantity), 0) AS BIGINT) AS qty
  FROM fact_sales_monthly GROUP BY 1, 2
)
SELECT product_code, month, qty,
       CAST(sum(qty) OVER (PARTITION BY product_code
                           ORDER BY year(month) * 12 + month(month)
                           RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS qty_3m
FROM t"""

NEW_AND_LOST_CUSTOMERS_SQL = f"""
WITH a AS (
  SELECT DISTINCT s.customer_code, {_FY} AS fiscal_year
  FROM fact_sales_monthly s WHERE s.sold_quantity > 0
), y AS (SELECT DISTINCT fiscal_year FROM a), lo AS (SELECT min(fiscal_year) AS m FROM a)
SELECT a.fiscal_year, a.customer_code, 'new' AS status
FROM a, lo
WHERE a.fiscal_year > lo.m AND NOT EXISTS (
  SELECT 1 FROM a b WHERE b.customer_code = a.customer_code AND b.fiscal_year = a.fiscal_year - 1)
UNION ALL
SELECT CAST(a.fiscal_year + 1 AS INTEGER), a.customer_code, 'lost'
FROM a JOIN y ON y.fiscal_year = a.fiscal_year + 1
WHERE NOT EXISTS (
  SELECT 1 FROM a b WHERE b.customer_code = a.customer_code AND b.fiscal_year = a.fiscal_year + 1)"""

PRICE_CHANGE_BY_PRODUCT_SQL = """
SELECT g.product_code, g.fiscal_year, g.gross_price, p.gross_price AS prev_price,
       CAST(g.gross_price - p.gross_price AS DOUBLE) * 100.0
         / NULLIF(CAST(p.gross_price AS DOUBLE), 0) AS change_pct
FROM fact_gross_price g
LEFT JOIN fact_gross_price p ON p.product_code = g.product_code AND p.fiscal_year = g.fiscal_year - 1"""

PRODUCT_ABC_CLASSES_2021_SQL = f"""
WITH {WATERFALL_CTES}, t AS (
  SELECT product_code, CAST(coalesce(sum(net_sales), 0) AS DECIMAL(38,10)) AS net_sales
  FROM net_sales WHERE fiscal_year = 2021 GROUP BY 1
), c AS (
  SELECT product_code, net_sales,
         CAST(sum(net_sales) OVER (ORDER BY net_sales DESC, product_code ASC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           * 100.0 / NULLIF(CAST(sum(net_sales) OVER () AS DOUBLE), 0) AS cum_pct
  FROM t
)
SELECT product_code, net_sales, cum_pct,
       CASE WHEN cum_pct <= 80 THEN 'A' WHEN cum_pct <= 95 THEN 'B' ELSE 'C' END AS class
FROM c"""


def yoy_net_sales_growth_by_market(spark: SparkSession, path: str) -> DataFrame:
    """Net sales per market and fiscal year with the change from the previous year in percent."""
    totals = (
        waterfall.net_sales(Star.read(spark, path))
        .groupBy("market", "fiscal_year")
        .agg(F.sum("net_sales").cast("decimal(38,10)").alias("net_sales"))
    )
    year_before = Window.partitionBy("market").orderBy("fiscal_year").rangeBetween(-1, -1)
    joined = totals.withColumn("prev_net_sales", F.max("net_sales").over(year_before))
    diff = F.col("net_sales").cast("decimal(37,10)") - F.col("prev_net_sales").cast("decimal(37,10)")
    return joined.select(
        "market",
        "fiscal_year",
        "net_sales",
        "prev_net_sales",
        percent_of(diff, F.col("prev_net_sales")).alias("growth_pct"),
    )


def running_ytd_net_sales(spark: SparkSession, path: str) -> DataFrame:
    """Monthly net sales per market with the running fiscal-year-to-date total."""
    monthly = (
        waterfall.net_sales(Star.read(spark, path))
        .groupBy("market", "date", "fiscal_year")
        .agg(F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(38,10)").alias("net_sales"))
    )
    ytd = (
        Window.partitionBy("market", "fiscal_year")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("ytd_net_sales", F.sum("net_sales").over(ytd).cast("decimal(38,10)"))


def rolling_quantity_3m(spark: SparkSession, path: str) -> DataFrame:
    """Units sold per product and month with a three-calendar-month moving total."""
    sales = Star.read(spark, path).sales
    monthly = sales.groupBy("product_code", month_start("date").alias("month")).agg(
        F.coalesce(F.sum("sold_quantity"), F.lit(0)).cast("bigint").alias("qty")
    )
    month_index = F.year("month") * 12 + F.month("month")
    window = Window.partitionBy("product_code").orderBy(month_index).rangeBetween(-2, Window.currentRow)
    return monthly.withColumn("qty_3m", F.sum("qty").over(window).cast("bigint"))


def new_and_lost_customers(spark: SparkSession, path: str) -> DataFrame:
    """Per fiscal year, customer codes that started or stopped buying versus the previous year."""
    sales = Star.read(spark, path).sales
    buyers = (
        sales.where(F.col("sold_quantity") > 0)
        .groupBy("customer_code")
        .agg(F.collect_set(fiscal_year_of("date")).alias("years"))
    )
    # The years of all customers; its plan shares the shuffle above, so the sales are read once.
    all_years = buyers.select(F.array_distinct(F.flatten(F.collect_set("years")))).scalar()
    following = F.transform("years", lambda year: year + 1)
    changes = F.concat(
        F.transform(F.array_except("years", following), lambda year: F.struct(year.alias("fiscal_year"), F.lit("new").alias("status"))),
        F.transform(F.array_except(following, "years"), lambda year: F.struct(year.alias("fiscal_year"), F.lit("lost").alias("status"))),
    )
    # Nobody is new in the first year, and nobody is lost in a year without any sales.
    reported = F.when(F.col("status") == "new", F.col("fiscal_year") != F.array_min(all_years)).otherwise(
        F.array_contains(all_years, F.col("fiscal_year"))
    )
    return buyers.select("customer_code", F.inline(changes)).where(reported).select("fiscal_year", "customer_code", "status")


def price_change_by_product(spark: SparkSession, path: str) -> DataFrame:
    """Gross price per product and fiscal year with the change from the previous year."""
    prices = Star.read(spark, path).gross_prices
    previous = prices.select(
        "product_code",
        (F.col("fiscal_year") + 1).alias("fiscal_year"),
        F.col("gross_price").alias("prev_price"),
    )
    return prices.join(previous, ["product_code", "fiscal_year"], "left").select(
        "product_code",
        "fiscal_year",
        "gross_price",
        "prev_price",
        change_percent("gross_price", "prev_price").alias("change_pct"),
    )


def product_abc_classes(spark: SparkSession, path: str, fiscal_year: int = 2021) -> DataFrame:
    """Product codes classed A (first 80% of net sales), B (next 15%) or C, by cumulative share."""
    totals = (
        waterfall.net_sales(Star.read(spark, path), fiscal_year)
        .groupBy("product_code")
        .agg(F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(38,10)").alias("net_sales"))
    )
    order = [F.col("net_sales").desc(), F.col("product_code").asc()]
    running = global_running_sum(totals, order, "net_sales", "_cum")
    grand_total = totals.select(F.sum("net_sales")).scalar()
    cum_pct = percent_of(F.col("_cum"), grand_total)
    return running.select(
        "product_code",
        "net_sales",
        cum_pct.alias("cum_pct"),
    ).withColumn(
        "class",
        F.when(F.col("cum_pct") <= 80, F.lit("A")).when(F.col("cum_pct") <= 95, F.lit("B")).otherwise(F.lit("C")),
    )
