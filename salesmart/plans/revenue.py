"""Revenue waterfall reports: gross sales through net sales, and their summaries.

Each public function takes ``(spark, path, **parameters)``: ``path`` is the
folder holding the star's Parquet tables.  The ``*_SQL`` constants state the
same results in plain SQL over those tables; the test suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_quarter
from salesmart.functions.money import percent_of
from salesmart.operators import waterfall
from salesmart.sources.cell_tables import store_by_cell
from salesmart.sources.star import Star

# --- Reference SQL: the waterfall as CTEs -------------------------------------

FISCAL_YEAR_SQL = "CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER)"

WATERFALL_CTES = f"""
gross_sales AS (
  SELECT s.date, {FISCAL_YEAR_SQL} AS fiscal_year, s.product_code, s.customer_code,
         s.sold_quantity, s.loaded_at, g.gross_price AS gross_price_per_item,
         CAST(round(CAST(s.sold_quantity AS DECIMAL(38,0)) * g.gross_price, 2) AS DECIMAL(18,2))
           AS gross_price_total
  FROM fact_sales_monthly s
  JOIN fact_gross_price g
    ON g.product_code = s.product_code AND g.fiscal_year = {FISCAL_YEAR_SQL}
),
pre_invoice_view AS (
  SELECT gs.date, gs.fiscal_year, gs.customer_code, c.market, gs.product_code, p.product,
         p.variant, gs.sold_quantity, gs.gross_price_per_item, gs.gross_price_total,
         pre.pre_invoice_discount_pct
  FROM gross_sales gs
  JOIN dim_customer c ON c.customer_code = gs.customer_code
  JOIN dim_product p ON p.product_code = gs.product_code
  JOIN fact_pre_invoice_deductions pre
    ON pre.customer_code = gs.customer_code AND pre.fiscal_year = gs.fiscal_year
),
net_invoice_sales AS (
  SELECT *, CAST(CAST(gross_price_total AS DECIMAL(38,2)) * (1 - pre_invoice_discount_pct)
                 AS DECIMAL(25,6)) AS net_invoice_sales
  FROM pre_invoice_view
),
post_invoice_view AS (
  SELECT n.date, n.fiscal_year, n.customer_code, n.market, n.product_code, n.product, n.variant,
         n.sold_quantity, n.gross_price_total, n.pre_invoice_discount_pct, n.net_invoice_sales,
         CAST(post.discounts_pct + post.other_deductions_pct AS DECIMAL(6,4)) AS post_invoice_discount
  FROM net_invoice_sales n
  JOIN fact_post_invoice_deductions post
    ON post.date = n.date AND post.product_code = n.product_code
   AND post.customer_code = n.customer_code
),
net_sales AS (
  SELECT *, CAST(CAST(net_invoice_sales AS DECIMAL(38,6)) * (1 - post_invoice_discount)
                 AS DECIMAL(33,10)) AS net_sales
  FROM post_invoice_view
)"""

GROSS_SALES_SQL = f"WITH {WATERFALL_CTES} SELECT * FROM gross_sales"
PRE_INVOICE_VIEW_SQL = f"WITH {WATERFALL_CTES} SELECT * FROM pre_invoice_view"
NET_INVOICE_SALES_SQL = f"WITH {WATERFALL_CTES} SELECT * FROM net_invoice_sales"
POST_INVOICE_VIEW_SQL = f"WITH {WATERFALL_CTES} SELECT * FROM post_invoice_view"
NET_SALES_SQL = f"WITH {WATERFALL_CTES} SELECT * FROM net_sales"

PRE_INVOICE_LINES_2021_SQL = f"""
WITH {WATERFALL_CTES}
SELECT gs.date, gs.product_code, p.product, p.variant, gs.sold_quantity,
       gs.gross_price_per_item, gs.gross_price_total, pre.pre_invoice_discount_pct
FROM gross_sales gs
JOIN dim_product p ON p.product_code = gs.product_code
JOIN fact_pre_invoice_deductions pre
  ON pre.customer_code = gs.customer_code AND pre.fiscal_year = gs.fiscal_year
WHERE gs.fiscal_year = 2021"""

NET_INVOICE_LINES_2021_SQL = f"""
SELECT *, CAST(CAST(gross_price_total AS DECIMAL(38,2)) * (1 - pre_invoice_discount_pct)
               AS DECIMAL(25,6)) AS net_invoice_sales
FROM ({PRE_INVOICE_LINES_2021_SQL})"""

SALES_LIMITED_LISTING_2021_SQL = f"""
SELECT * FROM ({NET_INVOICE_LINES_2021_SQL})
ORDER BY date NULLS FIRST, product_code NULLS FIRST, sold_quantity NULLS FIRST,
         gross_price_total NULLS FIRST
LIMIT 1000"""

NET_SALES_BY_MARKET_MONTH_SQL = f"""
WITH {WATERFALL_CTES}
SELECT market, date, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       CAST(sum(gross_price_total) AS DECIMAL(38,2)) AS gross_price_total,
       CAST(sum(net_invoice_sales) AS DECIMAL(38,6)) AS net_invoice_sales,
       CAST(sum(net_sales) AS DECIMAL(38,10)) AS net_sales
FROM net_sales GROUP BY market, date"""

GROSS_TO_NET_SUMMARY_SQL = f"""
WITH {WATERFALL_CTES}, totals AS (
  SELECT market, fiscal_year,
         CAST(sum(gross_price_total) AS DECIMAL(38,2)) AS gross_sales,
         CAST(sum(net_invoice_sales) AS DECIMAL(38,6)) AS net_invoice_sales,
         CAST(sum(net_sales) AS DECIMAL(38,10)) AS net_sales
  FROM net_sales
  WHERE gross_price_total IS NOT NULL AND net_invoice_sales IS NOT NULL AND net_sales IS NOT NULL
  GROUP BY market, fiscal_year
)
SELECT market, fiscal_year, gross_sales,
       CAST(gross_sales - net_invoice_sales AS DECIMAL(38,6)) AS pre_invoice_deductions,
       net_invoice_sales,
       CAST(net_invoice_sales - net_sales AS DECIMAL(38,10)) AS post_invoice_deductions,
       net_sales
FROM totals"""

NET_SALES_BY_DIVISION_QUARTER_SQL = f"""
WITH {WATERFALL_CTES}
SELECT p.division, n.fiscal_year,
       CASE WHEN month(n.date) IN (9,10,11) THEN 'Q1' WHEN month(n.date) IN (12,1,2) THEN 'Q2'
            WHEN month(n.date) IN (3,4,5) THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter,
       CAST(sum(n.gross_price_total) AS DECIMAL(38,2)) AS gross_price_total,
       CAST(sum(n.net_sales) AS DECIMAL(38,10)) AS net_sales
FROM net_sales n JOIN dim_product p ON p.product_code = n.product_code
GROUP BY 1, 2, 3"""

EFFECTIVE_DEDUCTION_BY_CUSTOMER_SQL = f"""
WITH {WATERFALL_CTES}, totals AS (
  SELECT customer_code, fiscal_year,
         CAST(sum(gross_price_total) AS DECIMAL(38,2)) AS gross_sales,
         CAST(sum(net_sales) AS DECIMAL(38,10)) AS net_sales
  FROM net_sales WHERE gross_price_total IS NOT NULL AND net_sales IS NOT NULL
  GROUP BY customer_code, fiscal_year
)
SELECT customer_code, fiscal_year, gross_sales, net_sales,
       CAST(gross_sales - net_sales AS DOUBLE) * 100.0 / NULLIF(CAST(gross_sales AS DOUBLE), 0)
         AS deduction_pct
FROM totals"""

CUSTOMERS_OVER_NET_SALES_2021_SQL = f"""
WITH {WATERFALL_CTES}
SELECT customer_code, CAST(sum(net_sales) AS DECIMAL(38,10)) AS total_net_sales
FROM net_sales WHERE fiscal_year = 2021
GROUP BY customer_code HAVING sum(net_sales) > 100000"""

CUSTOMER_DEDUCTION_BREAKDOWN_SQL = f"""
WITH {WATERFALL_CTES}, split AS (
  SELECT n.customer_code, n.fiscal_year, n.gross_price_total, n.net_invoice_sales,
         n.net_invoice_sales * post.discounts_pct AS discounts,
         n.net_invoice_sales * post.other_deductions_pct AS other_deductions,
         CAST(CAST(n.net_invoice_sales AS DECIMAL(38,6))
              * (1 - CAST(post.discounts_pct + post.other_deductions_pct AS DECIMAL(6,4)))
              AS DECIMAL(33,10)) AS net_sales
  FROM net_invoice_sales n
  JOIN fact_post_invoice_deductions post
    ON post.date = n.date AND post.product_code = n.product_code
   AND post.customer_code = n.customer_code
)
SELECT customer_code, fiscal_year,
       CAST(sum(gross_price_total) AS DECIMAL(38,2)) AS gross_sales,
       CAST(sum(gross_price_total) - sum(net_invoice_sales) AS DECIMAL(38,6)) AS pre_invoice_deductions,
       CAST(sum(discounts) AS DECIMAL(38,10)) AS post_invoice_discounts,
       CAST(sum(other_deductions) AS DECIMAL(38,10)) AS other_deductions,
       CAST(sum(net_sales) AS DECIMAL(38,10)) AS net_sales
FROM split
WHERE gross_price_total IS NOT NULL AND net_invoice_sales IS NOT NULL AND net_sales IS NOT NULL
GROUP BY customer_code, fiscal_year"""

CHANNEL_PLATFORM_MIX_SQL = f"""
WITH {WATERFALL_CTES}, mix AS (
  SELECT n.market, n.fiscal_year, c.platform, c.channel,
         CAST(sum(n.net_sales) AS DECIMAL(38,10)) AS net_sales
  FROM net_sales n JOIN dim_customer c ON c.customer_code = n.customer_code
  GROUP BY 1, 2, 3, 4
)
SELECT market, fiscal_year, platform, channel, net_sales,
       CAST(net_sales AS DOUBLE) * 100.0
         / NULLIF(CAST(sum(net_sales) OVER (PARTITION BY market, fiscal_year) AS DOUBLE), 0) AS share_pct
FROM mix"""


# --- Queries -----------------------------------------------------------------


def gross_sales(spark: SparkSession, path: str) -> DataFrame:
    """Every sale priced at its fiscal year's gross price, rounded to cents per row."""
    return waterfall.gross_sales(Star.read(spark, path))


def pre_invoice_lines(spark: SparkSession, path: str, fiscal_year: int = 2021) -> DataFrame:
    """One fiscal year's priced sales with product details and pre-invoice discount."""
    return waterfall.pre_invoice_lines(Star.read(spark, path), fiscal_year)


def net_invoice_lines(spark: SparkSession, path: str, fiscal_year: int = 2021) -> DataFrame:
    """One fiscal year's priced sales with net invoice sales (gross less pre-invoice discount)."""
    return waterfall.net_invoice_lines(Star.read(spark, path), fiscal_year)


def sales_limited_listing(
    spark: SparkSession, path: str, fiscal_year: int = 2021, n: int = 1000
) -> DataFrame:
    """The first n net invoice lines of a year by sales cell, for quick inspection.

    Planned as a bounded top-n: each task keeps only its n first rows.
    """
    lines = waterfall.net_invoice_lines(Star.read(spark, path), fiscal_year)
    order = [
        F.col("date").asc_nulls_first(),
        F.col("product_code").asc_nulls_first(),
        F.col("sold_quantity").asc_nulls_first(),
        F.col("gross_price_total").asc_nulls_first(),
    ]
    return lines.orderBy(*order).limit(n)


def pre_invoice_view(spark: SparkSession, path: str) -> DataFrame:
    """Priced sales of all years with market, product and pre-invoice rate; view ``pre_invoice_view``."""
    df = waterfall.pre_invoice_view(Star.read(spark, path))
    df.createOrReplaceTempView("pre_invoice_view")
    return df


def net_invoice_sales(spark: SparkSession, path: str) -> DataFrame:
    """The pre-invoice view plus net invoice sales."""
    return waterfall.net_invoice_sales(Star.read(spark, path))


def post_invoice_view(spark: SparkSession, path: str) -> DataFrame:
    """Net invoice sales with the month's post-invoice rate; view ``post_invoice_view``."""
    df = waterfall.post_invoice_view(Star.read(spark, path))
    df.createOrReplaceTempView("post_invoice_view")
    return df


def net_sales(spark: SparkSession, path: str) -> DataFrame:
    """Net sales for every sale that survives all lookups; view ``net_sales``."""
    df = waterfall.net_sales(Star.read(spark, path))
    df.createOrReplaceTempView("net_sales")
    return df


def net_sales_from_cell_tables(spark: SparkSession, path: str) -> DataFrame:
    """Net sales computed from facts stored by sales cell, which join without a shuffle."""
    return waterfall.net_sales(store_by_cell(Star.read(spark, path)))


def net_sales_by_market_month(spark: SparkSession, path: str) -> DataFrame:
    """Monthly gross, net invoice and net sales per market."""
    return _net_sales_by_market_month(Star.read(spark, path))


def _net_sales_by_market_month(star: Star) -> DataFrame:
    return (
        waterfall.net_sales(star)
        .groupBy("market", "date", "fiscal_year")
        .agg(
            F.sum("gross_price_total").cast("decimal(38,2)").alias("gross_price_total"),
            F.sum("net_invoice_sales").cast("decimal(38,6)").alias("net_invoice_sales"),
            F.sum("net_sales").cast("decimal(38,10)").alias("net_sales"),
        )
    )


def gross_to_net_summary(spark: SparkSession, path: str) -> DataFrame:
    """The waterfall per market and fiscal year: gross, both deductions, net invoice and net."""
    rows = waterfall.net_sales(Star.read(spark, path)).where(
        F.col("gross_price_total").isNotNull()
        & F.col("net_invoice_sales").isNotNull()
        & F.col("net_sales").isNotNull()
    )
    totals = rows.groupBy("market", "fiscal_year").agg(
        F.sum("gross_price_total").cast("decimal(38,2)").alias("gross_sales"),
        F.sum("net_invoice_sales").cast("decimal(38,6)").alias("net_invoice_sales"),
        F.sum("net_sales").cast("decimal(38,10)").alias("net_sales"),
    )
    return totals.select(
        "market",
        "fiscal_year",
        "gross_sales",
        (F.col("gross_sales").cast("decimal(37,6)") - F.col("net_invoice_sales").cast("decimal(37,6)"))
        .cast("decimal(38,6)")
        .alias("pre_invoice_deductions"),
        "net_invoice_sales",
        (F.col("net_invoice_sales").cast("decimal(37,10)") - F.col("net_sales").cast("decimal(37,10)"))
        .cast("decimal(38,10)")
        .alias("post_invoice_deductions"),
        "net_sales",
    )


def net_sales_by_division_quarter(spark: SparkSession, path: str) -> DataFrame:
    """Quarterly gross and net sales per product division."""
    rows = waterfall.net_sales(Star.read(spark, path), product_columns=("division",))
    return rows.groupBy("division", "fiscal_year", fiscal_quarter("date").alias("fiscal_quarter")).agg(
        F.sum("gross_price_total").cast("decimal(38,2)").alias("gross_price_total"),
        F.sum("net_sales").cast("decimal(38,10)").alias("net_sales"),
    )


def effective_deduction_by_customer(spark: SparkSession, path: str) -> DataFrame:
    """Per customer code and fiscal year, the share of gross sales lost to all deductions."""
    rows = waterfall.net_sales(Star.read(spark, path)).where(
        F.col("gross_price_total").isNotNull() & F.col("net_sales").isNotNull()
    )
    totals = rows.groupBy("customer_code", "fiscal_year").agg(
        F.sum("gross_price_total").cast("decimal(38,2)").alias("gross_sales"),
        F.sum("net_sales").cast("decimal(38,10)").alias("net_sales"),
    )
    lost = F.col("gross_sales").cast("decimal(37,10)") - F.col("net_sales").cast("decimal(37,10)")
    return totals.withColumn("deduction_pct", percent_of(lost, F.col("gross_sales")))


def customers_over_net_sales(
    spark: SparkSession, path: str, fiscal_year: int = 2021, threshold: int = 100_000
) -> DataFrame:
    """Customer codes whose exact net sales in a fiscal year exceed a threshold."""
    totals = (
        waterfall.net_sales(Star.read(spark, path), fiscal_year)
        .groupBy("customer_code")
        .agg(F.sum("net_sales").cast("decimal(38,10)").alias("total_net_sales"))
    )
    return totals.where(F.col("total_net_sales") > F.lit(threshold))


def customer_deduction_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Per customer code and fiscal year, gross sales down to net sales with each deduction apart.

    Columns: customer_code, fiscal_year, gross_sales, pre_invoice_deductions,
    post_invoice_discounts, other_deductions, net_sales.  The three deductions add
    up exactly to gross less net: each post-invoice part is the net invoice amount
    times its own rate.  Sales without a complete waterfall are left out.
    """
    rows = waterfall.net_sales(Star.read(spark, path), keep_rates=True).where(
        F.col("gross_price_total").isNotNull()
        & F.col("net_invoice_sales").isNotNull()
        & F.col("net_sales").isNotNull()
    )
    totals = rows.groupBy("customer_code", "fiscal_year").agg(
        F.sum("gross_price_total").cast("decimal(38,2)").alias("gross_sales"),
        F.sum("net_invoice_sales").cast("decimal(38,6)").alias("_net_invoice"),
        F.sum(F.col("net_invoice_sales") * F.col("discounts_pct"))
        .cast("decimal(38,10)")
        .alias("post_invoice_discounts"),
        F.sum(F.col("net_invoice_sales") * F.col("other_deductions_pct"))
        .cast("decimal(38,10)")
        .alias("other_deductions"),
        F.sum("net_sales").cast("decimal(38,10)").alias("net_sales"),
    )
    return totals.select(
        "customer_code",
        "fiscal_year",
        "gross_sales",
        (F.col("gross_sales").cast("decimal(37,6)") - F.col("_net_invoice").cast("decimal(37,6)"))
        .cast("decimal(38,6)")
        .alias("pre_invoice_deductions"),
        "post_invoice_discounts",
        "other_deductions",
        "net_sales",
    )


def channel_platform_mix(spark: SparkSession, path: str) -> DataFrame:
    """Net sales per market, fiscal year, platform and channel, with its share of the market's year.

    Columns: market, fiscal_year, platform, channel (null where the customer has
    none), net_sales, share_pct (null when the market's year nets to zero).  The
    share's window runs over the aggregated rows, a handful per market and year.
    """
    rows = waterfall.net_sales(Star.read(spark, path), customer_columns=("platform", "channel"))
    mix = rows.groupBy("market", "fiscal_year", "platform", "channel").agg(
        F.sum("net_sales").cast("decimal(38,10)").alias("net_sales")
    )
    market_year = Window.partitionBy("market", "fiscal_year")
    return mix.withColumn("share_pct", percent_of(F.col("net_sales"), F.sum("net_sales").over(market_year)))
