"""Customer sales reports and market badges.

Listings filter the raw sales on exact codes and half-open date ranges, which
Spark pushes into the Parquet scan; with the layout written by
``tables.cluster_sales_by_keys`` a point lookup reads only the few row groups
whose min/max statistics can hold the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.fiscal import in_fiscal_quarter, in_fiscal_year
from salesmart.functions.text import equals_ignore_case
from salesmart.session import new_work_dir
from salesmart.sources.layouts import read_clustered, write_clustered
from salesmart.sources.star import Star

DEFAULT_MARKET = "india"
GOLD_THRESHOLD = 5_000_000

FY_SQL = "CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER)"

CUSTOMER_TRANSACTIONS_NIMBUS_INDIA_SQL = """
SELECT s.* FROM fact_sales_monthly s
WHERE s.customer_code = (
  SELECT customer_code FROM dim_customer
  WHERE customer ILIKE '%nimbus%' AND lower(market) = lower('India'))"""

CUSTOMER_YEAR_TRANSACTIONS_SQL = f"""
SELECT s.* FROM fact_sales_monthly s
WHERE s.customer_code = 10000001 AND {FY_SQL} = 2021 ORDER BY s.date"""

CUSTOMER_QUARTER_TRANSACTIONS_SQL = """
SELECT s.* FROM fact_sales_monthly s
WHERE s.customer_code = 10000001 AND s.date >= DATE '2021-06-01' AND s.date < DATE '2021-09-01'
ORDER BY s.date"""

PRODUCT_SALES_DETAIL_SQL = f"""
SELECT s.date, s.product_code, p.product, p.variant, s.sold_quantity, g.gross_price,
       CAST(CAST(s.sold_quantity AS DECIMAL(38,0)) * g.gross_price AS DECIMAL(26,4))
         AS gross_total_price
FROM fact_sales_monthly s
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = {FY_SQL}
WHERE s.customer_code = 10000001 AND s.date >= DATE '2021-06-01' AND s.date < DATE '2021-09-01'
ORDER BY s.date"""

MONTHLY_GROSS_SALES_SQL = f"""
SELECT s.date,
       CAST(sum(CAST(s.sold_quantity AS DECIMAL(38,0)) * g.gross_price) AS DECIMAL(38,4))
         AS gross_price_total
FROM fact_sales_monthly s
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = {FY_SQL}
WHERE s.customer_code = 10000001
GROUP BY s.date ORDER BY s.date"""

YEARLY_GROSS_SALES_SQL = f"""
SELECT {FY_SQL} AS fiscal_year,
       CAST(sum(CAST(s.sold_quantity AS DECIMAL(38,0)) * g.gross_price) AS DECIMAL(38,4))
         AS gross_price_total
FROM fact_sales_monthly s
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = {FY_SQL}
WHERE s.customer_code = 10000001
GROUP BY 1 ORDER BY 1"""

SALES_POINT_LOOKUP_SQL = """
SELECT * FROM fact_sales_monthly WHERE product_code = 'A0000000001' AND customer_code = 10000001"""

MARKET_BADGE_INDIA_2021_SQL = f"""
SELECT 'india' AS market, 2021 AS fiscal_year,
       CAST(coalesce(sum(s.sold_quantity), 0) AS BIGINT) AS total_qty,
       CASE WHEN coalesce(sum(s.sold_quantity), 0) > 5000000 THEN 'Gold' ELSE 'Silver' END AS badge
FROM fact_sales_monthly s JOIN dim_customer c ON c.customer_code = s.customer_code
WHERE {FY_SQL} = 2021 AND lower(c.market) = 'india'"""

MARKET_BADGES_ALL_SQL = f"""
SELECT c.market, {FY_SQL} AS fiscal_year,
       CAST(coalesce(sum(s.sold_quantity), 0) AS BIGINT) AS total_qty,
       CASE WHEN coalesce(sum(s.sold_quantity), 0) > 5000000 THEN 'Gold' ELSE 'Silver' END AS badge
FROM fact_sales_monthly s JOIN dim_customer c ON c.customer_code = s.customer_code
GROUP BY 1, 2"""


def customer_transactions(
    spark: SparkSession, path: str, pattern: str = "%nimbus%", market: str = "India"
) -> DataFrame:
    """All sales of the one customer whose name matches a pattern within a market.

    The customer is found by a scalar subquery: no match gives no rows, and more
    than one matching code raises an error instead of silently mixing customers.
    """
    star = Star.read(spark, path)
    match = star.customers.where(
        F.col("customer").ilike(pattern) & equals_ignore_case("market", market)
    ).select("customer_code")
    return star.sales.where(F.col("customer_code") == match.scalar())


def customer_year_transactions(
    spark: SparkSession, path: str, customer_code: int = 10000001, fiscal_year: int = 2021
) -> DataFrame:
    """One customer's sales in one fiscal year, by date."""
    sales = Star.read(spark, path).sales
    return sales.where(
        (F.col("customer_code") == customer_code) & in_fiscal_year("date", fiscal_year)
    ).orderBy("date")


def customer_quarter_transactions(
    spark: SparkSession,
    path: str,
    customer_code: int = 10000001,
    fiscal_year: int = 2021,
    quarter: str = "Q4",
) -> DataFrame:
    """One customer's sales in one fiscal quarter, by date."""
    sales = Star.read(spark, path).sales
    return sales.where(
        (F.col("customer_code") == customer_code) & in_fiscal_quarter("date", fiscal_year, quarter)
    ).orderBy("date")


def product_sales_detail(
    spark: SparkSession,
    path: str,
    customer_code: int = 10000001,
    fiscal_year: int = 2021,
    quarter: str = "Q4",
) -> DataFrame:
    """A customer's sales in a fiscal quarter with product name, variant and unrounded gross."""
    star = Star.read(spark, path)
    sales = star.sales.where(
        (F.col("customer_code") == customer_code) & in_fiscal_quarter("date", fiscal_year, quarter)
    ).withColumn("fiscal_year", fiscal_year_of("date"))
    prices = star.gross_prices.where(F.col("fiscal_year") == fiscal_year)
    products = star.products.select("product_code", "product", "variant")
    rows = sales.join(products, "product_code", "inner").join(
        prices, ["product_code", "fiscal_year"], "inner"
    )
    return rows.select(
        "date",
        "product_code",
        "product",
        "variant",
        "sold_quantity",
        "gross_price",
        (F.col("sold_quantity") * F.col("gross_price")).cast("decimal(26,4)").alias("gross_total_price"),
    ).orderBy("date")


def _customer_gross(star: Star, customer_code: int) -> DataFrame:
    sales = star.sales.where(F.col("customer_code") == customer_code).withColumn(
        "fiscal_year", fiscal_year_of("date")
    )
    return sales.join(star.gross_prices, ["product_code", "fiscal_year"], "inner").withColumn(
        "gross", F.col("sold_quantity") * F.col("gross_price")
    )


def monthly_gross_sales(spark: SparkSession, path: str, customer_code: int = 10000001) -> DataFrame:
    """One customer's unrounded gross sales per month over all years, by date."""
    rows = _customer_gross(Star.read(spark, path), customer_code)
    return (
        rows.groupBy("date")
        .agg(F.sum("gross").cast("decimal(38,4)").alias("gross_price_total"))
        .orderBy("date")
    )


def yearly_gross_sales(spark: SparkSession, path: str, customer_code: int = 10000001) -> DataFrame:
    """One customer's unrounded gross sales per fiscal year, by year."""
    rows = _customer_gross(Star.read(spark, path), customer_code)
    return (
        rows.groupBy("fiscal_year")
        .agg(F.sum("gross").cast("decimal(38,4)").alias("gross_price_total"))
        .orderBy("fiscal_year")
    )


def sales_point_lookup(
    spark: SparkSession,
    path: str,
    product_code: str = "A0000000001",
    customer_code: int = 10000001,
    layout: str | None = None,
) -> DataFrame:
    """All sales of one product to one customer (exact codes).

    They are looked up in the clustered copy of the sales at ``layout``, which answers any
    number of lookups.  Without it, the sales are first laid out in a new folder.
    """
    if layout is None:
        layout = new_work_dir(spark, "sales_by_product_customer")
        write_clustered(Star.read(spark, path).sales, layout)
    return lookup_sales(read_clustered(spark, layout), product_code, customer_code)


def lookup_sales(sales: DataFrame, product_code: str, customer_code: int) -> DataFrame:
    """Equality filter on both codes; pushed to the scan of any sales layout."""
    return sales.where(
        (F.col("product_code") == product_code) & (F.col("customer_code") == customer_code)
    )


def market_badge(
    spark: SparkSession,
    path: str,
    market: str | None = DEFAULT_MARKET,
    fiscal_year: int = 2021,
    threshold: int = GOLD_THRESHOLD,
) -> DataFrame:
    """Gold if a market sold more than ``threshold`` units in a fiscal year, else Silver.

    Always one row.  An empty market means the default market; a null market
    matches nothing and so is Silver with zero units.
    """
    if market == "":
        market = DEFAULT_MARKET
    star = Star.read(spark, path)
    in_market = star.customers.where(equals_ignore_case("market", market)).select("customer_code")
    sales = star.sales.where(in_fiscal_year("date", fiscal_year)).select(
        "customer_code", "sold_quantity"
    )
    total = sales.join(in_market, "customer_code", "left_semi").agg(
        F.coalesce(F.sum("sold_quantity"), F.lit(0)).cast("bigint").alias("total_qty")
    )
    return total.select(
        F.lit(market).cast("string").alias("market"),
        F.lit(fiscal_year).cast("int").alias("fiscal_year"),
        "total_qty",
        badge(F.col("total_qty"), threshold).alias("badge"),
    )


def badge(total_qty, threshold: int = GOLD_THRESHOLD):
    """'Gold' strictly above the threshold, otherwise 'Silver'."""
    return F.when(total_qty > F.lit(threshold), F.lit("Gold")).otherwise(F.lit("Silver"))


def market_badges_all(spark: SparkSession, path: str, threshold: int = GOLD_THRESHOLD) -> DataFrame:
    """Badge every market for every fiscal year with sales."""
    star = Star.read(spark, path)
    return market_quantities(star.sales, star.customers, threshold)


def market_quantities(sales: DataFrame, customers: DataFrame, threshold: int = GOLD_THRESHOLD) -> DataFrame:
    """Units per (market, fiscal year) of sales to known customers, with the badge."""
    rows = sales.select(
        "customer_code", "sold_quantity", fiscal_year_of("date").alias("fiscal_year")
    ).join(customers.select("customer_code", "market"), "customer_code", "inner")
    totals = rows.groupBy("market", "fiscal_year").agg(
        F.coalesce(F.sum("sold_quantity"), F.lit(0)).cast("bigint").alias("total_qty")
    )
    return totals.withColumn("badge", badge(F.col("total_qty"), threshold))
