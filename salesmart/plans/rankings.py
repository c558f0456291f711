"""Rankings and shares over net and gross sales.

Totals shown in millions are rounded once from the exact sum; ranks, shares and
top-n order are then computed from those rounded values, as a reader of the
report sees them.  Customer and product names group by a key that ignores
surrounding white space and case, so codes sharing a name merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import in_fiscal_year
from salesmart.functions.money import in_millions
from salesmart.functions.text import equals_ignore_case, name_key
from salesmart.operators import waterfall
from salesmart.operators.ranking import dense_top, top_n, with_share_of_group, with_share_of_total
from salesmart.plans.revenue import WATERFALL_CTES
from salesmart.sources.star import Star

NAME_KEY_SQL = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
MILLIONS_SQL = "CAST(round(sum({c}), -4) / 1000000 AS DECIMAL(18,2))"

TOP_MARKETS_2021_SQL = f"""
WITH {WATERFALL_CTES}
SELECT market, {MILLIONS_SQL.format(c='net_sales')} AS total_net_sales
FROM net_sales WHERE fiscal_year = 2021
GROUP BY market ORDER BY total_net_sales DESC, market ASC LIMIT 5"""

TOP_CUSTOMERS_INDIA_2021_SQL = f"""
WITH {WATERFALL_CTES}
SELECT {NAME_KEY_SQL.format(c='c.customer')} AS customer,
       {MILLIONS_SQL.format(c='n.net_sales')} AS total_net_sales
FROM net_sales n JOIN dim_customer c ON c.customer_code = n.customer_code
WHERE n.fiscal_year = 2021 AND lower(n.market) = 'india'
GROUP BY 1 ORDER BY total_net_sales DESC, customer ASC LIMIT 5"""

TOP_PRODUCTS_2021_SQL = f"""
WITH {WATERFALL_CTES}
SELECT {NAME_KEY_SQL.format(c='product')} AS product,
       CAST(sum(net_sales) AS DECIMAL(38,10)) AS total_net_sales
FROM net_sales WHERE fiscal_year = 2021
GROUP BY 1 ORDER BY total_net_sales DESC, product ASC LIMIT 5"""

CUSTOMER_SHARE_2021_SQL = f"""
WITH {WATERFALL_CTES}, totals AS (
  SELECT {NAME_KEY_SQL.format(c='c.customer')} AS customer,
         {MILLIONS_SQL.format(c='n.net_sales')} AS total_net_sales
  FROM net_sales n JOIN dim_customer c ON c.customer_code = n.customer_code
  WHERE n.fiscal_year = 2021 GROUP BY 1
)
SELECT customer, total_net_sales,
       CAST(total_net_sales AS DOUBLE) * 100.0
         / NULLIF(CAST(sum(total_net_sales) OVER () AS DOUBLE), 0) AS pct_contribution
FROM totals ORDER BY total_net_sales DESC"""

CUSTOMER_REGION_SHARE_2021_SQL = f"""
WITH {WATERFALL_CTES}, totals AS (
  SELECT c.region, {NAME_KEY_SQL.format(c='c.customer')} AS customer,
         {MILLIONS_SQL.format(c='n.net_sales')} AS total_net_sales
  FROM net_sales n JOIN dim_customer c ON c.customer_code = n.customer_code
  WHERE n.fiscal_year = 2021 GROUP BY 1, 2
)
SELECT region, customer, total_net_sales,
       CAST(total_net_sales AS DOUBLE) * 100.0
         / NULLIF(CAST(sum(total_net_sales) OVER (PARTITION BY region) AS DOUBLE), 0) AS pct
FROM totals ORDER BY region, total_net_sales DESC"""

TOP_PRODUCTS_PER_DIVISION_2021_SQL = f"""
WITH totals AS (
  SELECT p.division, {NAME_KEY_SQL.format(c='p.product')} AS product,
         CAST(sum(s.sold_quantity) AS BIGINT) AS total_qty
  FROM fact_sales_monthly s JOIN dim_product p ON p.product_code = s.product_code
  WHERE CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER) = 2021
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY division ORDER BY total_qty DESC NULLS LAST)
                 AS INTEGER) AS drnk
  FROM totals
)
SELECT * FROM ranked WHERE drnk <= 3"""

TOP_MARKETS_PER_REGION_2021_SQL = f"""
WITH {WATERFALL_CTES}, totals AS (
  SELECT c.region, c.market, {MILLIONS_SQL.format(c='gs.gross_price_total')} AS gross_total_mln
  FROM gross_sales gs JOIN dim_customer c ON c.customer_code = gs.customer_code
  WHERE gs.fiscal_year = 2021 GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY region ORDER BY gross_total_mln DESC NULLS LAST)
                 AS INTEGER) AS drnk
  FROM totals
)
SELECT * FROM ranked WHERE drnk <= 2"""


def top_markets(spark: SparkSession, path: str, fiscal_year: int = 2021, n: int = 5) -> DataFrame:
    """The n markets with the highest net sales in a fiscal year, in rounded millions."""
    return top_markets_of(Star.read(spark, path), fiscal_year, n)


def top_markets_of(star: Star, fiscal_year: int, n: int) -> DataFrame:
    totals = (
        waterfall.net_sales(star, fiscal_year)
        .groupBy("market")
        .agg(in_millions(F.sum("net_sales")).alias("total_net_sales"))
    )
    return top_n(totals, [F.col("total_net_sales").desc(), F.col("market").asc()], n)


def top_customers(
    spark: SparkSession, path: str, market: str = "india", fiscal_year: int = 2021, n: int = 5
) -> DataFrame:
    """The n customer names with the highest net sales in one market and year, in rounded millions."""
    rows = waterfall.net_sales(
        Star.read(spark, path), fiscal_year, customer_columns=("customer",)
    ).where(equals_ignore_case("market", market))
    totals = rows.groupBy(name_key("customer").alias("customer")).agg(
        in_millions(F.sum("net_sales")).alias("total_net_sales")
    )
    return top_n(totals, [F.col("total_net_sales").desc(), F.col("customer").asc()], n)


def top_products(spark: SparkSession, path: str, fiscal_year: int = 2021, n: int = 5) -> DataFrame:
    """The n product names with the highest net sales in a year; exact, neither rounded nor scaled."""
    totals = (
        waterfall.net_sales(Star.read(spark, path), fiscal_year)
        .groupBy(name_key("product").alias("product"))
        .agg(F.sum("net_sales").cast("decimal(38,10)").alias("total_net_sales"))
    )
    return top_n(totals, [F.col("total_net_sales").desc(), F.col("product").asc()], n)


def customer_share(spark: SparkSession, path: str, fiscal_year: int = 2021) -> DataFrame:
    """Each customer name's percentage share of a year's net sales, largest first."""
    totals = (
        waterfall.net_sales(Star.read(spark, path), fiscal_year, customer_columns=("customer",))
        .groupBy(name_key("customer").alias("customer"))
        .agg(in_millions(F.sum("net_sales")).alias("total_net_sales"))
    )
    shares = with_share_of_total(totals, "total_net_sales", "pct_contribution")
    return shares.orderBy(F.col("total_net_sales").desc())


def customer_region_share(spark: SparkSession, path: str, fiscal_year: int = 2021) -> DataFrame:
    """Each customer name's percentage share of net sales within its region."""
    totals = (
        waterfall.net_sales(
            Star.read(spark, path), fiscal_year, customer_columns=("customer", "region")
        )
        .groupBy("region", name_key("customer").alias("customer"))
        .agg(in_millions(F.sum("net_sales")).alias("total_net_sales"))
    )
    shares = with_share_of_group(totals, ["region"], "total_net_sales", "pct")
    return shares.select("region", "customer", "total_net_sales", "pct").orderBy(
        "region", F.col("total_net_sales").desc()
    )


def top_products_per_division(
    spark: SparkSession, path: str, fiscal_year: int = 2021, n: int = 3
) -> DataFrame:
    """Per division, the product names in the top n dense ranks by units sold; ties share a rank.

    Reads only sales and products: unpriced sales count.
    """
    star = Star.read(spark, path)
    sales = star.sales.where(in_fiscal_year("date", fiscal_year)).select(
        "product_code", "sold_quantity"
    )
    products = star.products.select("product_code", "division", "product")
    totals = (
        sales.join(products, "product_code", "inner")
        .groupBy("division", name_key("product").alias("product"))
        .agg(F.sum("sold_quantity").cast("bigint").alias("total_qty"))
    )
    return dense_top(totals, ["division"], F.col("total_qty").desc_nulls_last(), n).withColumn(
        "drnk", F.col("drnk").cast("int")
    )


def top_markets_per_region(
    spark: SparkSession, path: str, fiscal_year: int = 2021, n: int = 2
) -> DataFrame:
    """Per region, the markets in the top n dense ranks by gross sales in rounded millions."""
    star = Star.read(spark, path)
    customers = star.customers.select("customer_code", "market", "region")
    totals = (
        waterfall.gross_sales(star, fiscal_year)
        .join(customers, "customer_code", "inner")
        .groupBy("region", "market")
        .agg(in_millions(F.sum("gross_price_total")).alias("gross_total_mln"))
    )
    return dense_top(totals, ["region"], F.col("gross_total_mln").desc_nulls_last(), n).withColumn(
        "drnk", F.col("drnk").cast("int")
    )
