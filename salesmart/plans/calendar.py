"""The fiscal calendar as a table, and per-customer buying breadth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_quarter
from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.sources.star import Star

FISCAL_CALENDAR_SQL = """
SELECT DISTINCT date, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       CASE WHEN month(date) IN (9,10,11) THEN 'Q1' WHEN month(date) IN (12,1,2) THEN 'Q2'
            WHEN month(date) IN (3,4,5) THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter
FROM fact_sales_monthly"""

CUSTOMER_PRODUCT_BREADTH_SQL = """
SELECT s.customer_code, CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       CAST(count(DISTINCT s.product_code) AS BIGINT) AS products,
       CAST(count(DISTINCT p.division) AS BIGINT) AS divisions,
       CAST(sum(s.sold_quantity) AS BIGINT) AS units
FROM fact_sales_monthly s LEFT JOIN dim_product p ON p.product_code = s.product_code
WHERE s.sold_quantity > 0
GROUP BY 1, 2"""


def fiscal_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Fiscal year and quarter of every month that has sales."""
    dates = Star.read(spark, path).sales.select("date").distinct()
    return dates.select(
        "date",
        fiscal_year_of("date").alias("fiscal_year"),
        fiscal_quarter("date").alias("fiscal_quarter"),
    )


def customer_product_breadth(spark: SparkSession, path: str) -> DataFrame:
    """Per customer code and fiscal year: distinct products and divisions bought, and units.

    Sales are summed per product first, so that only those sums meet the product dimension.
    """
    star = Star.read(spark, path)
    sales = star.sales.where(F.col("sold_quantity") > 0).select(
        "customer_code", "product_code", "sold_quantity", fiscal_year_of("date").alias("fiscal_year")
    )
    divisions = star.products.select("product_code", "division").dropDuplicates(["product_code"])
    bought = sales.groupBy("customer_code", "fiscal_year", "product_code").agg(F.sum("sold_quantity").alias("units"))
    rows = bought.join(divisions, "product_code", "left")
    return rows.groupBy("customer_code", "fiscal_year").agg(
        F.count("product_code").cast("bigint").alias("products"),
        F.count_distinct("division").cast("bigint").alias("divisions"),
        F.sum("units").cast("bigint").alias("units"),
    )
