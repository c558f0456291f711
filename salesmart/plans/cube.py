"""Units, buyers and revenue at every level of calendar, region and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_quarter
from salesmart.operators import waterfall
from salesmart.operators.dealing import tasks_for
from salesmart.plans.revenue import WATERFALL_CTES
from salesmart.sources.star import Star

HIERARCHIES = [["fiscal_year", "fiscal_quarter"], ["region", "market"], ["division", "category"]]
LEVELS = [column for hierarchy in HIERARCHIES for column in hierarchy]

SALES_CUBE_SQL = f"""
WITH {WATERFALL_CTES}, rows AS (
  SELECT n.*, c.region, p.division, p.category,
         CASE WHEN month(n.date) IN (9, 10, 11) THEN 'Q1' WHEN month(n.date) IN (12, 1, 2) THEN 'Q2'
              WHEN month(n.date) IN (3, 4, 5) THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter
  FROM net_sales n JOIN dim_customer c USING (customer_code) JOIN dim_product p USING (product_code) WHERE n.net_sales IS NOT NULL)
SELECT fiscal_year, fiscal_quarter, region, market, division, category, sum(sold_quantity)::BIGINT,
       sum(gross_price_total), sum(net_sales), count(DISTINCT customer_code)
FROM rows GROUP BY ROLLUP (fiscal_year, fiscal_quarter), ROLLUP (region, market), ROLLUP (division, category)
HAVING count(*) > 0"""


def sales_cube(spark: SparkSession, path: str) -> DataFrame:
    """One row for each group at each of the 27 combinations of levels; a null column stands for all its values.

    Sales meet their rates before they get the names of levels, which would widen the largest
    shuffle.  They are then summed per customer at the lowest level.  These sums are dealt by customer
    once, so that each customer's subtotals arise where its sums lie, and buyers are counted
    without keeping sets of them.  Only totals per group are shuffled after that, never the
    subtotals of single customers.
    """
    star = Star.read(spark, path)
    tasks = max(tasks_for(star.sales), tasks_for(star.post_invoice))
    rows = waterfall.net_sales(star, customer_columns=("region",), product_columns=("division", "category"), cell_tasks=tasks)
    rows = rows.where(F.col("net_sales").isNotNull()).withColumn("fiscal_quarter", fiscal_quarter("date"))
    sums = {"sold_quantity": "sold_quantity", "gross_sales": "gross_price_total", "net_sales": "net_sales"}
    lowest = rows.groupBy(*LEVELS, "customer_code").agg(*[F.sum(column).alias(name) for name, column in sums.items()])
    per_customer = lowest.repartition(tasks, "customer_code")
    depths = []
    for upper, lower in HIERARCHIES:
        # How many of the hierarchy's columns a subtotal keeps; it tells "all" from a null value.
        depth = f"{upper}_depth"
        depths.append(depth)
        kept = {upper: F.when(F.col(depth) > 0, F.col(upper)), lower: F.when(F.col(depth) > 1, F.col(lower))}
        levels = per_customer.withColumn(depth, F.explode(F.array(*map(F.lit, range(3))))).withColumns(kept)
        per_customer = levels.groupBy("customer_code", *depths, *LEVELS).agg(*[F.sum(name).alias(name) for name in sums])
    return (
        per_customer.groupBy(*depths, *LEVELS)
        .agg(*[F.sum(name).alias(name) for name in sums], F.count("*").alias("customers"))
        .select(
            *LEVELS,
            F.col("sold_quantity").cast("bigint").alias("sold_quantity"),
            F.col("gross_sales").cast("decimal(38,2)").alias("gross_sales"),
            F.col("net_sales").cast("decimal(38,10)").alias("net_sales"),
            "customers",
        )
    )
