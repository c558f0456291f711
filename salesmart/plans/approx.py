"""Approximate reports: sketches that stay small however much data is read.

* distinct customers: HyperLogLog++ (``approx_count_distinct``); each group
  keeps a fixed-size register array, merged map-side before the shuffle.
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) whose rank
  error is 1/accuracy of the group size; each returned value occurs in the data.
* heavy hitters: map-side partial sums per product code.  Every task emits at
  most one running total per code it saw, so the shuffle is bounded by the
  number of codes, not rows, and the reported units are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.sources.star import Star

# Relative standard deviation asked of the distinct-count sketch (~0.8% achieved).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: errors of at most 1/10000 of a group.
QUANTILE_ACCURACY = 10_000
# Codes with at least this share of all units are reported as heavy hitters.
HEAVY_SHARE = 0.001


def approx_distinct_customers_by_market(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of distinct buying customer codes per market and fiscal year."""
    star = Star.read(spark, path)
    rows = star.sales.select("customer_code", fiscal_year_of("date").alias("fiscal_year")).join(
        star.customers.select("customer_code", "market"), "customer_code", "inner"
    )
    return rows.groupBy("market", "fiscal_year").agg(
        F.approx_count_distinct("customer_code", DISTINCT_RSD).cast("bigint").alias("customers")
    )


def approx_quantity_quantiles_by_division(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile of per-row sold quantity, per division and year."""
    star = Star.read(spark, path)
    rows = (
        star.sales.where(F.col("sold_quantity").isNotNull())
        .select("product_code", "sold_quantity", fiscal_year_of("date").alias("fiscal_year"))
        .join(star.products.select("product_code", "division"), "product_code", "inner")
    )
    q = rows.groupBy("division", "fiscal_year").agg(
        F.percentile_approx("sold_quantity", [0.5, 0.9], QUANTILE_ACCURACY).alias("q")
    )
    return q.select(
        "division",
        "fiscal_year",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def approx_top_products_by_units(spark: SparkSession, path: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Product codes whose units sold are at least ``share`` of all units, over all years.

    Units skip null and negative quantities.  The total is a scalar subquery over
    the per-code totals, so the facts are read once.
    """
    sales = Star.read(spark, path).sales.where(F.col("sold_quantity") > 0)
    units = sales.groupBy("product_code").agg(F.sum("sold_quantity").cast("bigint").alias("est_units"))
    total = units.select(F.sum("est_units")).scalar()
    return units.where(F.col("est_units").cast("double") >= total.cast("double") * F.lit(share))
