"""Distinct buyers of any period, from one small stored summary per market and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_work_dir
from salesmart.sources.star import Star
from salesmart.sources.tables import write_table

SKETCH_BITS = 15  # relative error of about 0.6 %, in at most 32 KB a summary


def store_monthly_buyers(star: Star, out: str) -> None:
    """Write rows (market, month, buyers): a mergeable sketch of the customers who bought that month."""
    bought = star.sales.where("sold_quantity > 0").join(star.customers.select("customer_code", "market"), "customer_code")
    summaries = bought.groupBy("market", F.trunc("date", "month").alias("month")).agg(F.hll_sketch_agg("customer_code", SKETCH_BITS).alias("buyers"))
    write_table(summaries, out)


def buyers_by_period(summaries: DataFrame, months: tuple[int, ...]) -> DataFrame:
    """Estimated distinct buyers per market in the periods of so many months that end with each month."""
    first, last = (summaries.agg(pick("month")).scalar() for pick in (F.min, F.max))
    every_month = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    calendar = summaries.select("market").distinct().select("market", every_month)
    # Each summary counts towards the months after it, as far as the longest period reaches.
    reaching = summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(months) - 1))))
    reaching = reaching.withColumn("month", F.add_months("month", F.col("age")))
    merged = reaching.groupBy("market", "month").agg(
        *[F.hll_union_agg(F.when(F.col("age") < n, F.col("buyers"))).alias(f"customers_{n}m") for n in months]
    )
    estimates = [F.coalesce(F.hll_sketch_estimate(f"customers_{n}m"), F.lit(0)).cast("long").alias(f"customers_{n}m") for n in months]
    return calendar.join(merged, ["market", "month"], "left").select("market", "month", *estimates)


def active_customers_any_period(
    spark: SparkSession, path: str, months: tuple[int, ...] = (1, 3, 12), summaries: str | None = None
) -> DataFrame:
    """Buyers per market and period from the stored ``summaries``; without them, they are first made from the sales."""
    if summaries is None:
        summaries = new_work_dir(spark, "monthly_buyers")
        store_monthly_buyers(Star.read(spark, path), summaries)
    return buyers_by_period(spark.read.parquet(summaries), months)
