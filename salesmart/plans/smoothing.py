"""Simple exponential smoothing of each market's monthly units.

The monthly series is built with Spark (join, aggregate, fill missing months
with ``sequence``), so only one row per market and month remains.  The
smoothing recursion ``level_t = a x_t + (1 - a) level_{t-1}`` has no built-in
form; it runs per market in ``applyInPandas`` over that market's months, a
group bounded by the calendar rather than by the amount of sales data.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import month_start
from salesmart.sources.star import Star

ALPHA = 0.3

SMOOTHED_SCHEMA = "market string, month date, units bigint, level double, next_forecast double"

EXPONENTIAL_SMOOTHING_FORECAST_SQL = """
WITH RECURSIVE m AS (
  SELECT c.market, CAST(date_trunc('month', s.date) AS DATE) AS month,
         coalesce(sum(s.sold_quantity), 0) AS units
  FROM fact_sales_monthly s JOIN dim_customer c ON c.customer_code = s.customer_code
  GROUP BY 1, 2
), b AS (SELECT market, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
g AS (
  SELECT b.market, CAST(t.gs AS DATE) AS month
  FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS t(gs)
), x AS (
  SELECT g.market, g.month, CAST(coalesce(m.units, 0) AS BIGINT) AS units,
         row_number() OVER (PARTITION BY g.market ORDER BY g.month) AS k
  FROM g LEFT JOIN m ON m.market = g.market AND m.month = g.month
), r AS (
  SELECT market, month, units, k, CAST(units AS DOUBLE) AS level FROM x WHERE k = 1
  UNION ALL
  SELECT x.market, x.month, x.units, x.k,
         CAST(0.3 AS DOUBLE) * CAST(x.units AS DOUBLE) + CAST(0.7 AS DOUBLE) * r.level
  FROM r JOIN x ON x.market = r.market AND x.k = r.k + 1
)
SELECT market, month, units, level, level AS next_forecast FROM r"""


def monthly_units_by_market(star: Star) -> DataFrame:
    """Units per market and month, with zero for months without rows between a market's first and last."""
    monthly = (
        star.sales.select("customer_code", "sold_quantity", month_start("date").alias("month"))
        .join(star.customers.select("customer_code", "market"), "customer_code", "inner")
        .groupBy("market", "month")
        .agg(F.coalesce(F.sum("sold_quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    spans = monthly.groupBy("market").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    grid = spans.select(
        "market", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return grid.join(monthly, ["market", "month"], "left").select(
        "market", "month", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")
    )


def smooth(series: DataFrame, key: str = "market", alpha: float = ALPHA) -> DataFrame:
    """Exponential smoothing per key over (key, month, units) rows."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month").reset_index(drop=True)
        levels = []
        level = None
        for x in pdf["units"].astype("float64"):
            level = x if level is None else alpha * x + (1.0 - alpha) * level
            levels.append(level)
        pdf["level"] = levels
        pdf["next_forecast"] = levels
        return pdf[[key, "month", "units", "level", "next_forecast"]]

    return series.groupBy(key).applyInPandas(run, SMOOTHED_SCHEMA.replace("market", key, 1))


def exponential_smoothing_forecast(spark: SparkSession, path: str, alpha: float = ALPHA) -> DataFrame:
    """Each market's smoothed monthly units and the one-month-ahead forecast per month."""
    return smooth(monthly_units_by_market(Star.read(spark, path)), "market", alpha)
