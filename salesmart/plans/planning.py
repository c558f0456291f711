"""How good the planners' forecasts are: by lead time, and against simply repeating past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year_of_index, month_index
from salesmart.functions.money import percent_of
from salesmart.operators.dealing import tasks_for
from salesmart.plans.forecast import ALIGNED_CTE, PCT_COLUMNS_SQL
from salesmart.plans.tables import materialize_actuals_forecast
from salesmart.sources.schema import CELL
from salesmart.sources.star import Star

FORECAST_ERROR_BY_HORIZON_SQL = f"""
WITH v AS (
  SELECT *, CAST((year(date) - year(created_on)) * 12 + month(date) - month(created_on) AS INTEGER) AS horizon
  FROM fact_forecast_versions
  WHERE forecast_quantity IS NOT NULL AND date <= (SELECT max(date) FROM fact_sales_monthly)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code, horizon
                               ORDER BY created_on DESC) AS rn FROM v WHERE horizon >= 0
), s AS (
  SELECT date, product_code, customer_code, sum(sold_quantity) AS q FROM fact_sales_monthly GROUP BY 1, 2, 3
), e AS (
  SELECT r.horizon, CAST(count(*) AS BIGINT) AS forecasts, CAST(sum(coalesce(s.q, 0)) AS BIGINT) AS sold_quantity,
         CAST(sum(r.forecast_quantity) AS BIGINT) AS forecast_quantity,
         CAST(sum(r.forecast_quantity - coalesce(s.q, 0)) AS BIGINT) AS net_err,
         CAST(sum(abs(r.forecast_quantity - coalesce(s.q, 0))) AS BIGINT) AS abs_err
  FROM r LEFT JOIN s ON s.date = r.date AND s.product_code = r.product_code AND s.customer_code = r.customer_code
  WHERE rn = 1 GROUP BY 1
)
SELECT *, {PCT_COLUMNS_SQL} FROM e"""

FORECAST_VALUE_ADDED_SQL = f"""
WITH {ALIGNED_CTE}, m AS (
  SELECT product_code, customer_code, year(date) * 12 + month(date) - 1 AS i,
         sum(coalesce(sold_quantity, 0)) AS s, sum(coalesce(forecast_quantity, 0)) AS f
  FROM actuals_forecast_aligned GROUP BY 1, 2, 3
), b AS (
  SELECT min(year(date) * 12 + month(date) - 1) + 12 AS lo, max(year(date) * 12 + month(date) - 1) AS hi
  FROM fact_sales_monthly
), k AS (
  SELECT DISTINCT product_code, customer_code, i + step AS i FROM m, (VALUES (0), (1), (12)) v(step)
), e AS (
  SELECT d.division, CAST((k.i + 4) // 12 AS INTEGER) AS fiscal_year, coalesce(n.s, 0) AS s,
         abs(coalesce(n.f, 0) - coalesce(n.s, 0)) AS pe, abs(coalesce(p.s, 0) - coalesce(n.s, 0)) AS me,
         abs(coalesce(y.s, 0) - coalesce(n.s, 0)) AS ye
  FROM k JOIN b ON k.i BETWEEN b.lo AND b.hi JOIN dim_product d ON d.product_code = k.product_code
  LEFT JOIN m n ON n.product_code = k.product_code AND n.customer_code = k.customer_code AND n.i = k.i
  LEFT JOIN m p ON p.product_code = k.product_code AND p.customer_code = k.customer_code AND p.i = k.i - 1
  LEFT JOIN m y ON y.product_code = k.product_code AND y.customer_code = k.customer_code AND y.i = k.i - 12
)
SELECT division, fiscal_year, CAST(sum(s) AS BIGINT) AS sold_quantity, CAST(sum(pe) AS BIGINT) AS planner_err,
       CAST(sum(me) AS BIGINT) AS last_month_err, CAST(sum(ye) AS BIGINT) AS last_year_err,
       CAST(least(sum(me), sum(ye)) - sum(pe) AS BIGINT) AS value_added
FROM e GROUP BY 1, 2 HAVING sum(s) <> 0 OR sum(pe) <> 0 OR sum(me) <> 0 OR sum(ye) <> 0"""


def forecast_error_by_horizon(spark: SparkSession, path: str) -> DataFrame:
    """Error of the archived forecasts by how many months before the month of sale they were made.

    Of a cell's versions with one lead time the last one counts.  Versions are dealt by cell
    once, which serves both their grouping and the join with the sales.
    """
    star = Star.read(spark, path)
    last_sale = star.sales.select(F.max("date")).scalar()
    tasks = max(tasks_for(star.sales), tasks_for(star.forecast_versions))
    versions = (
        star.forecast_versions.where(F.col("forecast_quantity").isNotNull() & (F.col("date") <= last_sale))
        .withColumn("horizon", month_index("date") - month_index("created_on"))
        .where("horizon >= 0")
        .repartition(tasks, *CELL)
        .groupBy(*CELL, "horizon")
        .agg(F.max_by("forecast_quantity", "created_on").alias("planned"))
    )
    sold = star.sales.repartition(tasks, *CELL).groupBy(*CELL).agg(F.sum("sold_quantity").alias("sold"))
    paired = versions.join(sold, CELL, "left").withColumn("sold", F.coalesce("sold", F.lit(0)))
    err = F.col("planned") - F.col("sold")
    totals = paired.groupBy("horizon").agg(
        F.count("*").alias("forecasts"),
        F.sum("sold").alias("sold_quantity"),
        F.sum("planned").alias("forecast_quantity"),
        F.sum(err).alias("net_err"),
        F.sum(F.abs(err)).alias("abs_err"),
    )
    return totals.withColumns(
        {
            "net_err_pct": percent_of("net_err", "forecast_quantity"),
            "abs_err_pct": percent_of("abs_err", "forecast_quantity"),
        }
    )


def forecast_value_added(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Whether the planners beat repeating last month's or last year's sales, per division and fiscal year.

    Stores the pairing of actuals and forecasts by fiscal year (in ``out``, or a new work
    folder) and reports from it; see :func:`value_added` for a pairing stored already.
    """
    return value_added(Star.read(spark, path), materialize_actuals_forecast(spark, path, out))


def value_added(star: Star, pairing: DataFrame) -> DataFrame:
    """The report over a stored pairing.

    A month's sales are its own actuals, the next month's "last month" and next year's "last
    year", so each stored row counts in up to three months and no grid of months is laid out.
    Rows are dealt by product and customer before that, once instead of three times.
    """
    month = month_index("date")
    span = star.sales.select(F.struct((F.min(month) + 12).alias("first"), F.max(month).alias("last"))).scalar()
    sold, planned = (F.coalesce(c, F.lit(0)) for c in ("sold_quantity", "forecast_quantity"))
    none = F.lit(0).cast("bigint")

    def counts(step: int, *values):
        names = ("sold", "planned", "month_before", "year_before")
        return F.struct((month + step).alias("month"), *[v.alias(n) for v, n in zip(values, names, strict=True)])

    roles = F.array(counts(0, sold, planned, none, none), counts(1, none, none, sold, none), counts(12, none, none, none, sold))
    months = (
        pairing.repartition(tasks_for(pairing), "product_code", "customer_code")
        .select("product_code", "customer_code", F.inline(roles))
        .where("sold != 0 or planned != 0 or month_before != 0 or year_before != 0")
        .where(F.col("month").between(span["first"], span["last"]))
        .groupBy("product_code", "customer_code", "month")
        .agg(*[F.sum(c).alias(c) for c in ("sold", "planned", "month_before", "year_before")])
    )
    errors = {"planner_err": "planned", "last_month_err": "month_before", "last_year_err": "year_before"}
    totals = (
        months.join(star.products.select("product_code", "division"), "product_code")
        .groupBy("division", fiscal_year_of_index("month").alias("fiscal_year"))
        .agg(
            F.sum("sold").alias("sold_quantity"),
            *[F.sum(F.abs(F.col(guess) - F.col("sold"))).alias(name) for name, guess in errors.items()],
        )
    )
    gain = F.least("last_month_err", "last_year_err") - F.col("planner_err")
    any_units = " or ".join(f"{c} != 0" for c in ("sold_quantity", *errors))
    return totals.where(any_units).withColumn("value_added", gain)
