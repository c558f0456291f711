"""How customers buy: retention, churn risk, cross-selling and demand patterns.

A customer's months and categories are sets bounded by the calendar and the catalogue, so
they are gathered per customer with map-side combining, whatever number of sales it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.fiscal import month_index
from salesmart.functions.money import percent_of
from salesmart.operators.dealing import tasks_for
from salesmart.sources.star import Star

_MONTH = "(year(date) * 12 + month(date) - 1)"

CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH a AS (SELECT DISTINCT customer_code, {_MONTH} AS i FROM fact_sales_monthly WHERE sold_quantity > 0),
f AS (SELECT customer_code, min(i) AS c FROM a GROUP BY 1),
g AS (SELECT c, count(*) AS customers FROM f GROUP BY 1),
n AS (SELECT f.c, a.i - f.c AS k, count(*) AS active FROM a JOIN f USING (customer_code) GROUP BY 1, 2),
k AS (SELECT c, customers, unnest(range(0, (SELECT max(i) FROM a) - c + 1)) AS k FROM g)
SELECT make_date(k.c // 12, k.c % 12 + 1, 1) AS cohort, CAST(k.k AS INTEGER) AS months_since, k.customers,
       coalesce(n.active, 0) AS active_customers, coalesce(n.active, 0) * 100.0::DOUBLE / k.customers AS retention_pct
FROM k LEFT JOIN n ON n.c = k.c AND n.k = k.k"""

CATEGORY_CROSS_SELL_SQL = """
WITH b AS (
  SELECT DISTINCT CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, s.customer_code, p.category
  FROM fact_sales_monthly s JOIN dim_product p ON p.product_code = s.product_code WHERE s.sold_quantity > 0
), n AS (SELECT fiscal_year, category, count(*) AS buyers FROM b GROUP BY 1, 2),
t AS (SELECT fiscal_year, count(DISTINCT customer_code) AS everyone FROM b GROUP BY 1),
x AS (
  SELECT a.fiscal_year, a.category, o.category AS other_category, count(*) AS both_buyers
  FROM b a JOIN b o ON o.fiscal_year = a.fiscal_year AND o.customer_code = a.customer_code AND o.category <> a.category
  GROUP BY 1, 2, 3
)
SELECT x.fiscal_year, x.category, x.other_category, n.buyers, x.both_buyers,
       x.both_buyers * 100.0::DOUBLE / n.buyers AS also_pct,
       (x.both_buyers::DOUBLE / n.buyers) / (o.buyers::DOUBLE / t.everyone) AS lift
FROM x JOIN n ON n.fiscal_year = x.fiscal_year AND n.category = x.category
JOIN n o ON o.fiscal_year = x.fiscal_year AND o.category = x.other_category
JOIN t ON t.fiscal_year = x.fiscal_year"""

DEMAND_PATTERN_CLASSES_SQL = f"""
WITH m AS (
  SELECT product_code, customer_code, {_MONTH} AS i, sum(sold_quantity) AS u FROM fact_sales_monthly GROUP BY 1, 2, 3
), p AS (
  SELECT product_code, customer_code, CAST(count(*) AS INTEGER) AS demand_months,
         ((SELECT max(i) FROM m) - min(i) + 1)::DOUBLE / count(*) AS demand_interval,
         (count(*) * sum(u * u) - sum(u) * sum(u))::DOUBLE / (sum(u) * sum(u))::DOUBLE AS cv2
  FROM m WHERE u > 0 GROUP BY 1, 2
)
SELECT *, CASE WHEN round(demand_interval, 6) < 1.32 THEN CASE WHEN round(cv2, 6) < 0.49 THEN 'smooth' ELSE 'erratic' END
               WHEN round(cv2, 6) < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM p"""


def _active_months(star: Star, until: dt.date | None = None) -> DataFrame:
    """Per customer code, the months in which it bought anything."""
    bought = star.sales.where(F.col("sold_quantity") > 0)
    if until is not None:
        bought = bought.where(F.col("date") <= F.lit(until))
    return bought.groupBy("customer_code").agg(F.collect_set(month_index("date")).alias("months"))


def customer_retention_by_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Of the customers who first bought in a month, the share buying in each later month.

    Every month up to the last with any buyer has a row, also where nobody of the cohort bought.
    """
    first = F.array_min("months")
    active = _active_months(Star.read(spark, path)).select(
        first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("since")
    )
    counts = active.groupBy("first", "since").agg(F.count("*").alias("active"))
    last = counts.select(F.max(F.col("first") + F.col("since"))).scalar()
    cohorts = counts.groupBy("first").agg(F.map_from_entries(F.collect_list(F.struct("since", "active"))).alias("active"))
    customers = F.try_element_at("active", F.lit(0))
    still = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0).cast("bigint"))
    return cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), last - F.col("first")))).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_since",
        customers.alias("customers"),
        still.alias("active_customers"),
        percent_of(still, customers).alias("retention_pct"),
    )


def customer_churn_risk(
    spark: SparkSession, path: str, until: dt.date | None = None, months_ahead: int = 3, prior_weight: int = 20
) -> DataFrame:
    """The chance that each customer of the last twelve months buys nothing in the next ``months_ahead``.

    A customer's state is how many months ago it last bought and in how many of the last
    twelve months it did.  The chance is the share of customers that went silent after being
    in the same state in any earlier month of the history, drawn towards the overall share as
    if ``prior_weight`` more customers had shown it.  ``until`` leaves out later sales, to
    compare the chances with what happened then.  Without any earlier outcome it is a half.
    """
    active = _active_months(Star.read(spark, path), until)
    last = active.select(F.max(F.array_max("months"))).scalar()
    moments = active.withColumn("last", last).select(
        "customer_code", "months", "last", F.explode(F.sequence(F.array_min("months"), F.col("last"))).alias("now")
    )
    recent = F.filter("months", lambda m: (m <= F.col("now")) & (m > F.col("now") - 12))
    ahead = F.exists("months", lambda m: (m > F.col("now")) & (m <= F.col("now") + months_ahead))
    states = moments.withColumn("recent", recent).where(F.size("recent") > 0)
    state = [(F.col("now") - F.array_max("recent")).alias("silent"), F.size("recent").alias("bought")]
    known = states.where(F.col("now") <= F.col("last") - months_ahead).select(*state, (~ahead).cast("int").alias("lost"))
    seen = known.groupBy("silent", "bought").agg(F.sum("lost").alias("lost"), F.count("*").alias("n"))
    overall = F.coalesce(seen.select(F.sum("lost") / F.sum("n")).scalar(), F.lit(0.5))
    count, lost = F.coalesce("n", F.lit(0)), F.coalesce("lost", F.lit(0))
    current = states.where(F.col("now") == F.col("last")).select("customer_code", *state)
    return current.join(seen, ["silent", "bought"], "left").select(
        "customer_code", ((lost + overall * prior_weight) / (count + prior_weight)).alias("churn_probability")
    )


def category_cross_sell(spark: SparkSession, path: str) -> DataFrame:
    """How much more often buyers of one product category also buy another, per fiscal year.

    Customers with the same set of categories are counted together before the set is spread
    out into pairs, so the pairs grow with the catalogue, not with the customers.
    """
    star = Star.read(spark, path)
    sales = star.sales.where(F.col("sold_quantity") > 0).select(
        "customer_code", "product_code", fiscal_year_of("date").alias("fiscal_year")
    )
    baskets = (
        sales.join(star.products.select("product_code", "category"), "product_code")
        .groupBy("fiscal_year", "customer_code")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
        .groupBy("fiscal_year", "categories")
        .agg(F.count("*").alias("n"))
    )
    # A null stands for "any category": with it on either side, a pair counts single buyers or everyone.
    either = F.concat("categories", F.array(F.lit(None).cast("string")))
    pairs = baskets.select("fiscal_year", "n", either.alias("others"), F.explode(either).alias("category"))
    pairs = pairs.select("fiscal_year", "n", "category", F.explode("others").alias("other_category"))
    pairs = pairs.groupBy("fiscal_year", "category", "other_category").agg(F.sum("n").alias("both_buyers"))

    def buyers(of: Column, *keys: str) -> Column:
        return F.max(F.when(of, F.col("both_buyers"))).over(Window.partitionBy("fiscal_year", *keys))

    no_category, no_other = F.col("category").isNull(), F.col("other_category").isNull()
    counted = pairs.withColumns(
        {
            "buyers": buyers(no_other, "category"),
            "other_buyers": buyers(no_category, "other_category"),
            "everyone": buyers(no_category & no_other),
        }
    )
    lift = (F.col("both_buyers") / F.col("buyers")) / (F.col("other_buyers") / F.col("everyone"))
    return counted.where("category != other_category").select(
        "fiscal_year", "category", "other_category", "buyers", "both_buyers",
        percent_of("both_buyers", "buyers").alias("also_pct"), lift.alias("lift"),
    )


def demand_pattern_classes(spark: SparkSession, path: str) -> DataFrame:
    """Smooth, intermittent, erratic or lumpy demand per product and customer, to choose a forecast method.

    The class follows from the average number of months per month with demand, and from how
    much the units of those months vary (squared coefficient of variation).
    """
    sales = Star.read(spark, path).sales
    last = sales.select(F.max(month_index("date"))).scalar()
    pair = ["product_code", "customer_code"]
    # Dealt by pair once: the monthly sums and the pair's figures both group within it.
    months = sales.repartition(tasks_for(sales), *pair).groupBy(*pair, month_index("date").alias("month")).agg(F.sum("sold_quantity").alias("units"))
    # Variance over squared mean from whole numbers, so that the order of the months can't change a digit.
    units = F.col("units").cast("decimal(19,0)")
    squared_total = F.sum(units).cast("decimal(19,0)") * F.sum(units).cast("decimal(19,0)")
    figures = months.where("units > 0").groupBy(*pair).agg(
        F.count("*").cast("int").alias("demand_months"),
        ((last - F.min("month") + 1) / F.count("*")).alias("demand_interval"),
        ((F.count("*") * F.sum(units * units) - squared_total).cast("double") / squared_total.cast("double")).alias("cv2"),
    )
    often, steady = F.round("demand_interval", 6) < 1.32, F.round("cv2", 6) < 0.49
    pattern = F.when(often & steady, "smooth").when(often, "erratic").when(steady, "intermittent").otherwise("lumpy")
    return figures.withColumn("pattern", pattern)
