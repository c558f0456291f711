"""Profit and loss per market, and what moved gross sales from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.money import percent_of
from salesmart.operators import waterfall
from salesmart.plans.revenue import WATERFALL_CTES
from salesmart.plans.tables import fiscal_partitioning
from salesmart.sources.star import Star

PROFIT_AND_LOSS_SQL = f"""
WITH {WATERFALL_CTES}, costed AS (
  SELECT n.market, n.fiscal_year, n.gross_price_total AS gross, n.net_sales AS net,
         k.freight_cost IS NOT NULL AS has_cost,
         CAST(n.sold_quantity AS DECIMAL(18,0)) * k.manufacturing_cost AS made,
         CAST(n.sold_quantity AS DECIMAL(18,0)) * k.freight_cost AS sent
  FROM net_sales n
  LEFT JOIN fact_product_cost k ON k.product_code = n.product_code AND k.fiscal_year = n.fiscal_year
  WHERE n.gross_price_total IS NOT NULL AND n.net_sales IS NOT NULL
), t AS (
  SELECT market, fiscal_year, sum(gross) AS gross, sum(net) AS net,
         coalesce(sum(net) FILTER (WHERE NOT has_cost), 0) AS uncosted,
         coalesce(sum(made) FILTER (WHERE has_cost), 0) AS made,
         coalesce(sum(sent) FILTER (WHERE has_cost), 0) AS sent
  FROM costed GROUP BY 1, 2
)
SELECT market, fiscal_year, gross AS gross_sales, gross - net AS deductions, net AS net_sales,
       uncosted AS uncosted_net_sales, made AS manufacturing_cost, sent AS freight_cost,
       net - uncosted - made - sent AS gross_margin,
       CAST(net - uncosted - made - sent AS DOUBLE) * 100.0 / NULLIF(CAST(net - uncosted AS DOUBLE), 0)
         AS gross_margin_pct
FROM t"""

PRICE_VOLUME_BRIDGE_SQL = """
WITH t AS (
  SELECT c.market, s.product_code, CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
         CAST(sum(s.sold_quantity) AS DECIMAL(18,0)) AS q, any_value(g.gross_price) AS p
  FROM fact_sales_monthly s JOIN dim_customer c ON c.customer_code = s.customer_code
  JOIN fact_gross_price g ON g.product_code = s.product_code
   AND g.fiscal_year = CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER)
  WHERE s.sold_quantity IS NOT NULL GROUP BY 1, 2, 3
), b AS (
  SELECT coalesce(n.market, o.market) AS market, coalesce(n.fiscal_year, o.fiscal_year + 1) AS fiscal_year,
         n.q AS q1, n.p AS p1, o.q AS q0, o.p AS p0
  FROM t n FULL JOIN t o
    ON o.market = n.market AND o.product_code = n.product_code AND o.fiscal_year = n.fiscal_year - 1
)
SELECT market, CAST(fiscal_year AS INTEGER) AS fiscal_year, sum(q0 * p0) AS prev_gross_sales,
       coalesce(sum((q1 - q0) * p0), 0) AS volume_effect, coalesce(sum((p1 - p0) * q1), 0) AS price_effect,
       coalesce(sum(q1 * p1) FILTER (WHERE q0 IS NULL), 0) AS new_products,
       -coalesce(sum(q0 * p0) FILTER (WHERE q1 IS NULL), 0) AS lost_products, sum(q1 * p1) AS gross_sales
FROM b GROUP BY 1, 2 HAVING count(q0) > 0 AND count(q1) > 0"""


def profit_and_loss(
    spark: SparkSession, path: str, fiscal_year: int | None = None, out: str | None = None
) -> DataFrame:
    """Gross sales, deductions, net sales, costs and gross margin per market and fiscal year.

    The sales are stored by fiscal year (in ``out``, or a new work folder) and read back from
    there.  See :func:`statement` for statements over sales that are stored already.
    """
    return statement(Star.read(spark, path), fiscal_partitioning(spark, path, out), fiscal_year)


def statement(star: Star, stored_sales: DataFrame, fiscal_year: int | None = None) -> DataFrame:
    """The profit and loss statement over sales stored by fiscal year; one year reads only its folder.

    Sales of products without a complete cost row count as ``uncosted_net_sales`` and take no
    part in costs and margin.
    """
    rows = waterfall.net_sales(star.with_table("fact_sales_monthly", stored_sales), fiscal_year)
    rows = rows.where(F.col("gross_price_total").isNotNull() & F.col("net_sales").isNotNull())
    rows = rows.join(star.product_costs, ["product_code", "fiscal_year"], "left")
    costed = F.col("freight_cost").isNotNull()
    made = F.when(costed, F.col("sold_quantity") * F.col("manufacturing_cost"))
    sent = F.when(costed, F.col("sold_quantity") * F.col("freight_cost"))

    def total(amount, scale: int):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(f"decimal(38,{scale})")

    totals = rows.groupBy("market", "fiscal_year").agg(
        total(F.col("gross_price_total"), 2).alias("gross_sales"),
        total(F.col("gross_price_total") - F.col("net_sales"), 10).alias("deductions"),
        total(F.col("net_sales"), 10).alias("net_sales"),
        total(F.when(~costed, F.col("net_sales")), 10).alias("uncosted_net_sales"),
        total(made, 4).alias("manufacturing_cost"),
        total(sent, 4).alias("freight_cost"),
        total(F.col("net_sales") - made - sent, 10).alias("gross_margin"),
        F.sum(F.when(costed, F.col("net_sales"))).alias("_costed"),
    )
    return totals.withColumn("gross_margin_pct", percent_of("gross_margin", "_costed")).drop("_costed")


def price_volume_bridge(spark: SparkSession, path: str) -> DataFrame:
    """Each market's change in gross sales from the year before, by price, volume, new and lost products.

    The previous year's gross sales plus the four effects equal this year's, exactly.  Units are
    summed per market, product and year before they are priced; each sum then counts once as
    the current and once as the following year's previous one.
    """
    star = Star.read(spark, path)
    sales = star.sales.where(F.col("sold_quantity").isNotNull())
    sold = (
        sales.join(star.customers.select("customer_code", "market"), "customer_code")
        .groupBy("market", "product_code", fiscal_year_of("date").alias("fiscal_year"))
        .agg(F.sum("sold_quantity").alias("q"))
        .join(star.gross_prices, ["product_code", "fiscal_year"])
    )
    nothing = F.lit(None)
    now = F.struct("fiscal_year", F.col("q").alias("q1"), F.col("gross_price").alias("p1"), nothing.cast("bigint").alias("q0"), nothing.cast("decimal(15,4)").alias("p0"))
    later = F.struct((F.col("fiscal_year") + 1).alias("fiscal_year"), nothing.cast("bigint").alias("q1"), nothing.cast("decimal(15,4)").alias("p1"), F.col("q").alias("q0"), F.col("gross_price").alias("p0"))
    years = sold.select("market", "product_code", F.inline(F.array(now, later)))
    years = years.groupBy("market", "product_code", "fiscal_year").agg(*[F.max(c).alias(c) for c in ("q1", "p1", "q0", "p0")])
    before, after = F.col("q0") * F.col("p0"), F.col("q1") * F.col("p1")

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)")

    bridge = years.groupBy("market", "fiscal_year").agg(
        total(before).alias("prev_gross_sales"),
        total((F.col("q1") - F.col("q0")) * F.col("p0")).alias("volume_effect"),
        total((F.col("p1") - F.col("p0")) * F.col("q1")).alias("price_effect"),
        total(F.when(F.col("q0").isNull(), after)).alias("new_products"),
        total(F.when(F.col("q1").isNull(), -before)).alias("lost_products"),
        total(after).alias("gross_sales"),
        F.count("q0").alias("_before"),
        F.count("q1").alias("_after"),
    )
    return bridge.where("_before > 0 and _after > 0").drop("_before", "_after")
