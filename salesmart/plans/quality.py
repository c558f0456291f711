"""Data-quality reports: rejected rows, orphan codes, dropped sales, late loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.fiscal import month_start
from salesmart.sources.star import Star

_FY = "CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER)"
_TIDY = "upper(regexp_replace(s.product_code, '^\\s+|\\s+$', '', 'g'))"

REJECTION_REASON_SQL = f"""
CASE WHEN s.sold_quantity IS NULL THEN 'null_quantity'
     WHEN s.sold_quantity < 0 THEN 'negative_quantity'
     WHEN day(s.date) <> 1 THEN 'not_month_start'
     WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_code = {_TIDY})
       THEN 'unknown_product'
     WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_code = s.customer_code)
       THEN 'unknown_customer'
END"""

_ORPHAN_SQL = """
SELECT '{t}' AS table_name, '{c}' AS code_column, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM {dim} d WHERE d.{c} = x.{c})) AS BIGINT) AS orphan_rows
FROM {t} x"""

REFERENCE_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    _ORPHAN_SQL.format(t=t, c=c, dim=dim)
    for t, c, dim in [
        ("fact_sales_monthly", "product_code", "dim_product"),
        ("fact_sales_monthly", "customer_code", "dim_customer"),
        ("fact_forecast_monthly", "product_code", "dim_product"),
        ("fact_forecast_monthly", "customer_code", "dim_customer"),
        ("fact_post_invoice_deductions", "product_code", "dim_product"),
        ("fact_post_invoice_deductions", "customer_code", "dim_customer"),
        ("fact_gross_price", "product_code", "dim_product"),
        ("fact_pre_invoice_deductions", "customer_code", "dim_customer"),
    ]
)

DROPPED_SALES_AUDIT_SQL = f"""
WITH r AS (
  SELECT {_FY} AS fiscal_year, s.sold_quantity,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_code = s.customer_code)
        THEN 'no_customer'
      WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_code = s.product_code)
        THEN 'no_product'
      WHEN NOT EXISTS (SELECT 1 FROM fact_gross_price g
                       WHERE g.product_code = s.product_code AND g.fiscal_year = {_FY})
        THEN 'no_gross_price'
      WHEN NOT EXISTS (SELECT 1 FROM fact_pre_invoice_deductions d
                       WHERE d.customer_code = s.customer_code AND d.fiscal_year = {_FY})
        THEN 'no_pre_invoice'
      WHEN NOT EXISTS (SELECT 1 FROM fact_post_invoice_deductions q
                       WHERE q.date = s.date AND q.product_code = s.product_code
                         AND q.customer_code = s.customer_code)
        THEN 'no_post_invoice'
    END AS reason
  FROM fact_sales_monthly s
)
SELECT fiscal_year, reason, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(sold_quantity) AS BIGINT) AS units
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2"""

LATE_ARRIVALS_BY_YEAR_SQL = f"""
WITH r AS (
  SELECT {_FY} AS fiscal_year, s.sold_quantity,
         timezone('UTC', s.loaded_at) >= date_trunc('month', s.date) + INTERVAL 2 MONTH AS late
  FROM fact_sales_monthly s
)
SELECT fiscal_year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(sold_quantity) FILTER (WHERE late), 0) AS BIGINT) AS late_units
FROM r GROUP BY 1"""


def _presence(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    return df.select(*keys).distinct().withColumn(flag, F.lit(True))


def reference_integrity_check(spark: SparkSession, path: str) -> DataFrame:
    """Rows per fact and rate table whose product or customer code matches no dimension row.

    Each table is scanned once; both of its code columns are checked in the same
    pass with left joins against the distinct dimension keys.
    """
    star = Star.read(spark, path)
    products = _presence(star.products, ["product_code"], "_p")
    customers = _presence(star.customers, ["customer_code"], "_c")

    def counts(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
        flagged = df.select(*columns)
        if "product_code" in columns:
            flagged = flagged.join(products, "product_code", "left")
        if "customer_code" in columns:
            flagged = flagged.join(customers, "customer_code", "left")
        flags = {"product_code": "_p", "customer_code": "_c"}
        orphans = [
            F.struct(F.lit(c).alias("code_column"), F.count_if(F.col(flags[c]).isNull()).alias("orphan_rows"))
            for c in columns
        ]
        totals = flagged.agg(F.count(F.lit(1)).alias("rows"), F.array(*orphans).alias("orphans"))
        return totals.select(F.lit(name).alias("table_name"), "rows", F.inline("orphans")).select(
            "table_name", "code_column", "rows", "orphan_rows"
        )

    parts = [
        counts("fact_sales_monthly", star.sales, ["product_code", "customer_code"]),
        counts("fact_forecast_monthly", star.forecasts, ["product_code", "customer_code"]),
        counts("fact_post_invoice_deductions", star.post_invoice, ["product_code", "customer_code"]),
        counts("fact_gross_price", star.gross_prices, ["product_code"]),
        counts("fact_pre_invoice_deductions", star.pre_invoice, ["customer_code"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def dropped_sales_audit(spark: SparkSession, path: str) -> DataFrame:
    """Per fiscal year, sales rows and units the net sales waterfall drops, by first missing lookup."""
    star = Star.read(spark, path)
    sales = star.sales.select(
        "date", "product_code", "customer_code", "sold_quantity", fiscal_year_of("date").alias("fiscal_year")
    )
    flagged = (
        sales.join(_presence(star.customers, ["customer_code"], "_customer"), "customer_code", "left")
        .join(_presence(star.products, ["product_code"], "_product"), "product_code", "left")
        .join(
            _presence(star.gross_prices, ["product_code", "fiscal_year"], "_price"),
            ["product_code", "fiscal_year"],
            "left",
        )
        .join(
            _presence(star.pre_invoice, ["customer_code", "fiscal_year"], "_pre"),
            ["customer_code", "fiscal_year"],
            "left",
        )
        .join(
            _presence(star.post_invoice, ["date", "product_code", "customer_code"], "_post"),
            ["date", "product_code", "customer_code"],
            "left",
        )
    )
    def missing(flag: str) -> Column:
        return F.col(flag).isNull()

    reason = (
        F.when(missing("_customer"), F.lit("no_customer"))
        .when(missing("_product"), F.lit("no_product"))
        .when(missing("_price"), F.lit("no_gross_price"))
        .when(missing("_pre"), F.lit("no_pre_invoice"))
        .when(missing("_post"), F.lit("no_post_invoice"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("fiscal_year", "reason")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.sum("sold_quantity").cast("bigint").alias("units"),
        )
    )


def late_load_threshold(date: str | Column = "date") -> Column:
    """Midnight UTC of the first day of the second month after the sale month.

    Built in UTC explicitly, so the answer does not depend on the session time zone.
    """
    due = F.add_months(month_start(date), 2)
    return F.make_timestamp(
        F.year(due), F.month(due), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def late_arrivals_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Per fiscal year, how many sales rows and units were loaded after the month following the sale."""
    sales = Star.read(spark, path).sales
    late = F.col("loaded_at") >= late_load_threshold("date")
    return sales.groupBy(fiscal_year_of("date").alias("fiscal_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("sold_quantity"))), F.lit(0)).cast("bigint").alias("late_units"),
    )
