"""Table jobs: load, lay out, materialize, correct and export.

Every job writes real files and returns the rows read back from them, so what a
caller sees is what was stored.  ``out`` names the destination; when omitted a
new folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) is used, never a machine-local path on a cluster.
Jobs only ever create or replace their own destination.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.operators.alignment import aligned
from salesmart.operators.cells import apply_changes
from salesmart.operators.dealing import tasks_for
from salesmart.plans.forecast import ALIGNED_CTE
from salesmart.plans.quality import REJECTION_REASON_SQL
from salesmart.plans.revenue import NET_SALES_BY_MARKET_MONTH_SQL, _net_sales_by_market_month
from salesmart.session import new_work_dir
from salesmart.sources import loaders
from salesmart.sources.layouts import read_clustered, write_clustered
from salesmart.sources.schema import (
    CELL,
    FACT_GROSS_PRICE,
    FACT_PRE_INVOICE_DEDUCTIONS,
    FACT_SALES_MONTHLY,
)
from salesmart.sources.star import Star
from salesmart.sources.tables import read_written, schema_of, write_table


_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_FY = "CAST(year({d} + INTERVAL 4 MONTH) AS INTEGER)"

LOAD_CUSTOMERS_SQL = f"""
SELECT customer_code, {', '.join(_STRIP.format(c=c) + ' AS ' + c for c in loaders.CUSTOMER_TEXT)}
FROM dim_customer WHERE customer_code IS NOT NULL"""

LOAD_PRODUCTS_SQL = f"""
SELECT product_code, {', '.join(_STRIP.format(c=c) + ' AS ' + c for c in loaders.PRODUCT_TEXT)}
FROM dim_product WHERE product_code IS NOT NULL"""

QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT s.date, s.product_code, s.customer_code, s.sold_quantity, s.loaded_at,
         {REJECTION_REASON_SQL} AS reason
  FROM fact_sales_monthly s)
WHERE reason IS NOT NULL"""

LOAD_SALES_MONTHLY_SQL = f"""
WITH v AS (
  SELECT s.date, upper({_STRIP.format(c='s.product_code')}) AS product_code, s.customer_code,
         s.sold_quantity, s.loaded_at
  FROM fact_sales_monthly s WHERE ({REJECTION_REASON_SQL}) IS NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code
                               ORDER BY loaded_at DESC, sold_quantity DESC NULLS LAST) AS rn
  FROM v
)
SELECT date, {_FY.format(d='date')} AS fiscal_year, product_code, customer_code,
       sold_quantity, loaded_at
FROM r WHERE rn = 1"""

LOAD_FORECAST_MONTHLY_SQL = f"""
SELECT f.date, {_FY.format(d='f.date')} AS fiscal_year, f.product_code, f.customer_code,
       f.forecast_quantity
FROM fact_forecast_monthly f
WHERE f.product_code IN (SELECT product_code FROM dim_product)
  AND f.customer_code IN (SELECT customer_code FROM dim_customer)"""

LOAD_POST_INVOICE_DEDUCTIONS_SQL = f"""
SELECT date, {_FY.format(d='date')} AS fiscal_year, product_code, customer_code,
       discounts_pct, other_deductions_pct
FROM fact_post_invoice_deductions"""

LOAD_RATE_TABLES_SQL = """
SELECT 'gross_price' AS kind, product_code AS code, fiscal_year,
       CAST(gross_price AS DECIMAL(15,4)) AS rate
FROM fact_gross_price
UNION ALL
SELECT 'pre_invoice', CAST(customer_code AS VARCHAR), fiscal_year,
       CAST(pre_invoice_discount_pct AS DECIMAL(15,4))
FROM fact_pre_invoice_deductions"""

FISCAL_PARTITIONING_SQL = f"""
SELECT *, {_FY.format(d='date')} AS fiscal_year,
       CASE WHEN month(date) IN (9,10,11) THEN 'Q1' WHEN month(date) IN (12,1,2) THEN 'Q2'
            WHEN month(date) IN (3,4,5) THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter
FROM fact_sales_monthly"""

CLUSTER_SALES_BY_KEYS_SQL = "SELECT * FROM fact_sales_monthly"

MATERIALIZE_ACTUALS_FORECAST_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM actuals_forecast_aligned"

DELETE_NEGATIVE_SALES_SQL = """
SELECT * FROM fact_sales_monthly WHERE sold_quantity IS NULL OR sold_quantity >= 0"""

UPDATE_GROSS_PRICES_PC_2022_SQL = """
SELECT g.product_code, g.fiscal_year,
       CASE WHEN g.fiscal_year = 2022
             AND g.product_code IN (SELECT product_code FROM dim_product WHERE division = 'PC')
            THEN CAST(round(g.gross_price * 1.05, 4) AS DECIMAL(15,4))
            ELSE g.gross_price END AS gross_price
FROM fact_gross_price g"""

EXPORT_MARKET_REPORT_SQL = NET_SALES_BY_MARKET_MONTH_SQL

APPLY_SALES_ADJUSTMENTS_SQL = """
WITH base AS (
  SELECT date, product_code, customer_code, sold_quantity AS q, loaded_at AS t,
         0 AS kind, CAST(NULL AS BIGINT) AS id, 'base' AS op
  FROM (SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code
                                     ORDER BY loaded_at DESC, sold_quantity DESC NULLS LAST) AS rn
        FROM fact_sales_monthly) WHERE rn = 1
), changes AS (
  SELECT DISTINCT date, product_code, customer_code, sold_quantity AS q, changed_at AS t,
         1 AS kind, adjustment_id AS id,
         lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op
  FROM sales_adjustments
), events AS (SELECT * FROM base UNION ALL SELECT * FROM changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code
                               ORDER BY t DESC, kind DESC, id DESC NULLS LAST) AS rn
  FROM events
)
SELECT date, product_code, customer_code, q AS sold_quantity, t AS updated_at
FROM ranked WHERE rn = 1 AND op <> 'delete'"""


def _dest(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out else new_work_dir(spark, name)


def _write_and_read(
    spark: SparkSession,
    df: DataFrame,
    out: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    schema = schema_of(df)
    write_table(df, out, partition_by=partition_by, mode=mode)
    return read_written(spark, out, schema)


def load_customers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read the customer dimension with its schema, tidy names, write it as a typed table."""
    df = loaders.customers(Star.read(spark, path))
    return _write_and_read(spark, df, _dest(spark, out, "dim_customer"))


def load_products(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read the product dimension with its schema, tidy names, write it as a typed table."""
    df = loaders.products(Star.read(spark, path))
    return _write_and_read(spark, df, _dest(spark, out, "dim_product"))


def load_sales_monthly(
    spark: SparkSession, path: str, out: str | None = None, quarantine_out: str | None = None
) -> DataFrame:
    """Validate raw sales, quarantine bad rows, keep the latest row per cell, write by fiscal year.

    Both tables are written with ``overwrite``: a rerun after a stop replaces the
    previous output, it never adds to it.
    """
    clean, quarantined = loaders.sales(Star.read(spark, path))
    out = _dest(spark, out, "fact_sales_monthly")
    quarantine_out = quarantine_out or f"{out}_quarantine"
    write_table(quarantined, quarantine_out)
    return _write_and_read(spark, clean, out, partition_by=["fiscal_year"])


def quarantine_sales_rows(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Raw sales rows that fail validation with the first rule broken, written as a table."""
    _, quarantined = loaders.sales(Star.read(spark, path))
    return _write_and_read(spark, quarantined, _dest(spark, out, "sales_quarantine"))


def load_forecast_monthly(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Forecasts of known products and customers with fiscal year, partitioned by fiscal year."""
    df = loaders.forecasts(Star.read(spark, path))
    return _write_and_read(
        spark, df, _dest(spark, out, "fact_forecast_monthly"), partition_by=["fiscal_year"]
    )


def load_post_invoice_deductions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Monthly post-invoice rates with fiscal year, partitioned by fiscal year."""
    df = loaders.post_invoice_deductions(Star.read(spark, path))
    return _write_and_read(
        spark, df, _dest(spark, out, "fact_post_invoice_deductions"), partition_by=["fiscal_year"]
    )


def load_rate_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write gross prices and pre-invoice rates as typed tables; return both as one keyed list."""
    star = Star.read(spark, path)
    out = _dest(spark, out, "rates")
    write_table(star.gross_prices, f"{out}/fact_gross_price")
    write_table(star.pre_invoice, f"{out}/fact_pre_invoice_deductions")
    prices = read_written(spark, f"{out}/fact_gross_price", FACT_GROSS_PRICE)
    discounts = read_written(spark, f"{out}/fact_pre_invoice_deductions", FACT_PRE_INVOICE_DEDUCTIONS)
    written = star.with_table("fact_gross_price", prices).with_table("fact_pre_invoice_deductions", discounts)
    return loaders.rates(written)


def fiscal_partitioning(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every raw sales row with fiscal year and quarter, stored partitioned by fiscal year.

    Reports over one fiscal year then read only that year's folder.
    """
    df = loaders.sales_with_calendar(Star.read(spark, path))
    return _write_and_read(spark, df, _dest(spark, out, "sales_by_fiscal_year"), partition_by=["fiscal_year"])


def cluster_sales_by_keys(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Rewrite sales range-partitioned and sorted by product then customer.

    An equality lookup on both codes then reads a few pages; see ``sources.layouts``.
    """
    out = _dest(spark, out, "sales_by_product_customer")
    write_clustered(Star.read(spark, path).sales, out)
    return read_clustered(spark, out)


def materialize_actuals_forecast(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Store the aligned actuals-and-forecast table partitioned by fiscal year; fail if it exists.

    Both facts are dealt by cell to as many tasks as their rows need, which serves their sums,
    the pairing and the write.
    """
    star = Star.read(spark, path)
    tasks = max(tasks_for(star.sales), tasks_for(star.forecasts))
    df = aligned(star.sales.repartition(tasks, *CELL), star.forecasts.repartition(tasks, *CELL))
    return _write_and_read(
        spark,
        df,
        _dest(spark, out, "fact_act_est"),
        partition_by=["fiscal_year"],
        mode="errorifexists",
    )


def delete_negative_sales(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write every sales row except those with negative quantity; unknown (null) quantities stay."""
    sales = Star.read(spark, path).sales
    remaining = sales.where(~F.coalesce(F.col("sold_quantity") < 0, F.lit(False)))
    out = _dest(spark, out, "fact_sales_monthly")
    write_table(remaining, out)
    return read_written(spark, out, FACT_SALES_MONTHLY)


def update_gross_prices(
    spark: SparkSession,
    path: str,
    division: str = "PC",
    fiscal_year: int = 2022,
    raise_pct: float = 5,
    out: str | None = None,
) -> DataFrame:
    """Raise one division's gross prices for one fiscal year by a percentage; write to a new table.

    New prices are rounded to four places, halves away from zero.  Products not
    in the division, or missing from the product dimension, keep their price.
    """
    star = Star.read(spark, path)
    in_division = (
        star.products.where(F.col("division") == division)
        .select("product_code")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    factor = F.lit(Decimal(1) + Decimal(str(raise_pct)) / Decimal(100))
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("fiscal_year") == fiscal_year)
    corrected = (
        star.gross_prices.join(in_division, "product_code", "left")
        .withColumn(
            "gross_price",
            F.when(hit, F.round(F.col("gross_price") * factor, 4))
            .otherwise(F.col("gross_price"))
            .cast("decimal(15,4)"),
        )
        .select("product_code", "fiscal_year", "gross_price")
    )
    out = _dest(spark, out, "fact_gross_price")
    write_table(corrected, out)
    return read_written(spark, out, FACT_GROSS_PRICE)


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("gross_price_total", T.DecimalType(38, 2)),
        T.StructField("net_invoice_sales", T.DecimalType(38, 6)),
        T.StructField("net_sales", T.DecimalType(38, 10)),
    ]
)


def export_csv(df: DataFrame, out: str) -> None:
    """Write a report as header-bearing CSV files a spreadsheet can open.

    Dates are written as YYYY-MM-DD and decimals in plain notation (never
    exponent form), so the values parse back exactly.
    """
    formatted = df.select(
        *[
            F.date_format(c, "yyyy-MM-dd").alias(c)
            if isinstance(t, T.DateType)
            else F.col(c).cast("string").alias(c)
            if isinstance(t, T.DecimalType)
            else F.col(c)
            for c, t in ((f.name, f.dataType) for f in df.schema.fields)
        ]
    )
    formatted.write.mode("overwrite").option("header", True).csv(out)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back header-bearing CSV with declared types; malformed rows fail the read."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def export_market_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Export monthly net sales per market as CSV and return the rows read back from the files."""
    report = _net_sales_by_market_month(Star.read(spark, path)).select(*EXPORT_SCHEMA.fieldNames())
    out = _dest(spark, out, "market_report_csv")
    export_csv(report, out)
    return read_csv(spark, out, EXPORT_SCHEMA)


APPLIED_SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("sold_quantity", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("fiscal_year", T.IntegerType()),
    ]
)


def apply_sales_adjustments(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the sales table and write its current state by fiscal year.

    The merge is an aggregation per cell (latest event wins), so re-delivered
    changes have no further effect and a rerun after a stop writes the same table.
    """
    star = Star.read(spark, path)
    state = apply_changes(star.sales, star.adjustments).withColumn("fiscal_year", fiscal_year_of("date"))
    out = _dest(spark, out, "fact_sales_current")
    write_table(state, out, partition_by=["fiscal_year"])
    return read_written(
        spark, out, APPLIED_SALES_SCHEMA, ["date", "product_code", "customer_code", "sold_quantity", "updated_at"]
    )


def append_batch(batch: DataFrame, table: str, batch_id: str) -> None:
    """Append one arrival batch to a table, idempotently.

    Each batch lands in its own ``arrival_batch=<id>`` partition, written with
    dynamic partition overwrite: a retried append of the same batch replaces its
    own partition and adds nothing, and other batches are untouched.
    """
    tagged = batch.withColumn("arrival_batch", F.lit(batch_id))
    write_table(tagged, table, partition_by=["arrival_batch"], dynamic_partitions=True)


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of an appended table, without the batch partition column."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("arrival_batch", T.StringType())])
    return read_written(spark, table, with_batch, schema.fieldNames())
