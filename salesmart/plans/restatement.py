"""The stored revenue mart, its restatement after late corrections, and what corrections changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.fiscal import in_fiscal_year
from salesmart.operators import waterfall
from salesmart.operators.cells import (
    base_events,
    change_events,
    current_state,
    normalized_op,
    winning_events,
    with_rejection_reason,
)
from salesmart.plans.quality import REJECTION_REASON_SQL
from salesmart.plans.revenue import WATERFALL_CTES
from salesmart.plans.tables import APPLY_SALES_ADJUSTMENTS_SQL, LOAD_SALES_MONTHLY_SQL, load_sales_monthly
from salesmart.session import new_work_dir
from salesmart.sources.schema import CELL
from salesmart.sources.star import Star
from salesmart.sources.tables import read_written, write_table

MART = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("market", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("sold_quantity", T.LongType()),
        T.StructField("gross_sales", T.DecimalType(38, 2)),
        T.StructField("net_invoice_sales", T.DecimalType(38, 6)),
        T.StructField("net_sales", T.DecimalType(38, 10)),
    ]
)


def _mart_sql(current_sales: str) -> str:
    return f"""
WITH clean AS ({LOAD_SALES_MONTHLY_SQL}), feed AS (
  SELECT s.date, upper(regexp_replace(s.product_code, '^\\s+|\\s+$', '', 'g')) AS product_code, s.customer_code,
         s.sold_quantity, s.changed_at, s.adjustment_id,
         lower(regexp_replace(s.op, '^\\s+|\\s+$', '', 'g')) AS op, {REJECTION_REASON_SQL} AS reason
  FROM sales_adjustments s
), events AS (
  SELECT date, product_code, customer_code, sold_quantity, loaded_at, 0 AS kind, 0 AS id, 'base' AS op FROM clean
  UNION ALL
  SELECT date, product_code, customer_code, sold_quantity, changed_at, 1, adjustment_id, op FROM feed
  WHERE op = 'delete' OR (op IN ('insert', 'update') AND reason IS NULL)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code
                               ORDER BY loaded_at DESC, kind DESC, id DESC) AS rn FROM events
), corrected AS (SELECT * FROM ranked WHERE rn = 1 AND op <> 'delete'),
current_sales AS ({current_sales}),
{WATERFALL_CTES.replace("fact_sales_monthly", "current_sales")}
SELECT n.date, n.fiscal_year, n.market, p.division, CAST(sum(n.sold_quantity) AS BIGINT) AS sold_quantity,
       sum(n.gross_price_total) AS gross_sales, sum(n.net_invoice_sales) AS net_invoice_sales, sum(n.net_sales) AS net_sales
FROM net_sales n JOIN dim_product p ON p.product_code = n.product_code GROUP BY 1, 2, 3, 4"""


_SALE = "date, product_code, customer_code, sold_quantity, loaded_at"
_IN_2021 = "date >= DATE '2020-09-01' AND date < DATE '2021-09-01'"
CORRECTED_REVENUE_MART_SQL = _mart_sql(f"SELECT {_SALE} FROM corrected")
RESTATE_FISCAL_YEAR_2021_SQL = _mart_sql(
    f"SELECT {_SALE} FROM corrected WHERE {_IN_2021} UNION ALL SELECT {_SALE} FROM clean WHERE NOT ({_IN_2021})"
)

RESTATEMENT_IMPACT_SQL = f"""
WITH f AS (
  SELECT date, product_code, customer_code, sold_quantity AS q, row_number() OVER (
    PARTITION BY date, product_code, customer_code ORDER BY loaded_at, sold_quantity DESC NULLS LAST) AS rn
  FROM fact_sales_monthly
), c AS ({APPLY_SALES_ADJUSTMENTS_SQL}), x AS (
  SELECT coalesce(f.date, c.date) AS date, coalesce(f.product_code, c.product_code) AS product_code,
         coalesce(f.customer_code, c.customer_code) AS customer_code,
         coalesce(f.q, 0) AS was, coalesce(c.sold_quantity, 0) AS is_now
  FROM (SELECT * FROM f WHERE rn = 1) f FULL JOIN c
    ON c.date = f.date AND c.product_code = f.product_code AND c.customer_code = f.customer_code
), y AS (SELECT *, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year FROM x)
SELECT d.market, y.fiscal_year, CAST(sum(was) AS BIGINT) AS first_units, CAST(sum(is_now) AS BIGINT) AS current_units,
       count(*) FILTER (WHERE was <> is_now) AS changed_cells,
       CAST(sum(greatest(is_now - was, 0)) AS BIGINT) AS raised_units,
       CAST(sum(greatest(was - is_now, 0)) AS BIGINT) AS lowered_units,
       coalesce(sum(CAST(is_now - was AS DECIMAL(18,0)) * g.gross_price), 0) AS gross_change
FROM y JOIN dim_customer d ON d.customer_code = y.customer_code
LEFT JOIN fact_gross_price g ON g.product_code = y.product_code AND g.fiscal_year = y.fiscal_year
GROUP BY 1, 2"""


def checked_changes(star: Star) -> DataFrame:
    """The change feed with tidied codes and ``reason``, null where a change may take effect.

    Inserts and updates must satisfy the rules for raw sales; a delete only names its cell.
    """
    checked = with_rejection_reason(star.adjustments, star.products, star.customers)
    op = normalized_op("op")
    reason = F.when(op.isin("insert", "update"), F.col("reason")).when(op != "delete", F.lit("unknown_operation"))
    return checked.withColumns({"product_code": F.col("_tidy_code"), "reason": reason}).drop("_tidy_code")


def _corrected(clean_sales: DataFrame, changes: DataFrame) -> DataFrame:
    events = base_events(clean_sales).unionByName(change_events(changes.where("reason is null")))
    return current_state(winning_events(events)).withColumnRenamed("updated_at", "loaded_at")


def _mart_rows(star: Star, sales: DataFrame) -> DataFrame:
    """Units and gross to net sales per month, market and division; nulls are skipped in sums."""
    rows = waterfall.net_sales(star.with_table("fact_sales_monthly", sales), product_columns=("division",))
    sums = {"sold_quantity": "sold_quantity", "gross_price_total": "gross_sales", "net_invoice_sales": "net_invoice_sales", "net_sales": "net_sales"}
    return rows.groupBy("date", "fiscal_year", "market", "division").agg(
        *[F.sum(amount).cast(MART[name].dataType).alias(name) for amount, name in sums.items()]
    )


def corrected_revenue_mart(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build the revenue mart from clean sales with all valid corrections, stored by fiscal year.

    Under ``out`` (or a new work folder) lie the clean ``sales``, the rejected rows of both
    inputs with their reasons (``sales_quarantine``, ``changes_quarantine``) and the ``mart``.
    A rerun replaces all of them.
    """
    star, out = Star.read(spark, path), out or new_work_dir(spark, "revenue_mart")
    clean = load_sales_monthly(spark, path, f"{out}/sales", f"{out}/sales_quarantine")
    changes = checked_changes(star)
    write_table(changes.where("reason is not null"), f"{out}/changes_quarantine")
    write_table(_mart_rows(star, _corrected(clean, changes)), f"{out}/mart", partition_by=["fiscal_year"])
    return read_written(spark, f"{out}/mart", MART)


def restate(star: Star, clean_sales: DataFrame, mart: str, fiscal_year: int) -> None:
    """Replace one fiscal year of the stored mart by its corrected state; other years stay untouched.

    Only that year's folder of the clean sales is read.  Restating again gives the same rows.
    """
    sales = clean_sales.where(F.col("fiscal_year") == fiscal_year)
    changes = checked_changes(star).where(in_fiscal_year("date", fiscal_year))
    rows = _mart_rows(star, _corrected(sales, changes)).drop("fiscal_year")
    write_table(rows, f"{mart}/fiscal_year={fiscal_year}")


def restate_fiscal_year(spark: SparkSession, path: str, fiscal_year: int = 2021, out: str | None = None) -> DataFrame:
    """Build the mart without corrections, then restate one fiscal year with them; returns the whole mart."""
    star, out = Star.read(spark, path), out or new_work_dir(spark, "restated_mart")
    clean = load_sales_monthly(spark, path, f"{out}/sales", f"{out}/sales_quarantine")
    write_table(_mart_rows(star, clean), f"{out}/mart", partition_by=["fiscal_year"])
    restate(star, clean, f"{out}/mart", fiscal_year)
    return read_written(spark, f"{out}/mart", MART)


def restatement_impact(spark: SparkSession, path: str) -> DataFrame:
    """How far reloads and corrections moved sales from the first report to the current state.

    A cell's first report and its latest event come from one aggregation over sales and changes.
    """
    star = Star.read(spark, path)
    unknown = F.lit(1 << 40)  # after all quantities, so that a null is the first report only where all are null
    report = F.struct(F.col("event.t").alias("t"), F.coalesce(-F.col("event.q").cast("bigint"), unknown).alias("less"))
    loaded = base_events(star.sales).withColumn("report", report)
    events = loaded.unionByName(change_events(star.adjustments), allowMissingColumns=True)
    cells = events.groupBy(*CELL).agg(F.max("event").alias("event"), F.min("report").alias("report"))
    stands = F.col("event.op") != "delete"
    cells = cells.where(stands | F.col("report").isNotNull()).select(
        "product_code",
        "customer_code",
        fiscal_year_of("date").alias("fiscal_year"),
        F.when(F.col("report.less") != unknown, -F.col("report.less")).otherwise(0).alias("first"),
        F.coalesce(F.when(stands, F.col("event.q")), F.lit(0)).cast("bigint").alias("current"),
    )
    priced = cells.join(star.customers.select("customer_code", "market"), "customer_code").join(
        star.gross_prices, ["product_code", "fiscal_year"], "left"
    )
    moved = F.col("current") - F.col("first")
    return priced.groupBy("market", "fiscal_year").agg(
        F.sum("first").alias("first_units"),
        F.sum("current").alias("current_units"),
        F.count_if(moved != 0).alias("changed_cells"),
        F.sum(F.greatest(moved, F.lit(0))).alias("raised_units"),
        F.sum(F.greatest(-moved, F.lit(0))).alias("lowered_units"),
        F.coalesce(F.sum(moved * F.col("gross_price")), F.lit(0)).cast("decimal(38,4)").alias("gross_change"),
    )
