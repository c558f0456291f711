"""Running units sold per market and fiscal year, with badge, as sales rows arrive.

A stream-static join attaches each arriving row's market; a streaming
aggregation keeps one running total per (market, fiscal year) in the state
store, checkpointed with the query.  No watermark is set: late rows must still
update old fiscal years, and the state is bounded by markets times years, not by
rows.  Each micro-batch writes the complete (small) result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.plans.customer_sales import GOLD_THRESHOLD, badge
from salesmart.sources.schema import FACT_SALES_MONTHLY

MARKET_TOTALS = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("total_qty", T.LongType()),
    ]
)


def start_market_quantity(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running per-market totals over sales files arriving under ``source``."""
    sales = (
        spark.readStream.schema(FACT_SALES_MONTHLY)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    totals = (
        sales.select("customer_code", "sold_quantity", fiscal_year_of("date").alias("fiscal_year"))
        .join(customers.select("customer_code", "market"), "customer_code", "inner")
        .groupBy("market", "fiscal_year")
        .agg(F.sum("sold_quantity").alias("total_qty"))
    )

    def publish(batch: DataFrame, _: int) -> None:
        batch.select(*MARKET_TOTALS.fieldNames()).write.mode("overwrite").parquet(table)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_badges(spark: SparkSession, table: str, threshold: int = GOLD_THRESHOLD) -> DataFrame:
    """The published totals with their badge."""
    totals = spark.read.schema(MARKET_TOTALS).parquet(table)
    qty = F.coalesce(F.col("total_qty"), F.lit(0)).cast("bigint")
    return totals.select("market", "fiscal_year", qty.alias("total_qty"), badge(qty, threshold).alias("badge"))
