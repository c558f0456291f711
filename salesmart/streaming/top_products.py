"""The best-selling products per division and fiscal year, while sales and corrections arrive.

The stored table holds *winning events* of sales cells: loaded rows and corrections.  Each
micro-batch adds only the latest of its own events per cell, with the name of the product, so
it costs as much as its rows, not as the cells that they touch.  The latest event of a cell
counts: reloads, lowered quantities and deletions all reach the ranks, and an event that is
older than another of its cell or comes twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.fiscal import fiscal_year
from salesmart.functions.text import name_key
from salesmart.operators.cells import base_events, change_events, current_state, winning_events
from salesmart.sources.schema import CELL, FACT_SALES_MONTHLY, SALES_ADJUSTMENTS
from salesmart.streaming.upsert import append_once

GROUP = ["fiscal_year", "division", "product"]
NAMED_EVENTS = (
    "date date, product_code string, customer_code bigint, division string, product string, "
    "event struct<t: timestamp, kind: int, id: bigint, op: string, q: int>, batch_id bigint"
)


def start_top_products(
    spark: SparkSession,
    sales_source: str,
    change_source: str,
    products: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start following the sales and change files that arrive under the two sources."""

    def arriving(schema, source: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    events = base_events(arriving(FACT_SALES_MONTHLY, sales_source)).unionByName(
        change_events(arriving(SALES_ADJUSTMENTS, change_source))
    )
    named = products.select("product_code", "division", name_key("product").alias("product"))

    def store(batch: DataFrame, batch_id: int) -> None:
        append_once(winning_events(batch).join(named, "product_code"), table, batch_id)

    writer = events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_top_products(spark: SparkSession, table: str, ranks: int = 3) -> DataFrame:
    """Product names in the first ``ranks`` dense ranks by units per division and fiscal year, ties included."""
    events = spark.read.schema(NAMED_EVENTS).parquet(table)
    # A maximum of numbers needs no sort of all events; one of structs with texts does, so it comes second.
    named = events.groupBy("product_code", "division", "product").agg(F.max("batch_id").alias("batch_id"))
    latest_name = F.max(F.struct("batch_id", "division", "product")).alias("name")
    names = named.groupBy("product_code").agg(latest_name).select("product_code", "name.division", "name.product")
    sold = current_state(winning_events(events)).where("sold_quantity is not null")
    # Units per code first: few rows are left to be named.
    by_code = sold.groupBy(fiscal_year("date").alias("fiscal_year"), "product_code").agg(F.sum("sold_quantity").alias("units"))
    totals = by_code.join(names, "product_code").groupBy(*GROUP).agg(F.sum("units").alias("total_qty"))
    drnk = F.dense_rank().over(Window.partitionBy("fiscal_year", "division").orderBy(F.desc("total_qty")))
    return totals.select(*GROUP, "total_qty", drnk.alias("drnk")).where(F.col("drnk") <= ranks)
