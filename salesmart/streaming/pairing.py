"""Pairing actual and forecast quantities while both arrive.

Each micro-batch adds the sums of its own rows per sales cell to the stored table, and the
pair of a cell is the total of its sums.  So sales that arrive many months late still change
their pair, a cell that only one side delivers is there at once, and a batch costs as much
as its rows, however many cells the table holds.  The stored sums are the stream's whole
state; a replayed batch replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.fiscal import fiscal_year
from salesmart.operators.dealing import tasks_for
from salesmart.sources.schema import CELL, TABLES
from salesmart.streaming.upsert import append_once

# Quantity of each side, and the column that tells whether the side has any row.
SIDES = {"sold_quantity": "sold", "forecast_quantity": "planned"}
PAIR_SUMS = (
    "date date, product_code string, customer_code bigint, "
    "sold_quantity bigint, forecast_quantity bigint, sold boolean, planned boolean, batch_id bigint"
)


def pair_sums(rows: DataFrame) -> DataFrame:
    """Both sides summed per cell, from single rows or from earlier sums."""
    return rows.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in SIDES], *[F.bool_or(c).alias(c) for c in SIDES.values()])


def start_pairing(
    spark: SparkSession,
    sales_source: str,
    forecast_source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start pairing the sales and forecast files that arrive under the two sources."""
    arriving = []
    for name, source, own in (
        ("fact_sales_monthly", sales_source, "sold_quantity"),
        ("fact_forecast_monthly", forecast_source, "forecast_quantity"),
    ):
        rows = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
        quantities = [(F.col(c) if c == own else F.lit(None)).cast("bigint").alias(c) for c in SIDES]
        arriving.append(rows.select(*CELL, *quantities, *[F.lit(c == own).alias(present) for c, present in SIDES.items()]))
    writer = (
        arriving[0].unionByName(arriving[1])
        .writeStream.foreachBatch(lambda batch, batch_id: append_once(pair_sums(batch), table, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_pairs(spark: SparkSession, table: str) -> DataFrame:
    """The current pair of every cell, with its fiscal year.

    The stored sums hold a cell once per batch at most, so summing them before they are dealt
    would fill memory and merge hardly any.  They are dealt by cell to as many tasks as their
    number asks for, which bounds the cells that a task holds.
    """
    stored = spark.read.schema(PAIR_SUMS).parquet(table)
    pairs = pair_sums(stored.repartition(tasks_for(stored), *CELL))
    # A side without rows counts as zero, one with nothing but nulls stays null.
    quantities = [F.when(F.col(present), F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c, present in SIDES.items()]
    return pairs.select("date", fiscal_year("date").alias("fiscal_year"), "product_code", "customer_code", *quantities)
