"""Monthly facts stored by sales cell, so that joining them moves no rows."""

from __future__ import annotations

import uuid

from salesmart.session import new_work_dir
from salesmart.sources.schema import CELL
from salesmart.sources.star import Star

BY_CELL = ["fact_sales_monthly", "fact_post_invoice_deductions", "fact_forecast_monthly"]


def store_by_cell(star: Star, buckets: int | None = None, out: str | None = None) -> Star:
    """The star with its monthly facts stored in buckets of month, product and customer.

    Rows of one cell lie in the same bucket of every fact, sorted, so facts join bucket by
    bucket without a shuffle or a sort.  The facts are shuffled once, here; a bucket should
    fit a task's memory.  ``buckets`` defaults to the session's number of shuffle partitions.
    The tables are in the session's catalog under names of their own.
    """
    spark = star.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = out or new_work_dir(spark, "facts_by_cell")
    for name in BY_CELL:
        table = f"{name}_{uuid.uuid4().hex[:12]}"
        # Dealt out like the buckets, every bucket becomes one file.
        rows = star.table(name).repartition(buckets, *CELL)
        rows.write.bucketBy(buckets, *CELL).sortBy(*CELL).option("path", f"{out}/{name}").saveAsTable(table)
        star = star.with_table(name, spark.table(table))
    return star
