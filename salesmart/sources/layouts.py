"""A stored layout of sales that answers lookups of one product and customer from few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.schema import FACT_SALES_MONTHLY
from salesmart.sources.tables import read_written

LOOKUP_KEYS = ["product_code", "customer_code"]
PAGE_ROWS = 2000
GROUP_BYTES = 16 << 20


def write_clustered(sales: DataFrame, out: str) -> None:
    """Write sales in order of product, then customer.

    Sorted files cover narrow bands of products, whose lowest and highest codes let a lookup
    skip whole files and, within a file, all but a few pages.  Bloom filters on both codes
    skip the row groups of a product that hold no sale to the customer.
    """
    writer = sales.repartitionByRange(*LOOKUP_KEYS).sortWithinPartitions(*LOOKUP_KEYS).write
    for key in LOOKUP_KEYS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", True)
    writer.option("parquet.page.row.count.limit", PAGE_ROWS).option("parquet.block.size", GROUP_BYTES).parquet(out)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, FACT_SALES_MONTHLY)
