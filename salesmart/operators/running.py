"""Running totals over a global order, without funnelling rows into one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into a
single partition.  ``global_running_sum`` instead range-partitions the rows by
the order, sums each partition locally, and adds to every row the total of all
partitions before its own.  Only one row per partition ever meets in one place,
so the work stays spread however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import checkpoint_root


def global_running_sum(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (break ties explicitly) for the result to be
    deterministic.
    """
    # Both branches below must see the same ranges, whose borders come from a sample, so
    # the ranged rows are stored once.
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(within))
    # One row per range partition; the window over them is as small as the partition count.
    part_totals = ranged.groupBy("_part").agg(F.sum(value).alias("_part_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_part", F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset")
    )
    total = local.schema["_local"].dataType

    def exact(column: str) -> Column:
        """Leaves room for a carry, so that adding two wide decimals keeps all their places."""
        if not isinstance(total, T.DecimalType):
            return F.col(column)
        return F.col(column).cast(T.DecimalType(min(total.precision, 37), total.scale))

    return (
        local.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(out, exact("_offset") + exact("_local"))
        .drop("_part", "_local", "_offset")
    )
