"""Top-n lists, per-group dense ranks and shares of a total.

* ``top_n`` sorts and limits in one step, which Spark plans as
  ``TakeOrderedAndProject``: each task keeps its own n best rows and only those
  reach the final merge, so no full sort or single-partition funnel happens.
* ``dense_top`` filters directly on ``dense_rank() <= n``, which Spark plans
  with a ``WindowGroupLimit`` that prunes rows before the window shuffle.  No
  tie-break is added inside the window, so ties share a rank and all of them
  are kept.
* ``with_share_of_total`` computes the total as a scalar subquery (one value,
  evaluated once and shipped to every task) instead of an unpartitioned window,
  which would pull every row into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import percent_of


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows in the given order; ties must be broken by the caller."""
    return df.orderBy(*order).limit(n)


def dense_top(
    df: DataFrame, partition: list[str], order: Column, n: int, rank_col: str = "drnk"
) -> DataFrame:
    """Rows whose dense rank within their partition is at most n, ties included."""
    window = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(rank_col, F.dense_rank().over(window)).where(F.col(rank_col) <= n)


def with_share_of_total(df: DataFrame, value: str, share_col: str) -> DataFrame:
    """Adds value x 100 / (sum of value over all rows) as a double; null on a zero total."""
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(share_col, percent_of(F.col(value), total))


def with_share_of_group(df: DataFrame, group: list[str], value: str, share_col: str) -> DataFrame:
    """Adds value x 100 / (sum of value over the row's group) as a double.

    The group totals are aggregated separately and joined back on the group
    keys, so no task ever has to hold a whole group.
    """
    totals = df.groupBy(*group).agg(F.sum(value).alias("_group_total"))
    return (
        df.join(totals, group, "inner")
        .withColumn(share_col, percent_of(F.col(value), F.col("_group_total")))
        .drop("_group_total")
    )
