"""Looking up the version of a price, rate or forecast that was in force at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, versions: DataFrame, keys: list[str], at: str, since: str) -> DataFrame:
    """All ``rows`` with the newest version of their key that began no later than their ``at``.

    ``versions`` holds ``keys``, ``since`` and the columns to look up; rows without such a
    version get nulls.  A version ends where the next one of its key begins, so each row meets
    at most one, and versions are never multiplied by the times at which they are asked for.
    """
    until = F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    spans = versions.withColumns({"_until": until, "_since": F.col(since)}).drop(since)
    spans = spans.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in spans.columns if c not in keys])
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    in_force = (F.col("_since") <= F.col(at)) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return rows.join(spans, [*same, in_force], "left").drop("_until", "_since", *[f"_{k}" for k in keys])
