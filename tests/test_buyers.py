"""Churn chances, judged on months that the model did not see."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans import buyers
from salesmart.sources.star import Star


def test_churn_chances_beat_the_overall_share(spark, data_root):
    path = str(data_root / "sf0.1")
    cutoff = dt.date(2022, 5, 31)
    sales = Star.read(spark, path).sales.where((F.col("sold_quantity") > 0) & (F.col("date") > F.lit(cutoff)))
    still = {r[0] for r in sales.select("customer_code").distinct().collect()}
    chances = buyers.customer_churn_risk(spark, path, until=cutoff).collect()
    assert chances and all(0 <= r.churn_probability <= 1 for r in chances)
    lost = [r.customer_code not in still for r in chances]
    share = sum(lost) / len(lost)
    error = sum((r.churn_probability - was_lost) ** 2 for r, was_lost in zip(chances, lost, strict=True)) / len(lost)
    assert error <= share * (1 - share) + 1e-3, (error, share, len(lost))
