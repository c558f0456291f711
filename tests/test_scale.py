"""How jobs deal out large tables: what they shuffle, and how much lands in one task."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from salesmart.operators import dealing, waterfall
from salesmart.plans import buyers, cube, planning
from salesmart.sources.star import Star
from salesmart.streaming import top_products


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cube_does_not_shuffle_the_subtotals_of_single_customers(spark, small_star):
    plan = plan_of(cube.sales_cube(spark, small_star))
    assert "Expand" not in plan
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sum("_depth" in keys for keys in exchanges) == 1
    assert not any("_depth" in keys and "customer_code" in keys for keys in exchanges)


def test_cube_shuffles_sales_without_the_names_of_levels(spark, small_star):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    try:
        plan = plan_of(cube.sales_cube(spark, small_star)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    dealt = [n for n, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(date#\d+, product_code#\d+, customer_code#\d+L, ", line)]
    assert len(dealt) == 2
    for n in dealt:
        assert not re.search("market|region|division|category", plan[n + 1])


def test_net_sales_are_the_same_whichever_join_comes_first(spark, small_star):
    star = Star.read(spark, small_star)
    customers, sales = star.customers, star.sales
    star = star.with_table("dim_customer", customers.union(customers.orderBy("customer_code").limit(3)))
    unknown = sales.limit(5).withColumn("product_code", F.lit(None).cast("string"))
    star = star.with_table("fact_sales_monthly", sales.union(sales.orderBy("date", "product_code", "customer_code").limit(50)).union(unknown))
    one, other = waterfall.net_sales(star, keep_rates=True), waterfall.net_sales(star, keep_rates=True, cell_tasks=3)
    assert one.columns == other.columns
    assert one.count() > 0
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.mark.parametrize("report", [buyers.demand_pattern_classes, planning.forecast_error_by_horizon, planning.forecast_value_added])
def test_larger_tables_are_dealt_to_more_tasks(spark, small_star, monkeypatch, report):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    tasks = dealing.tasks_for(Star.read(spark, small_star).sales)
    assert tasks > 8  # the session's number of shuffle partitions
    assert max(map(int, re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan_of(report(spark, small_star))))) >= tasks
