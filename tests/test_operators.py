"""Operators checked against brute-force Python on small rows the tests build."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.fiscal import (
    fiscal_quarter,
    fiscal_quarter_bounds,
    fiscal_year,
    fiscal_year_bounds,
    register_sql_functions,
)
from salesmart.functions.money import in_millions
from salesmart.operators.running import global_running_sum
from salesmart.plans import approx, forecast, revenue
from salesmart.plans.tables import append_batch, read_appended
from salesmart.sources.schema import FACT_SALES_MONTHLY
from salesmart.sources.star import Star

UTC = dt.timezone.utc


def py_fiscal_year(d: dt.date) -> int:
    return d.year + 1 if d.month >= 9 else d.year


def py_quarter(d: dt.date) -> str:
    return {9: "Q1", 10: "Q1", 11: "Q1", 12: "Q2", 1: "Q2", 2: "Q2", 3: "Q3", 4: "Q3", 5: "Q3"}.get(d.month, "Q4")


@settings(max_examples=60, deadline=None)
@given(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)))
def test_fiscal_bounds_contain_the_date(d):
    y = py_fiscal_year(d)
    lo, hi = fiscal_year_bounds(y)
    assert lo <= d < hi
    qlo, qhi = fiscal_quarter_bounds(y, py_quarter(d))
    assert qlo <= d < qhi


def test_fiscal_expressions_match_python(spark):
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(0, 1200, 7)]
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "d date")
    got = df.select("d", fiscal_year("d").alias("y"), fiscal_quarter("d").alias("q")).collect()
    for r in got:
        if r["d"] is None:
            assert r["y"] is None and r["q"] == "Q4"
        else:
            assert (r["y"], r["q"]) == (py_fiscal_year(r["d"]), py_quarter(r["d"]))
            assert (r["y"] == r["d"].year + 1) == (r["d"].month >= 9)


def test_sql_functions_inline(spark):
    register_sql_functions(spark)
    r = spark.sql("SELECT fiscal_year(DATE'2020-09-01') AS y, fiscal_quarter(DATE'2021-06-30') AS q").first()
    assert (r["y"], r["q"]) == (2021, "Q4")


def test_millions_round_once(spark):
    df = spark.createDataFrame(
        [(Decimal("4999.9999999999"),), (Decimal("5000.0000000000"),), (Decimal("-5000.0000000000"),)],
        "v decimal(38,10)",
    )
    got = [r[0] for r in df.select(in_millions("v")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01")]


def changes_frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "adjustment_id bigint, date date, product_code string, customer_code bigint, op string, "
        "sold_quantity int, changed_at timestamp",
    )


def brute_force_apply(base_rows, change_rows):
    """Replay every event in order per cell, exactly as the merge rule states."""
    state: dict = {}
    best: dict = {}
    for date, product, customer, qty, loaded in base_rows:
        key = (date, product, customer)
        rank = (loaded, 0, -1, "" if qty is None else qty)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, "base", qty, loaded)
    seen = set()
    for adj_id, date, product, customer, op, qty, changed in change_rows:
        if adj_id in seen:
            continue
        seen.add(adj_id)
        key = (date, product, customer)
        rank = (changed, 1, adj_id, 0)
        if key not in best or rank[:3] > best[key][0][:3]:
            best[key] = (rank, op.strip().lower(), qty, changed)
    for key, (_, op, qty, when) in best.items():
        if op != "delete":
            state[key] = (qty, when)
    return state


def test_global_running_sum_matches_python(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"P{i:04d}", Decimal(rnd.randint(-50, 500))) for i in range(500)]
    rows += [("Z0000", Decimal(0)), ("Z0001", Decimal(0))]
    df = spark.createDataFrame(rows, "k string, v decimal(38,10)")
    got = {r["k"]: r["c"] for r in global_running_sum(df, [F.col("v").desc(), F.col("k").asc()], "v", "c").collect()}
    running = Decimal(0)
    for k, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        running += v
        assert got[k] == running


def test_distinct_customers_within_5_percent(spark, small_star):
    star = Star.read(spark, small_star)
    exact = {
        (r["market"], r["fiscal_year"]): r["n"]
        for r in star.sales.join(star.customers, "customer_code")
        .groupBy("market", fiscal_year("date").alias("fiscal_year"))
        .agg(F.countDistinct("customer_code").alias("n"))
        .collect()
    }
    approx_rows = approx.approx_distinct_customers_by_market(spark, small_star).collect()
    assert {(r["market"], r["fiscal_year"]) for r in approx_rows} == set(exact)
    for r in approx_rows:
        n = exact[(r["market"], r["fiscal_year"])]
        assert abs(r["customers"] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, small_star):
    import math

    star = Star.read(spark, small_star)
    rows = (
        star.sales.where(F.col("sold_quantity").isNotNull())
        .join(star.products, "product_code")
        .select("division", fiscal_year("date").alias("fy"), "sold_quantity")
        .collect()
    )
    groups: dict = {}
    for r in rows:
        groups.setdefault((r["division"], r["fy"]), []).append(r["sold_quantity"])
    for r in approx.approx_quantity_quantiles_by_division(spark, small_star).collect():
        values = sorted(groups[(r["division"], r["fiscal_year"])])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters(spark, small_star):
    sales = Star.read(spark, small_star).sales.where(F.col("sold_quantity") > 0)
    exact = {r[0]: r[1] for r in sales.groupBy("product_code").agg(F.sum("sold_quantity")).collect()}
    total = sum(exact.values())
    got = {r["product_code"]: r["est_units"] for r in approx.approx_top_products_by_units(spark, small_star).collect()}
    for code, units in exact.items():
        if units >= 0.001 * total:
            assert code in got
        if units < 0.0005 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.0001 * total


def test_append_is_idempotent(spark, scratch, small_star):
    sales = Star.read(spark, small_star).sales
    cut = dt.datetime(2021, 1, 1, tzinfo=UTC)
    table = os.path.join(scratch, "sales")
    append_batch(sales.where(F.col("loaded_at") < cut), table, "initial")
    batch = sales.where(F.col("loaded_at") >= cut)
    append_batch(batch, table, "b1")
    append_batch(batch, table, "b1")
    assert read_appended(spark, table, FACT_SALES_MONTHLY).count() == sales.count()


def test_snapshot_is_frozen(spark, scratch, small_star):
    import shutil

    import pyarrow.parquet as pq

    copy = os.path.join(scratch, "star")
    os.makedirs(copy)
    for name in os.listdir(small_star):  # contents only: the source may be read-only
        shutil.copyfile(os.path.join(small_star, name), os.path.join(copy, name))
    snap = forecast.forecast_error_snapshot(spark, copy, view="frozen_errors")
    before = sorted(map(tuple, spark.table("frozen_errors").collect()))
    sales_path = os.path.join(copy, "fact_sales_monthly.parquet")
    pq.write_table(pq.read_table(sales_path).slice(0, 10), sales_path)
    spark.catalog.clearCache()
    assert sorted(map(tuple, spark.table("frozen_errors").collect())) == before
    assert snap.count() == len(before)


def test_materialize_refuses_to_overwrite(spark, scratch, small_star):
    from salesmart.plans.tables import materialize_actuals_forecast

    out = os.path.join(scratch, "act_est")
    materialize_actuals_forecast(spark, small_star, out=out)
    with pytest.raises(Exception, match="already exists"):
        materialize_actuals_forecast(spark, small_star, out=out)


def test_deduction_breakdown_adds_up_exactly(spark, small_star):
    rows = revenue.customer_deduction_breakdown(spark, small_star).collect()
    assert rows
    for r in rows:
        lost = r.pre_invoice_deductions + r.post_invoice_discounts + r.other_deductions
        assert r.gross_sales - lost == r.net_sales


def test_channel_platform_shares_sum_to_hundred(spark, small_star):
    shares = defaultdict(float)
    for r in revenue.channel_platform_mix(spark, small_star).collect():
        if r.share_pct is not None:
            shares[(r.market, r.fiscal_year)] += r.share_pct
    assert shares
    assert all(abs(total - 100.0) < 1e-6 for total in shares.values())
