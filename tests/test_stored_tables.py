"""Stored tables that change file by file: lookups, corrections, erasure and the upkeep of net sales."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from salesmart.operators import waterfall
from salesmart.plans import revenue, tables
from salesmart.plans.customer_sales import SALES_POINT_LOOKUP_SQL, sales_point_lookup
from salesmart.plans.erasure import ERASE_CUSTOMER_10000002_SQL, customer_tables, erase, erase_customer, store_by_customer
from salesmart.plans.revenue import NET_SALES_SQL
from salesmart.sources.cell_tables import store_by_cell
from salesmart.sources.layouts import write_clustered
from salesmart.sources.star import Star
from salesmart.sources.tables import is_complete, remove_written


def rows_scanned(df) -> int:
    """Rows that the file scan of an executed plan handed on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size() or plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_lookup_reads_few_rows(spark, data_root, scratch):
    path = str(data_root / "sf0.01")
    sales = Star.read(spark, path).sales
    write_clustered(sales, f"{scratch}/sales")
    total = sales.count()
    found = sales_point_lookup(spark, path, layout=f"{scratch}/sales")
    assert_same_rows(found, path, SALES_POINT_LOOKUP_SQL)
    assert rows_scanned(found) < total / 20
    # The code lies between those of existing customers, so only the Bloom filter can tell.
    codes = sorted({row[0] for row in sales.select("customer_code").distinct().collect()})
    free = next(code + 1 for code in codes if code + 1 not in set(codes) and code < codes[-1])
    assert rows_scanned(sales_point_lookup(spark, path, customer_code=free, layout=f"{scratch}/sales")) == 0


def test_erase_customer(spark, small_star, scratch):
    assert_same_rows(erase_customer(spark, small_star), small_star, ERASE_CUSTOMER_10000002_SQL)
    store_by_customer(Star.read(spark, small_star), scratch)
    customer_tables(spark, scratch)["dim_customer"].change(condition=F.col("customer_code") == 10000002)  # as if stopped after the first table
    assert {r.table_name: r.rows_erased for r in erase(spark, scratch, 10000002).collect()}["dim_customer"] == 0
    assert all(t.read().where("customer_code = 10000002").isEmpty() for t in customer_tables(spark, scratch).values())
    assert all(r.rows_erased == 0 and r.rows_left == r.rows_before for r in erase(spark, scratch, 10000002).collect())
    assert all(r.rows_erased == 0 for r in erase(spark, scratch, -5).collect())


def test_year_report_reads_one_folder(spark, small_star, scratch):
    tables.fiscal_partitioning(spark, small_star, f"{scratch}/sales")
    one_year = spark.read.parquet(f"{scratch}/sales").where("fiscal_year = 2021")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fiscal_year" in plan
    files = {row[0] for row in one_year.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("/fiscal_year=2021/" in file for file in files)


def test_views_are_read_by_name(spark, small_star):
    for build, name, sql in (
        (revenue.pre_invoice_view, "pre_invoice_view", revenue.PRE_INVOICE_VIEW_SQL),
        (revenue.post_invoice_view, "post_invoice_view", revenue.POST_INVOICE_VIEW_SQL),
        (revenue.net_sales, "net_sales", NET_SALES_SQL),
    ):
        build(spark, small_star)
        assert_same_rows(spark.table(name), small_star, sql)


def test_stopped_removal_never_looks_complete(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/step")
    paths = []
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    assert is_complete(spark, f"{scratch}/step")

    class Stopped(Exception):
        pass

    def stop_at_folder(path):
        paths.append(path)
        if path.endswith("/step"):
            raise Stopped
        return path_of(path)

    fake = SimpleNamespace(org=SimpleNamespace(apache=SimpleNamespace(hadoop=SimpleNamespace(fs=SimpleNamespace(Path=stop_at_folder)))))
    with pytest.raises(Stopped):
        remove_written(SimpleNamespace(_jvm=fake, _jsc=spark._jsc), f"{scratch}/step")
    assert not is_complete(spark, f"{scratch}/step")


def test_facts_stored_by_cell_join_without_a_shuffle(spark, small_star, scratch):
    star = store_by_cell(Star.read(spark, small_star), buckets=4, out=scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 60_000)  # the lookups fit, the facts don't
    try:
        net = waterfall.net_sales(star)
        plan = net._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Exchange hashpartitioning" not in plan
        assert_same_rows(net, small_star, NET_SALES_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
