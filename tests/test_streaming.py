"""Streaming jobs against their batch counterparts, on arrival files the tests build.

Rows come in several files with a stop and restart between waves; they include
repeats, a restatement, late rows for an earlier fiscal year, a null and a
negative quantity, an unknown product and customer, a code needing tidying, and
change-feed events that arrive out of order or twice.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from salesmart.operators.alignment import aligned
from salesmart.sources.schema import FACT_FORECAST_MONTHLY, FACT_SALES_MONTHLY, SALES_ADJUSTMENTS
from salesmart.streaming.market_quantity import read_badges, start_market_quantity
from salesmart.streaming.pairing import read_pairs, start_pairing
from salesmart.streaming.top_products import read_top_products, start_top_products

UTC = dt.timezone.utc


def d(y, m, day=1):
    return dt.date(y, m, day)


def t(y, m, day, hour=0):
    return dt.datetime(y, m, day, hour, tzinfo=UTC)


PRODUCTS = [("A0001",), ("A0002",), ("A0003",)]
CUSTOMERS = [(1, "India"), (2, "India"), (3, "USA")]

# Three arrival waves of raw sales, each a list of files.
WAVES = [
    [
        [
            (d(2021, 3), "A0001", 1, 10, t(2021, 4, 3)),
            (d(2021, 3), "A0001", 1, 10, t(2021, 4, 3)),  # exact copy
            (d(2021, 3), "A0002", 2, None, t(2021, 4, 3)),  # null quantity
        ],
        [
            (d(2021, 3), "A0003", 3, -4, t(2021, 4, 4)),  # negative quantity
            (d(2021, 3, 15), "A0001", 2, 5, t(2021, 4, 4)),  # not the first of the month
            (d(2021, 4), "a0002 ", 1, 7, t(2021, 5, 2)),  # code needing tidying
        ],
    ],
    [
        [
            (d(2021, 4), "A0009", 1, 3, t(2021, 5, 3)),  # unknown product
            (d(2021, 4), "A0001", 99, 3, t(2021, 5, 3)),  # unknown customer
            (d(2021, 3), "A0001", 1, 12, t(2021, 5, 20)),  # restated later
        ],
        [
            (d(2020, 6), "A0002", 2, 8, t(2021, 6, 1)),  # late row for fiscal 2020
            (d(2021, 9), "A0003", 3, 6, t(2021, 10, 2)),  # opens fiscal 2022
        ],
    ],
    [
        [
            (d(2021, 9), "A0003", 3, 6, t(2021, 10, 2)),  # the same row sent again
            (d(2021, 9), "A0003", 3, 9, t(2021, 10, 2)),  # tie on time: larger wins
        ],
    ],
]


def _stage(spark, rows, schema, dest):
    """Append ``rows`` to the watched folder as one new file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(dest)


def _dims(spark):
    products = spark.createDataFrame(PRODUCTS, "product_code string")
    customers = spark.createDataFrame(CUSTOMERS, "customer_code bigint, market string")
    return products, customers


def _all_rows(spark):
    rows = [row for wave in WAVES for file in wave for row in file]
    return spark.createDataFrame(rows, FACT_SALES_MONTHLY)


ADJUSTMENTS = [
    [
        (1, d(2021, 3), "A0001", 1, "update", 20, t(2021, 6, 1)),
        (2, d(2021, 4), "A0003", 3, " INSERT", 4, t(2021, 6, 2)),
    ],
    [
        (4, d(2021, 3), "A0001", 1, "Delete ", None, t(2021, 7, 1)),
        (2, d(2021, 4), "A0003", 3, " INSERT", 4, t(2021, 6, 2)),  # delivered twice
    ],
    [
        (3, d(2021, 3), "A0001", 1, "update", 25, t(2021, 6, 15)),  # older than the delete: no effect
        (5, d(2020, 6), "A0002", 2, "update", 1, t(2021, 5, 1)),  # older than the base row: no effect
        (6, d(2021, 9), "A0003", 3, "update", 11, t(2021, 10, 2)),  # same time as base: change wins
    ],
]


def test_market_quantity_stream_counts_every_row(spark, scratch):
    _, customers = _dims(spark)
    source, table, checkpoint = (os.path.join(scratch, p) for p in ("in", "totals", "ckpt"))
    for wave in WAVES:
        for rows in wave:
            _stage(spark, rows, FACT_SALES_MONTHLY, source)
        start_market_quantity(spark, source, customers, table, checkpoint).awaitTermination()

    got = {(r.market, r.fiscal_year): (r.total_qty, r.badge) for r in read_badges(spark, table, threshold=20).collect()}
    # Every row counts, repeats and negatives included; unknown customers do not.
    assert got == {
        ("India", 2021): (10 + 10 + 5 + 7 + 3 + 12, "Gold"),
        ("India", 2020): (8, "Silver"),
        ("USA", 2021): (-4, "Silver"),
        ("USA", 2022): (6 + 6 + 9, "Gold"),
    }


FORECASTS = [
    [(d(2021, 3), "A0001", 1, 11), (d(2021, 3), "A0002", 2, None)],
    [(d(2021, 4), "A0003", 3, 5), (d(2021, 4), "A0002 ", 1, 7)],  # never sold; another code than the sale's
    [(d(2021, 9), "A0003", 3, 20)],
]


@pytest.mark.parametrize("forecasts_lag", [0, 2])
def test_pairs_do_not_depend_on_which_side_is_ahead(spark, scratch, forecasts_lag):
    sold, planned, table, checkpoint = (os.path.join(scratch, p) for p in ("sales", "forecasts", "pairs", "ckpt"))
    for source, schema in ((sold, FACT_SALES_MONTHLY), (planned, FACT_FORECAST_MONTHLY)):
        _stage(spark, [], schema, source)
    for step in range(len(WAVES) + forecasts_lag):
        for rows in WAVES[step] if step < len(WAVES) else []:
            _stage(spark, rows, FACT_SALES_MONTHLY, sold)
        if forecasts_lag <= step < len(FORECASTS) + forecasts_lag:
            _stage(spark, FORECASTS[step - forecasts_lag], FACT_FORECAST_MONTHLY, planned)
        start_pairing(spark, sold, planned, table, checkpoint).awaitTermination()

    forecasts = spark.createDataFrame([row for rows in FORECASTS for row in rows], FACT_FORECAST_MONTHLY)
    want = aligned(_all_rows(spark), forecasts)
    assert sorted(read_pairs(spark, table).collect(), key=repr) == sorted(want.collect(), key=repr)


def test_pairing_keeps_no_cell_in_memory_between_batches(spark, scratch):
    sold, planned, table, checkpoint = (os.path.join(scratch, p) for p in ("sales", "forecasts", "pairs", "ckpt"))
    _stage(spark, WAVES[0][0], FACT_SALES_MONTHLY, sold)
    _stage(spark, FORECASTS[0], FACT_FORECAST_MONTHLY, planned)
    query = start_pairing(spark, sold, planned, table, checkpoint)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == len(WAVES[0][0]) + len(FORECASTS[0])
    assert not query.lastProgress["stateOperators"]


@pytest.mark.parametrize("changes_first", [False, True])
def test_top_products_follow_corrections_that_lower_quantities(spark, scratch, changes_first):
    products = spark.createDataFrame(
        [("A0001", "PC", "Desk "), ("A0002", "PC", "desk"), ("A0003", "PC", "Lamp")],
        "product_code string, division string, product string",
    )
    sold, corrected, table, checkpoint = (os.path.join(scratch, p) for p in ("sales", "changes", "table", "ckpt"))
    sales = (sold, FACT_SALES_MONTHLY, [rows for wave in WAVES for rows in wave])
    changes = (corrected, SALES_ADJUSTMENTS, ADJUSTMENTS)
    for source, schema, _ in (sales, changes):
        _stage(spark, [], schema, source)

    def follow(source, schema, files):
        for rows in files:
            _stage(spark, rows, schema, source)
        start_top_products(spark, sold, corrected, products, table, checkpoint).awaitTermination()
        return {tuple(r)[:3]: tuple(r)[3:] for r in read_top_products(spark, table, ranks=1).collect()}

    first, second = (changes, sales) if changes_first else (sales, changes)
    before = follow(*first)
    if not changes_first:
        assert before[2021, "PC", "desk"] == (12 + 5 + 3, 1)  # the restated quantity, two more customers
    # The restated cell is deleted by a later correction; the lamp's new cell offsets its negative one.
    assert follow(*second) == {(2020, "PC", "desk"): (8, 1), (2021, "PC", "desk"): (5 + 3, 1), (2022, "PC", "lamp"): (11, 1)}


def test_top_products_keep_no_cell_in_memory_between_batches(spark, scratch):
    products = spark.createDataFrame([("A0001", "PC", "Desk")], "product_code string, division string, product string")
    sold, corrected, table, checkpoint = (os.path.join(scratch, p) for p in ("sales", "changes", "table", "ckpt"))
    _stage(spark, WAVES[0][0], FACT_SALES_MONTHLY, sold)
    _stage(spark, ADJUSTMENTS[0], SALES_ADJUSTMENTS, corrected)
    query = start_top_products(spark, sold, corrected, products, table, checkpoint)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == len(WAVES[0][0]) + len(ADJUSTMENTS[0])
    assert not query.lastProgress["stateOperators"]
