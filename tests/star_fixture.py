"""Build a tiny star as Parquet files from literal rows, for hand-checked tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

ARROW = {
    "dim_customer": pa.schema(
        [
            ("customer_code", pa.int64()),
            ("customer", pa.string()),
            ("platform", pa.string()),
            ("channel", pa.string()),
            ("market", pa.string()),
            ("sub_zone", pa.string()),
            ("region", pa.string()),
        ]
    ),
    "dim_product": pa.schema(
        [
            ("product_code", pa.string()),
            ("division", pa.string()),
            ("segment", pa.string()),
            ("category", pa.string()),
            ("product", pa.string()),
            ("variant", pa.string()),
        ]
    ),
    "fact_sales_monthly": pa.schema(
        [
            ("date", pa.date32()),
            ("product_code", pa.string()),
            ("customer_code", pa.int64()),
            ("sold_quantity", pa.int32()),
            ("loaded_at", pa.timestamp("us", tz="UTC")),
        ]
    ),
    "fact_forecast_monthly": pa.schema(
        [
            ("date", pa.date32()),
            ("product_code", pa.string()),
            ("customer_code", pa.int64()),
            ("forecast_quantity", pa.int32()),
        ]
    ),
    "fact_gross_price": pa.schema(
        [("product_code", pa.string()), ("fiscal_year", pa.int32()), ("gross_price", pa.decimal128(15, 4))]
    ),
    "fact_pre_invoice_deductions": pa.schema(
        [
            ("customer_code", pa.int64()),
            ("fiscal_year", pa.int32()),
            ("pre_invoice_discount_pct", pa.decimal128(5, 4)),
        ]
    ),
    "fact_post_invoice_deductions": pa.schema(
        [
            ("date", pa.date32()),
            ("product_code", pa.string()),
            ("customer_code", pa.int64()),
            ("discounts_pct", pa.decimal128(5, 4)),
            ("other_deductions_pct", pa.decimal128(5, 4)),
        ]
    ),
    "sales_adjustments": pa.schema(
        [
            ("adjustment_id", pa.int64()),
            ("date", pa.date32()),
            ("product_code", pa.string()),
            ("customer_code", pa.int64()),
            ("op", pa.string()),
            ("sold_quantity", pa.int32()),
            ("changed_at", pa.timestamp("us", tz="UTC")),
        ]
    ),
    "fact_forecast_versions": pa.schema(
        [
            ("date", pa.date32()),
            ("product_code", pa.string()),
            ("customer_code", pa.int64()),
            ("created_on", pa.date32()),
            ("forecast_quantity", pa.int32()),
        ]
    ),
    "fact_product_cost": pa.schema(
        [
            ("product_code", pa.string()),
            ("fiscal_year", pa.int32()),
            ("manufacturing_cost", pa.decimal128(15, 4)),
            ("freight_cost", pa.decimal128(15, 4)),
        ]
    ),
}


def write_star(folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every table of the star (missing ones empty) under ``folder``."""
    for name, schema in ARROW.items():
        data = rows.get(name, [])
        columns = list(zip(*data)) if data else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(col), f.type) for f, col in zip(schema, columns)}, schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def dec(text: str) -> Decimal:
    return Decimal(text)


def six_sale_star(folder: str) -> str:
    """Four customers, three products and six sales that exercise every waterfall drop.

    2020-08 P1/1: priced, all rates: fiscal 2020.
    2020-09 P1/1: gross 1 x 10.005 rounds half away from zero to 10.01.
    2020-12 P2/2: priced, all rates.
    2021-03 P2/3: no post-invoice row, dropped from net sales only.
    2021-06 P2/4: no pre-invoice rate, dropped from net invoice on.
    2021-08 P3/1: no gross price, dropped from every priced report.
    """
    loaded = ts("2021-09-15T00:00:00")
    return write_star(
        folder,
        {
            "dim_customer": [
                (1, "Acme Store", "E-Commerce", "Retailer", "India", "ROA", "APAC"),
                (2, " acme store\t", "E-Commerce", "Retailer", "Japan", "ROA", "APAC"),
                (3, "Bolt Mart", "Brick & Mortar", None, "India", "ROA", "APAC"),
                (4, "Corner Shop", "Brick & Mortar", "Direct", "France", None, "EU"),
            ],
            "dim_product": [
                ("P1", "Peripherals", "Input", "Mice", "Mouse", "Standard"),
                ("P2", "Peripherals", "Input", "Mice", "Mouse ", "Premium"),
                ("P3", "Peripherals", "Input", "Keyboards", "Keyboard", None),
            ],
            "fact_gross_price": [
                ("P1", 2020, dec("10.0000")),
                ("P1", 2021, dec("10.0050")),
                ("P2", 2021, dec("20.0000")),
            ],
            "fact_pre_invoice_deductions": [
                (1, 2020, dec("0.1000")),
                (1, 2021, dec("0.1000")),
                (2, 2021, dec("0.2000")),
                (3, 2021, dec("0.0000")),
            ],
            "fact_sales_monthly": [
                (d("2020-08-01"), "P1", 1, 10, loaded),
                (d("2020-09-01"), "P1", 1, 1, loaded),
                (d("2020-12-01"), "P2", 2, 5, loaded),
                (d("2021-03-01"), "P2", 3, 4, loaded),
                (d("2021-06-01"), "P2", 4, 2, loaded),
                (d("2021-08-01"), "P3", 1, 12, loaded),
            ],
            "fact_post_invoice_deductions": [
                (d("2020-08-01"), "P1", 1, dec("0.2000"), dec("0.0500")),
                (d("2020-09-01"), "P1", 1, dec("0.2000"), dec("0.0500")),
                (d("2020-12-01"), "P2", 2, dec("0.1000"), dec("0.0000")),
                (d("2021-06-01"), "P2", 4, dec("0.1000"), dec("0.0000")),
                (d("2021-08-01"), "P3", 1, dec("0.1000"), dec("0.0000")),
            ],
            "fact_forecast_monthly": [
                (d("2020-09-01"), "P1", 1, 3),
                (d("2020-10-01"), "P1", 1, 7),
                (d("2020-12-01"), "P2", 2, 4),
                (d("2021-01-01"), "P2", 2, 7),
                (d("2021-03-01"), "P2", 3, 0),
            ],
        },
    )
