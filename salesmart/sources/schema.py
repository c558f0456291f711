"""Declared schemas of the star's tables.

Reading with a declared schema avoids schema inference, fails fast on drift and
lets every report rely on exact column types (codes as strings or bigints,
money and rates as decimals).
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_code", T.LongType()),
        T.StructField("customer", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("sub_zone", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("variant", T.StringType()),
    ]
)

FACT_SALES_MONTHLY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("sold_quantity", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FACT_FORECAST_MONTHLY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("forecast_quantity", T.IntegerType()),
    ]
)

FACT_GROSS_PRICE = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("gross_price", T.DecimalType(15, 4)),
    ]
)

FACT_PRE_INVOICE_DEDUCTIONS = T.StructType(
    [
        T.StructField("customer_code", T.LongType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("pre_invoice_discount_pct", T.DecimalType(5, 4)),
    ]
)

FACT_POST_INVOICE_DEDUCTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("discounts_pct", T.DecimalType(5, 4)),
        T.StructField("other_deductions_pct", T.DecimalType(5, 4)),
    ]
)

SALES_ADJUSTMENTS = T.StructType(
    [
        T.StructField("adjustment_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("sold_quantity", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

FACT_FORECAST_VERSIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("created_on", T.DateType()),
        T.StructField("forecast_quantity", T.IntegerType()),
    ]
)

FACT_PRODUCT_COST = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("manufacturing_cost", T.DecimalType(15, 4)),
        T.StructField("freight_cost", T.DecimalType(15, 4)),
    ]
)

TABLES: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales_monthly": FACT_SALES_MONTHLY,
    "fact_forecast_monthly": FACT_FORECAST_MONTHLY,
    "fact_gross_price": FACT_GROSS_PRICE,
    "fact_pre_invoice_deductions": FACT_PRE_INVOICE_DEDUCTIONS,
    "fact_post_invoice_deductions": FACT_POST_INVOICE_DEDUCTIONS,
    "sales_adjustments": SALES_ADJUSTMENTS,
    "fact_forecast_versions": FACT_FORECAST_VERSIONS,
    "fact_product_cost": FACT_PRODUCT_COST,
}

# Columns that identify one sales cell: a product sold to a customer in a month.
CELL = ["date", "product_code", "customer_code"]
