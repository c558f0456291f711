"""Typed loaders: raw star tables in, tidy, validated tables out.

Each loader reads with the declared schema, so a raw file whose columns drift
fails at once instead of producing quietly wrong reports.  Loaders return lazy
DataFrames; ``plans.tables`` writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_quarter
from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.text import strip_space
from salesmart.operators.cells import clean_sales
from salesmart.sources.star import Star

CUSTOMER_TEXT = ["customer", "platform", "channel", "market", "sub_zone", "region"]
PRODUCT_TEXT = ["division", "segment", "category", "product", "variant"]


def tidy_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip leading and trailing white space from text columns; nulls stay null."""
    return df.withColumns({c: strip_space(c) for c in columns})


def customers(star: Star) -> DataFrame:
    """Customer dimension with tidy text; rows without a code are rejected."""
    rows = star.customers.where(F.col("customer_code").isNotNull())
    return tidy_text(rows, CUSTOMER_TEXT).select("customer_code", *CUSTOMER_TEXT)


def products(star: Star) -> DataFrame:
    """Product dimension with tidy text; rows without a code are rejected."""
    rows = star.products.where(F.col("product_code").isNotNull())
    return tidy_text(rows, PRODUCT_TEXT).select("product_code", *PRODUCT_TEXT)


def sales(star: Star) -> tuple[DataFrame, DataFrame]:
    """(clean sales fact, quarantined rows with reasons).  See ``operators.cells.clean_sales``."""
    return clean_sales(star.sales, star.products, star.customers)


def forecasts(star: Star) -> DataFrame:
    """Forecasts whose product and customer exist, with fiscal year; null quantities kept."""
    rows = star.forecasts.join(
        star.products.select("product_code").distinct(), "product_code", "left_semi"
    ).join(star.customers.select("customer_code").distinct(), "customer_code", "left_semi")
    return rows.select(
        "date",
        fiscal_year_of("date").alias("fiscal_year"),
        "product_code",
        "customer_code",
        "forecast_quantity",
    )


def post_invoice_deductions(star: Star) -> DataFrame:
    """Monthly post-invoice rates with fiscal year, for joins pruned by year."""
    return star.post_invoice.select(
        "date",
        fiscal_year_of("date").alias("fiscal_year"),
        "product_code",
        "customer_code",
        "discounts_pct",
        "other_deductions_pct",
    )


def rates(star: Star) -> DataFrame:
    """Gross prices and pre-invoice rates as one keyed list: (kind, code, fiscal_year, rate)."""
    prices = star.gross_prices.select(
        F.lit("gross_price").alias("kind"),
        F.col("product_code").alias("code"),
        "fiscal_year",
        F.col("gross_price").cast("decimal(15,4)").alias("rate"),
    )
    discounts = star.pre_invoice.select(
        F.lit("pre_invoice").alias("kind"),
        F.col("customer_code").cast("string").alias("code"),
        "fiscal_year",
        F.col("pre_invoice_discount_pct").cast("decimal(15,4)").alias("rate"),
    )
    return prices.unionByName(discounts)


def sales_with_calendar(star: Star) -> DataFrame:
    """Raw sales rows, unchanged, plus fiscal year and quarter."""
    return star.sales.withColumns(
        {"fiscal_year": fiscal_year_of("date"), "fiscal_quarter": fiscal_quarter("date")}
    )


__all__ = [
    "customers",
    "forecasts",
    "post_invoice_deductions",
    "products",
    "rates",
    "sales",
    "sales_with_calendar",
    "tidy_text",
]
