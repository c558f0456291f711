"""The revenue waterfall: gross sales, net invoice sales, net sales.

Every lookup is an inner equi-join, so a sale with no customer, product, gross
price, pre-invoice rate or post-invoice row drops out instead of being priced at
zero.  Repeated sales rows stay repeated.

Scale notes.  When a fiscal year is given, it is applied to each input on its own
terms: a half-open date range on the monthly facts (pushed into the Parquet
scan) and ``fiscal_year = y`` on the yearly rate tables.  A filter on the derived
``fiscal_year`` above the joins could not reach the scans.  Dimension and rate
joins are left to the planner: they are broadcast while their measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and become shuffled joins (with
adaptive skew splitting for a hot customer) when they are not.  The join to the
post-invoice table is the one fact-to-fact join; it shuffles both sides on the
full sales cell, which spreads even a hot customer over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year as fiscal_year_of
from salesmart.functions.fiscal import in_fiscal_year
from salesmart.functions.money import (
    GROSS_TOTAL,
    NET_INVOICE,
    NET_SALES,
    POST_RATE,
    gross_total,
    less_rate,
)
from salesmart.sources.schema import CELL
from salesmart.sources.star import Star


def sales_with_year(star: Star, fiscal_year: int | None = None) -> DataFrame:
    """Sales rows plus their fiscal year, optionally limited to one year.

    Sales stored by fiscal year already carry it, and a filter on it picks folders.
    """
    sales = star.sales
    if "fiscal_year" in sales.columns:
        return sales if fiscal_year is None else sales.where(F.col("fiscal_year") == fiscal_year)
    if fiscal_year is not None:
        sales = sales.where(in_fiscal_year("date", fiscal_year))
    return sales.withColumn("fiscal_year", fiscal_year_of("date"))


def _prices(star: Star, fiscal_year: int | None) -> DataFrame:
    prices = star.gross_prices
    if fiscal_year is not None:
        prices = prices.where(F.col("fiscal_year") == fiscal_year)
    return prices.withColumnRenamed("gross_price", "gross_price_per_item")


def _pre_invoice(star: Star, fiscal_year: int | None) -> DataFrame:
    pre = star.pre_invoice
    if fiscal_year is not None:
        pre = pre.where(F.col("fiscal_year") == fiscal_year)
    return pre


def _post_invoice(star: Star, fiscal_year: int | None, keep_rates: bool = False) -> DataFrame:
    post = star.post_invoice
    if fiscal_year is not None:
        post = post.where(in_fiscal_year("date", fiscal_year))
    return post.select(
        "date",
        "product_code",
        "customer_code",
        (F.col("discounts_pct") + F.col("other_deductions_pct"))
        .cast(POST_RATE)
        .alias("post_invoice_discount"),
        *(["discounts_pct", "other_deductions_pct"] if keep_rates else []),
    )


def gross_sales(star: Star, fiscal_year: int | None = None) -> DataFrame:
    """Each sale priced at its fiscal year's gross price, rounded to cents per row."""
    priced = sales_with_year(star, fiscal_year).join(
        _prices(star, fiscal_year), ["product_code", "fiscal_year"], "inner"
    )
    return priced.select(
        "date",
        "fiscal_year",
        "product_code",
        "customer_code",
        "sold_quantity",
        "loaded_at",
        "gross_price_per_item",
        gross_total("sold_quantity", "gross_price_per_item").alias("gross_price_total"),
    )


def pre_invoice_lines(star: Star, fiscal_year: int) -> DataFrame:
    """One year's priced sales with product details and pre-invoice rate; no customer lookup."""
    products = star.products.select("product_code", "product", "variant")
    lines = (
        gross_sales(star, fiscal_year)
        .join(products, "product_code", "inner")
        .join(_pre_invoice(star, fiscal_year), ["customer_code", "fiscal_year"], "inner")
    )
    return lines.select(
        "date",
        "product_code",
        "product",
        "variant",
        "sold_quantity",
        "gross_price_per_item",
        "gross_price_total",
        "pre_invoice_discount_pct",
    )


def net_invoice_lines(star: Star, fiscal_year: int) -> DataFrame:
    return pre_invoice_lines(star, fiscal_year).withColumn(
        "net_invoice_sales",
        less_rate("gross_price_total", "pre_invoice_discount_pct", NET_INVOICE),
    )


def pre_invoice_view(
    star: Star,
    fiscal_year: int | None = None,
    customer_columns: tuple[str, ...] = (),
    product_columns: tuple[str, ...] = (),
    post_rates: DataFrame | None = None,
    cell_tasks: int | None = None,
) -> DataFrame:
    """Priced sales with market, product details and the customer's pre-invoice rate.

    ``customer_columns`` and ``product_columns`` carry further dimension
    attributes (say ``region`` or ``division``) to the end of each row, so reports
    that group by them need no second dimension join.  ``post_rates`` (one row per sales
    cell) are joined to the priced sales before these attributes, in ``cell_tasks`` tasks.
    """
    customers = star.customers.select("customer_code", "market", *customer_columns)
    products = star.products.select("product_code", "product", "variant", *product_columns)
    priced = gross_sales(star, fiscal_year)
    if post_rates is not None:
        priced = priced.repartition(cell_tasks, *CELL).join(post_rates.repartition(cell_tasks, *CELL), CELL, "inner")
    joined = (
        priced.join(customers, "customer_code", "inner")
        .join(products, "product_code", "inner")
        .join(_pre_invoice(star, fiscal_year), ["customer_code", "fiscal_year"], "inner")
    )
    return joined.select(
        "date",
        "fiscal_year",
        "customer_code",
        "market",
        "product_code",
        "product",
        "variant",
        "sold_quantity",
        "gross_price_per_item",
        F.col("gross_price_total").cast(GROSS_TOTAL).alias("gross_price_total"),
        "pre_invoice_discount_pct",
        *customer_columns,
        *product_columns,
        *([c for c in post_rates.columns if c not in CELL] if post_rates is not None else []),
    )


def net_invoice_sales(star: Star, fiscal_year: int | None = None, **extra) -> DataFrame:
    return pre_invoice_view(star, fiscal_year, **extra).withColumn(
        "net_invoice_sales",
        less_rate("gross_price_total", "pre_invoice_discount_pct", NET_INVOICE),
    )


def post_invoice_view(
    star: Star,
    fiscal_year: int | None = None,
    keep_rates: bool = False,
    cell_tasks: int | None = None,
    **extra,
) -> DataFrame:
    """Net invoice sales joined to the month's post-invoice rates of the same cell.

    With ``keep_rates`` the two post-invoice rates (``discounts_pct`` and
    ``other_deductions_pct``) are appended to every row as well as their sum.

    ``cell_tasks`` deals sales and rates to that many tasks and joins them before the dimension
    attributes, so that sales are shuffled without these.  It suits reports over all sales; one
    that keeps few customers or products does better to drop the others before this join.
    """
    rates = _post_invoice(star, fiscal_year, keep_rates)
    if cell_tasks:
        joined = net_invoice_sales(star, fiscal_year, post_rates=rates, cell_tasks=cell_tasks, **extra)
    else:
        joined = net_invoice_sales(star, fiscal_year, **extra).join(rates, CELL, "inner")
    return joined.select(
        "date",
        "fiscal_year",
        "customer_code",
        "market",
        "product_code",
        "product",
        "variant",
        "sold_quantity",
        "gross_price_total",
        "pre_invoice_discount_pct",
        "net_invoice_sales",
        "post_invoice_discount",
        *extra.get("customer_columns", ()),
        *extra.get("product_columns", ()),
        *(["discounts_pct", "other_deductions_pct"] if keep_rates else []),
    )


def net_sales(star: Star, fiscal_year: int | None = None, **extra) -> DataFrame:
    """Net sales per sale: (1 - post-invoice rate) x net invoice sales, exact.

    Keyword arguments ``customer_columns`` / ``product_columns`` append further
    dimension attributes to every row; ``keep_rates`` appends the two
    post-invoice rates; ``cell_tasks`` is that of :func:`post_invoice_view`.
    """
    return post_invoice_view(star, fiscal_year, **extra).withColumn(
        "net_sales", less_rate("net_invoice_sales", "post_invoice_discount", NET_SALES)
    )
