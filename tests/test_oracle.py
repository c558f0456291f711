"""Every report with a plain-SQL statement of its result, compared with DuckDB.

Runs over the smallest scale and over the copy of the tables seeded with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from salesmart.plans import (
    buyers,
    calendar,
    customer_sales,
    forecast,
    margins,
    planning,
    quality,
    rankings,
    restatement,
    revenue,
    smoothing,
    tables,
    trends,
)

CASES = {
    "gross_sales": (revenue.gross_sales, revenue.GROSS_SALES_SQL),
    "pre_invoice_lines": (revenue.pre_invoice_lines, revenue.PRE_INVOICE_LINES_2021_SQL),
    "net_invoice_lines": (revenue.net_invoice_lines, revenue.NET_INVOICE_LINES_2021_SQL),
    "sales_limited_listing": (revenue.sales_limited_listing, revenue.SALES_LIMITED_LISTING_2021_SQL),
    "pre_invoice_view": (revenue.pre_invoice_view, revenue.PRE_INVOICE_VIEW_SQL),
    "net_invoice_sales": (revenue.net_invoice_sales, revenue.NET_INVOICE_SALES_SQL),
    "post_invoice_view": (revenue.post_invoice_view, revenue.POST_INVOICE_VIEW_SQL),
    "net_sales": (revenue.net_sales, revenue.NET_SALES_SQL),
    "net_sales_by_market_month": (revenue.net_sales_by_market_month, revenue.NET_SALES_BY_MARKET_MONTH_SQL),
    "gross_to_net_summary": (revenue.gross_to_net_summary, revenue.GROSS_TO_NET_SUMMARY_SQL),
    "net_sales_by_division_quarter": (
        revenue.net_sales_by_division_quarter,
        revenue.NET_SALES_BY_DIVISION_QUARTER_SQL,
    ),
    "effective_deduction_by_customer": (
        revenue.effective_deduction_by_customer,
        revenue.EFFECTIVE_DEDUCTION_BY_CUSTOMER_SQL,
    ),
    "customers_over_net_sales": (revenue.customers_over_net_sales, revenue.CUSTOMERS_OVER_NET_SALES_2021_SQL),
    "customer_deduction_breakdown": (
        revenue.customer_deduction_breakdown,
        revenue.CUSTOMER_DEDUCTION_BREAKDOWN_SQL,
    ),
    "channel_platform_mix": (revenue.channel_platform_mix, revenue.CHANNEL_PLATFORM_MIX_SQL),
    "top_markets": (rankings.top_markets, rankings.TOP_MARKETS_2021_SQL),
    "top_customers": (rankings.top_customers, rankings.TOP_CUSTOMERS_INDIA_2021_SQL),
    "top_products": (rankings.top_products, rankings.TOP_PRODUCTS_2021_SQL),
    "customer_share": (rankings.customer_share, rankings.CUSTOMER_SHARE_2021_SQL),
    "customer_region_share": (rankings.customer_region_share, rankings.CUSTOMER_REGION_SHARE_2021_SQL),
    "top_products_per_division": (
        rankings.top_products_per_division,
        rankings.TOP_PRODUCTS_PER_DIVISION_2021_SQL,
    ),
    "top_markets_per_region": (rankings.top_markets_per_region, rankings.TOP_MARKETS_PER_REGION_2021_SQL),
    "customer_year_transactions": (
        customer_sales.customer_year_transactions,
        customer_sales.CUSTOMER_YEAR_TRANSACTIONS_SQL,
    ),
    "customer_quarter_transactions": (
        customer_sales.customer_quarter_transactions,
        customer_sales.CUSTOMER_QUARTER_TRANSACTIONS_SQL,
    ),
    "product_sales_detail": (customer_sales.product_sales_detail, customer_sales.PRODUCT_SALES_DETAIL_SQL),
    "monthly_gross_sales": (customer_sales.monthly_gross_sales, customer_sales.MONTHLY_GROSS_SALES_SQL),
    "yearly_gross_sales": (customer_sales.yearly_gross_sales, customer_sales.YEARLY_GROSS_SALES_SQL),
    "sales_point_lookup": (customer_sales.sales_point_lookup, customer_sales.SALES_POINT_LOOKUP_SQL),
    "market_badge": (customer_sales.market_badge, customer_sales.MARKET_BADGE_INDIA_2021_SQL),
    "market_badges_all": (customer_sales.market_badges_all, customer_sales.MARKET_BADGES_ALL_SQL),
    "actuals_forecast_aligned": (forecast.actuals_forecast_aligned, forecast.ACTUALS_FORECAST_ALIGNED_SQL),
    "actuals_forecast_union": (forecast.actuals_forecast_union, forecast.ACTUALS_FORECAST_UNION_SQL),
    "forecast_error": (forecast.forecast_error, forecast.FORECAST_ERROR_2021_SQL),
    "forecast_accuracy": (forecast.forecast_accuracy, forecast.FORECAST_ACCURACY_2021_SQL),
    "forecast_accuracy_union_form": (
        forecast.forecast_accuracy_union_form,
        forecast.FORECAST_ACCURACY_UNION_FORM_2021_SQL,
    ),
    "forecast_error_snapshot": (forecast.forecast_error_snapshot, forecast.FORECAST_ERROR_SNAPSHOT_2021_SQL),
    "forecast_accuracy_by_market": (
        forecast.forecast_accuracy_by_market,
        forecast.FORECAST_ACCURACY_BY_MARKET_SQL,
    ),
    "forecast_accuracy_by_division": (
        forecast.forecast_accuracy_by_division,
        forecast.FORECAST_ACCURACY_BY_DIVISION_SQL,
    ),
    "forecast_bias_by_month": (forecast.forecast_bias_by_month, forecast.FORECAST_BIAS_BY_MONTH_SQL),
    "forecast_coverage_gaps": (forecast.forecast_coverage_gaps, forecast.FORECAST_COVERAGE_GAPS_SQL),
    "forecast_value_at_risk": (forecast.forecast_value_at_risk, forecast.FORECAST_VALUE_AT_RISK_SQL),
    "reference_integrity_check": (quality.reference_integrity_check, quality.REFERENCE_INTEGRITY_CHECK_SQL),
    "dropped_sales_audit": (quality.dropped_sales_audit, quality.DROPPED_SALES_AUDIT_SQL),
    "late_arrivals_by_year": (quality.late_arrivals_by_year, quality.LATE_ARRIVALS_BY_YEAR_SQL),
    "yoy_net_sales_growth_by_market": (
        trends.yoy_net_sales_growth_by_market,
        trends.YOY_NET_SALES_GROWTH_BY_MARKET_SQL,
    ),
    "running_ytd_net_sales": (trends.running_ytd_net_sales, trends.RUNNING_YTD_NET_SALES_SQL),
    "rolling_quantity_3m": (trends.rolling_quantity_3m, trends.ROLLING_QUANTITY_3M_SQL),
    "new_and_lost_customers": (trends.new_and_lost_customers, trends.NEW_AND_LOST_CUSTOMERS_SQL),
    "price_change_by_product": (trends.price_change_by_product, trends.PRICE_CHANGE_BY_PRODUCT_SQL),
    "product_abc_classes": (trends.product_abc_classes, trends.PRODUCT_ABC_CLASSES_2021_SQL),
    "load_customers": (tables.load_customers, tables.LOAD_CUSTOMERS_SQL),
    "load_products": (tables.load_products, tables.LOAD_PRODUCTS_SQL),
    "load_sales_monthly": (tables.load_sales_monthly, tables.LOAD_SALES_MONTHLY_SQL),
    "quarantine_sales_rows": (tables.quarantine_sales_rows, tables.QUARANTINE_SQL),
    "load_forecast_monthly": (tables.load_forecast_monthly, tables.LOAD_FORECAST_MONTHLY_SQL),
    "load_post_invoice_deductions": (
        tables.load_post_invoice_deductions,
        tables.LOAD_POST_INVOICE_DEDUCTIONS_SQL,
    ),
    "load_rate_tables": (tables.load_rate_tables, tables.LOAD_RATE_TABLES_SQL),
    "fiscal_partitioning": (tables.fiscal_partitioning, tables.FISCAL_PARTITIONING_SQL),
    "cluster_sales_by_keys": (tables.cluster_sales_by_keys, tables.CLUSTER_SALES_BY_KEYS_SQL),
    "materialize_actuals_forecast": (
        tables.materialize_actuals_forecast,
        tables.MATERIALIZE_ACTUALS_FORECAST_SQL,
    ),
    "delete_negative_sales": (tables.delete_negative_sales, tables.DELETE_NEGATIVE_SALES_SQL),
    "update_gross_prices": (tables.update_gross_prices, tables.UPDATE_GROSS_PRICES_PC_2022_SQL),
    "export_market_report": (tables.export_market_report, tables.EXPORT_MARKET_REPORT_SQL),
    "apply_sales_adjustments": (tables.apply_sales_adjustments, tables.APPLY_SALES_ADJUSTMENTS_SQL),
    "fiscal_calendar": (calendar.fiscal_calendar, calendar.FISCAL_CALENDAR_SQL),
    "customer_product_breadth": (calendar.customer_product_breadth, calendar.CUSTOMER_PRODUCT_BREADTH_SQL),
    "profit_and_loss": (margins.profit_and_loss, margins.PROFIT_AND_LOSS_SQL),
    "price_volume_bridge": (margins.price_volume_bridge, margins.PRICE_VOLUME_BRIDGE_SQL),
    "forecast_error_by_horizon": (planning.forecast_error_by_horizon, planning.FORECAST_ERROR_BY_HORIZON_SQL),
    "forecast_value_added": (planning.forecast_value_added, planning.FORECAST_VALUE_ADDED_SQL),
    "customer_retention_by_cohort": (
        buyers.customer_retention_by_cohort,
        buyers.CUSTOMER_RETENTION_BY_COHORT_SQL,
    ),
    "category_cross_sell": (buyers.category_cross_sell, buyers.CATEGORY_CROSS_SELL_SQL),
    "demand_pattern_classes": (buyers.demand_pattern_classes, buyers.DEMAND_PATTERN_CLASSES_SQL),
    "corrected_revenue_mart": (restatement.corrected_revenue_mart, restatement.CORRECTED_REVENUE_MART_SQL),
    "restate_fiscal_year": (restatement.restate_fiscal_year, restatement.RESTATE_FISCAL_YEAR_2021_SQL),
    "restatement_impact": (restatement.restatement_impact, restatement.RESTATEMENT_IMPACT_SQL),
    "exponential_smoothing_forecast": (
        smoothing.exponential_smoothing_forecast,
        smoothing.EXPONENTIAL_SMOOTHING_FORECAST_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, small_star, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, small_star), small_star, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_star, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_star), odd_star, sql)


def test_customer_transactions_single_match(spark, small_star):
    # At the smallest scale the pattern must still resolve to at most one code.
    query = customer_sales.customer_transactions
    assert_same_rows(query(spark, small_star), small_star, customer_sales.CUSTOMER_TRANSACTIONS_NIMBUS_INDIA_SQL)
