"""Forecast reports and the sales cube against SQL, and estimated buyers against exact counts."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck_rows
from salesmart.plans import active_customers, cube, outlook

CASES = {
    "revenue outlook": (outlook.revenue_outlook, outlook.REVENUE_OUTLOOK_SQL),
    "sales cube": (cube.sales_cube, cube.SALES_CUBE_SQL),
    "production plan": (outlook.production_plan, outlook.PRODUCTION_PLAN_SQL),
    "accuracy as known": (outlook.forecast_accuracy_as_known, outlook.FORECAST_ACCURACY_AS_KNOWN_20220228_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, small_star, name):
    report, sql = CASES[name]
    assert_same_rows(report(spark, small_star), small_star, sql)


EXACT_BUYERS_SQL = """
WITH b AS (SELECT DISTINCT market, date_trunc('month', date)::DATE AS month, customer_code
           FROM fact_sales_monthly JOIN dim_customer USING (customer_code) WHERE sold_quantity > 0),
m AS (SELECT market, unnest(generate_series((SELECT min(month) FROM b), (SELECT max(month) FROM b), INTERVAL 1 MONTH))::DATE AS month
      FROM (SELECT DISTINCT market FROM b))
SELECT m.market, m.month, count(DISTINCT customer_code) FILTER (WHERE b.month = m.month),
       count(DISTINCT customer_code) FILTER (WHERE b.month > m.month - INTERVAL 3 MONTH), count(DISTINCT customer_code)
FROM m LEFT JOIN b ON b.market = m.market AND b.month <= m.month AND b.month > m.month - INTERVAL 12 MONTH GROUP BY ALL"""


def test_buyers_of_any_period_lie_near_the_exact_number(spark, small_star):
    found = {tuple(row[:2]): row[2:] for row in active_customers.active_customers_any_period(spark, small_star).collect()}
    exact = {tuple(row[:2]): row[2:] for row in duck_rows(small_star, EXACT_BUYERS_SQL)}
    assert found.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(abs(estimate - count) <= 0.05 * count for estimate, count in zip(found[key], counts, strict=True))
