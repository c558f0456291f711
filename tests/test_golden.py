"""Hand-checked values on the six-sale star: rounding, dropped rows, ties, both pairings."""

from __future__ import annotations

from decimal import Decimal

import pytest

from salesmart.plans import customer_sales, forecast, quality, rankings, revenue
from star_fixture import six_sale_star


@pytest.fixture(scope="module")
def star(tmp_path_factory) -> str:
    return six_sale_star(str(tmp_path_factory.mktemp("six_sales")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_waterfall_values_and_drops(spark, star):
    net = revenue.net_sales(spark, star)
    got = rows(net, "date", "gross_price_total", "net_invoice_sales", "net_sales")
    assert [(str(a), b, c, e) for a, b, c, e in got] == [
        ("2020-08-01", Decimal("100.00"), Decimal("90.000000"), Decimal("67.5000000000")),
        ("2020-09-01", Decimal("10.01"), Decimal("9.009000"), Decimal("6.7567500000")),
        ("2020-12-01", Decimal("100.00"), Decimal("80.000000"), Decimal("72.0000000000")),
    ]
    assert dict(zip(net.columns, [f.dataType.simpleString() for f in net.schema.fields]))["net_sales"] == (
        "decimal(33,10)"
    )
    assert len(revenue.gross_sales(spark, star).collect()) == 5
    assert len(revenue.pre_invoice_view(spark, star).collect()) == 4


def test_net_invoice_formulas_agree(spark, star):
    for r in revenue.net_invoice_sales(spark, star).collect():
        assert r["net_invoice_sales"] == r["gross_price_total"] * (1 - r["pre_invoice_discount_pct"])


def test_names_merge_after_trimming_and_case(spark, star):
    top = rankings.top_products(spark, star).collect()
    assert [(r["product"], r["total_net_sales"]) for r in top] == [("mouse", Decimal("78.7567500000"))]
    share = rankings.customer_share(spark, star).collect()
    assert [(r["customer"], r["total_net_sales"], r["pct_contribution"]) for r in share] == [
        ("acme store", Decimal("0.00"), None)
    ]


def test_dense_rank_keeps_ties(spark, star):
    top = rankings.top_products_per_division(spark, star, fiscal_year=2021, n=1)
    assert rows(top, "division", "product", "total_qty", "drnk") == [
        ("Peripherals", "keyboard", 12, 1),
        ("Peripherals", "mouse", 12, 1),
    ]


def test_top_markets_break_ties_by_name(spark, star):
    top = rankings.top_markets(spark, star, fiscal_year=2021, n=5).collect()
    assert [(r["market"], r["total_net_sales"]) for r in top] == [
        ("India", Decimal("0.00")),
        ("Japan", Decimal("0.00")),
    ]


@pytest.mark.parametrize(
    "market, threshold, badge, qty",
    [
        ("india", 16, "Gold", 17),
        ("india", 17, "Silver", 17),
        ("INDIA", 16, "Gold", 17),
        ("", 16, "Gold", 17),
        ("Atlantis", 16, "Silver", 0),
        (None, 16, "Silver", 0),
    ],
)
def test_market_badge(spark, star, market, threshold, badge, qty):
    got = customer_sales.market_badge(spark, star, market=market, fiscal_year=2021, threshold=threshold).collect()
    assert len(got) == 1
    assert (got[0]["badge"], got[0]["total_qty"]) == (badge, qty)
    assert got[0]["market"] == ("india" if market == "" else market)


def test_customer_lookup_by_pattern(spark, star):
    assert len(customer_sales.customer_transactions(spark, star, "%ACME%", "India").collect()) == 3
    assert customer_sales.customer_transactions(spark, star, "%zzz%", "India").collect() == []
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        customer_sales.customer_transactions(spark, star, "%", "India").collect()


def test_monthly_and_yearly_gross_agree(spark, star):
    monthly = rows(customer_sales.monthly_gross_sales(spark, star, customer_code=1), "date", "gross_price_total")
    yearly = rows(customer_sales.yearly_gross_sales(spark, star, customer_code=1), "fiscal_year", "gross_price_total")
    assert [v for _, v in monthly] == [Decimal("100.0000"), Decimal("10.0050")]
    assert yearly == [(2020, Decimal("100.0000")), (2021, Decimal("10.0050"))]
    assert sum(v for _, v in monthly) == sum(v for _, v in yearly)


def test_dropped_sales_reasons(spark, star):
    got = rows(quality.dropped_sales_audit(spark, star), "fiscal_year", "reason", "rows", "units")
    assert got == [
        (2021, "no_gross_price", 1, 12),
        (2021, "no_post_invoice", 1, 4),
        (2021, "no_pre_invoice", 1, 2),
    ]


def test_both_pairings(spark, star):
    aligned = forecast.actuals_forecast_aligned(spark, star).collect()
    union = forecast.actuals_forecast_union(spark, star).collect()
    assert len(aligned) == 8
    assert len(union) == 7
    assert sum(r["sold_quantity"] for r in aligned) == 34
    assert sum(r["forecast_quantity"] for r in aligned) == 21


def test_forecast_accuracy_aligned(spark, star):
    acc = {
        r["customer_code"]: (r["sold_quantity"], r["forecast_quantity"], r["forecast_accuracy"])
        for r in forecast.forecast_accuracy(spark, star, fiscal_year=2021).collect()
    }
    assert acc[1] == (13, 10, 0.0)
    assert acc[2][:2] == (5, 11) and acc[2][2] == pytest.approx(27.272727, abs=1e-5)
    assert acc[3] == (4, 0, None)
    assert acc[4] == (2, 0, None)
    err = {r["customer_code"]: (r["net_err"], r["abs_err"]) for r in forecast.forecast_error(spark, star).collect()}
    assert err == {1: (-3, 21), 2: (6, 8), 3: (-4, 4), 4: (-2, 2)}


def test_forecast_accuracy_union_form(spark, star):
    acc = {
        r["customer_code"]: (r["sold_quantity"], r["forecast_quantity"], r["forecast_accuracy"])
        for r in forecast.forecast_accuracy_union_form(spark, star, fiscal_year=2021).collect()
    }
    assert acc[1][:2] == (13, 3) and acc[1][2] == pytest.approx(33.333333, abs=1e-5)
    assert acc[2] == (5, 4, 75.0)
    assert acc[3] == (4, 0, None)
    assert acc[4] == (2, None, None)


def test_accuracy_is_null_or_between_0_and_100(spark, small_star):
    for r in forecast.forecast_accuracy(spark, small_star).collect():
        assert r["forecast_accuracy"] is None or 0.0 <= r["forecast_accuracy"] <= 100.0


def test_shares_sum_to_100(spark, small_star):
    shares = [r["pct_contribution"] for r in rankings.customer_share(spark, small_star).collect()]
    assert sum(shares) == pytest.approx(100.0)
    by_region: dict[str, float] = {}
    for r in rankings.customer_region_share(spark, small_star).collect():
        if r["pct"] is not None:
            by_region[r["region"]] = by_region.get(r["region"], 0.0) + r["pct"]
    assert all(v == pytest.approx(100.0) for v in by_region.values())


def test_alignment_preserves_totals(spark, small_star):
    from pyspark.sql import functions as F

    from salesmart.sources.star import Star

    s = Star.read(spark, small_star)
    aligned = forecast.actuals_forecast_aligned(spark, small_star)
    a = aligned.agg(F.sum("sold_quantity"), F.sum("forecast_quantity")).first()
    assert a[0] == s.sales.agg(F.sum("sold_quantity")).first()[0]
    assert a[1] == s.forecasts.agg(F.sum("forecast_quantity")).first()[0]


def test_listings_are_sorted(spark, small_star):
    dates = [r["date"] for r in customer_sales.customer_year_transactions(spark, small_star).collect()]
    assert dates == sorted(dates)
    acc = [r["forecast_accuracy"] for r in forecast.forecast_accuracy(spark, small_star).collect()]
    present = [a for a in acc if a is not None]
    assert present == sorted(present, reverse=True)
    assert all(a is None for a in acc[len(present):])
    errs = [r["abs_err_pct"] for r in forecast.forecast_error(spark, small_star).collect()]
    nulls = [e for e in errs if e is None]
    assert errs[: len(nulls)] == nulls
    assert errs[len(nulls):] == sorted(errs[len(nulls):])


def test_forecast_value_at_risk(spark, star):
    got = {
        (r["market"], r["fiscal_year"]): (
            r["over_forecast_units"],
            r["under_forecast_units"],
            r["over_forecast_value"],
            r["under_forecast_value"],
            r["unpriced_error_units"],
        )
        for r in forecast.forecast_value_at_risk(spark, star).collect()
    }
    # Unit values: P1 fiscal 2020 10 x 0.9 = 9; P1 fiscal 2021 10.005 x 0.9 = 9.0045;
    # P2 fiscal 2021 20 x 0.8 = 16 for customer 2 and 20 x 1 = 20 for customer 3.
    # Customer 4 has no 2021 discount rate and P3 no price: their error is unpriced.
    assert got == {
        ("India", 2020): (0, 10, Decimal("0"), Decimal("90"), 0),
        ("India", 2021): (2 + 7, 4 + 12, Decimal("18.009") + Decimal("63.0315"), Decimal("80"), 12),
        ("Japan", 2021): (7, 1, Decimal("112"), Decimal("16"), 0),
        ("France", 2021): (0, 2, Decimal("0"), Decimal("0"), 2),
    }


def test_customer_deduction_breakdown(spark, star):
    got = {
        (r["customer_code"], r["fiscal_year"]): (
            r["gross_sales"],
            r["pre_invoice_deductions"],
            r["post_invoice_discounts"],
            r["other_deductions"],
            r["net_sales"],
        )
        for r in revenue.customer_deduction_breakdown(spark, star).collect()
    }
    # Only the three sales with every lookup survive; net invoice is gross x (1 - pre),
    # and each post-invoice part is net invoice x its own rate.
    assert got == {
        (1, 2020): (Decimal("100"), Decimal("10"), Decimal("18"), Decimal("4.5"), Decimal("67.5")),
        (1, 2021): (Decimal("10.01"), Decimal("1.001"), Decimal("1.8018"), Decimal("0.45045"), Decimal("6.75675")),
        (2, 2021): (Decimal("100"), Decimal("20"), Decimal("8"), Decimal("0"), Decimal("72")),
    }
