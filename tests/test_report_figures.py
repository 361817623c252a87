"""Tests for report metrics against SQL and hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from stallbook.reports import sql
from stallbook.reports.customer_months import build_report_rows
from tests.rows import make_fact, product, make_star
from tests.support import to_multiset


def make_star_with_prices(spark, prices: list):
    products = [product(product_id, price) for product_id, price in enumerate(prices)]
    return make_star(
        spark, [make_fact(n, product_id=n) for n in range(len(prices))], products
    )


def test_monthly_metrics_match_hand_calculated_values(spark):
    facts = [
        make_fact(1, product_id=1, status="done", days=3),
        make_fact(2, product_id=2, status="done", days=4),
        make_fact(3, product_id=3),
    ]
    products = [product(1, 100, "toys"), product(2, 250), product(3, 50, "toys")]
    (row,) = build_report_rows(make_star(spark, facts, products)).collect()
    assert row.report_period == "2024-01"
    assert (row.customer_money_pay, row.platform_money) == (
        Decimal("400.00"),
        Decimal("40.00"),
    )
    assert (row.count_order, row.avg_price_order) == (3, Decimal("133.33"))
    assert (row.median_time_order_completed, row.top_product_category) == (4, "toys")
    assert (
        row.count_order_created,
        row.count_order_done,
        row.count_order_not_done,
    ) == (1, 2, 1)


@pytest.mark.parametrize(
    ("days", "median"),
    [([2, 3], 2), ([3, 4], 4), ([-3, -2], -2), ([1, None, 9, 2], 2), ([None], None)],
)
def test_median_rounds_half_to_even(spark, days, median):
    star = make_star(
        spark,
        [make_fact(order_id, days=duration) for order_id, duration in enumerate(days)],
    )
    assert build_report_rows(star).first().median_time_order_completed == median


@pytest.mark.parametrize(
    ("prices", "mean"),
    [
        ([1, *[0] * 7], "0.13"),
        ([-1, *[0] * 7], "-0.13"),
        ([10, None], "10.00"),
        ([99_999_999], "99999999.00"),
        ([2**63 - 1, 2**63 - 1, 1 - 2**63, 1 - 2**63, 5], "1.00"),
    ],
)
def test_mean_price_rounds_half_away_from_zero(spark, prices, mean):
    assert build_report_rows(
        make_star_with_prices(spark, prices)
    ).first().avg_price_order == Decimal(mean)


def test_unknown_statuses_count_as_not_done_and_null_counts_only_in_total(spark):
    statuses = ["done", "Done", "done ", "", None]
    star = make_star(
        spark,
        [
            make_fact(order_id, status=status)
            for order_id, status in enumerate(statuses)
        ],
    )
    row = build_report_rows(star).first()
    assert (row.count_order, row.count_order_done, row.count_order_not_done) == (
        5,
        1,
        3,
    )


def test_ties_resolve_to_one_row_with_smallest_category_and_craftsman(spark):
    products = [product(1, kind="b"), product(2, kind="a"), product(3, kind=None)]
    product_craftsman_pairs = [(1, 10), (2, 9), (3, 10), (3, 9)]
    facts = [
        make_fact(n, product_id=p, craftsman_id=c)
        for n, (p, c) in enumerate(product_craftsman_pairs)
    ]
    report_df = build_report_rows(make_star(spark, facts, products))
    assert to_multiset(
        report_df, "top_product_category", "top_craftsman_id_customer"
    ) == {("a", "9"): 1}


def test_top_craftsman_uses_all_orders_including_undated(spark):
    facts = [
        make_fact(1),
        make_fact(2, None, craftsman_id=2),
        make_fact(3, date(2020, 5, 5), craftsman_id=2),
    ]
    report_df = build_report_rows(make_star(spark, facts))
    assert to_multiset(report_df, "top_craftsman_id_customer") == {("2",): 2}
