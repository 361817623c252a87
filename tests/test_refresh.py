"""Tests for incremental refreshes: recomputation scope, retained data and recovery."""

import random
from datetime import date, datetime

import pytest

from stallbook.plans import sql
from stallbook.reports.load_dates import LoadDateLog
from tests.rows import (
    make_fact,
    make_star,
)
from tests.support import (
    to_multiset,
)

# Customer 1 has three months of orders and customer 2 has one.
# Each order's craftsman and product IDs equal its customer ID.
HISTORY = [
    *(make_fact(month, date(2024, month, 5)) for month in (1, 2, 3)),
    make_fact(4, customer_id=2, craftsman_id=2, product_id=2),
]


def test_load_date_never_moves_watermark_backwards(spark, location):
    assert LoadDateLog(spark, location).latest_date == date(1900, 1, 1)
    LoadDateLog(spark, location).append(date(2024, 6, 2))
    today = date(2024, 6, 9)
    star_with_new_fact = make_star(
        spark, [make_fact(1, load_dttm=datetime(2024, 6, 5))]
    )
    LoadDateLog(spark, location).record_run(star_with_new_fact, today)
    LoadDateLog(spark, location).record_run(make_star(spark, [make_fact(1)]), today)

    entries_df = LoadDateLog(spark, location).entries()
    assert sorted(
        to_multiset(entries_df, "id", "delta_rows", "load_date", "next_watermark")
    ) == [
        (1, None, date(2024, 6, 2), date(2024, 6, 2)),
        (2, 1, date(2024, 6, 1), date(2024, 6, 2)),
        (3, 0, today, today),
    ]
