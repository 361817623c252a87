"""Tests that large loads pass only the latest orders per key to the dimension merge."""

from datetime import date

from stallbook.operators import joins
from stallbook.operators.merge import OnMatch
from stallbook.warehouse import load
from stallbook.warehouse.entities import CUSTOMER
from tests.rows import DAY_1, make_source_order, make_staged_df
from tests.support import to_multiset


def test_filters_out_superseded_orders_before_merge(spark, location, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    original_merge, incoming_dfs = load.merge, []
    monkeypatch.setattr(
        load,
        "merge",
        lambda *args, **kwargs: incoming_dfs.append(args[1])
        or original_merge(*args, **kwargs),
    )
    superseded = [
        make_source_order(n, created=date(2024, 1, n), customer_address="z")
        for n in range(1, 29)
    ]
    tied = [
        make_source_order(created=date(2024, 2, 1), customer_address=address)
        for address in "ab"
    ]
    undated = [
        make_source_order(customer_id=customer_id, customer_address=address)
        | {"order_created_date": None}
        for customer_id, address in ((1, "y"), (2, "c"), (2, "d"))
    ]
    rows = [*superseded, *tied, *undated]
    warehouse = load.Warehouse.open(spark, location)
    warehouse.upsert(
        CUSTOMER, make_staged_df(spark, *rows), DAY_1, OnMatch.RESTAMP, len(rows)
    )

    assert to_multiset(*incoming_dfs, "customer_address") == {
        (address,): 1 for address in "abcd"
    }
    assert to_multiset(warehouse.star()[CUSTOMER], "customer_address") == {
        ("b",): 1,
        ("d",): 1,
    }
