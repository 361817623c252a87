"""Tests for batches that are too large to broadcast but small relative to the warehouse."""

from datetime import date, timedelta

from stallbook.operators import joins
from stallbook.warehouse import load
from stallbook.warehouse.entities import CUSTOMER, ORDER
from tests.rows import DAY_1, DAY_2, make_source_order, make_staged_df
from tests.support import to_multiset


def test_merge_joins_only_stored_rows_that_may_match_batch(
    spark, location, monkeypatch
):
    days = (date(2024, 1, 1) + timedelta(offset) for offset in range(30))
    rows = [
        make_source_order(created=day, customer_name=str(day), order_status="created")
        for day in days
    ]
    warehouse = load.Warehouse.open(spark, location).load(
        make_staged_df(spark, *rows), DAY_1
    )
    original_merge, stored_row_counts = load.merge, {}

    def merge_spy(stored, incoming, entity, **kwargs):
        stored_row_counts[entity] = stored.count()
        return original_merge(stored, incoming, entity, **kwargs)

    monkeypatch.setattr(load, "merge", merge_spy)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    star = warehouse.load(
        make_staged_df(spark, rows[3] | {"order_status": "done"}), DAY_2
    ).star()

    assert (stored_row_counts[ORDER], stored_row_counts[CUSTOMER]) == (1, 1)
    assert to_multiset(star[ORDER], "order_status") == {("created",): 29, ("done",): 1}
    last_written_star = star.around(warehouse.last_written(ORDER))
    assert to_multiset(last_written_star[CUSTOMER], "customer_name") == {
        ("2024-01-04",): 1
    }
