"""Tests for warehouse load steps, restarts and customer deduplication."""

from datetime import date

import pytest
from stallbook.operators.merge import OnMatch
from stallbook.sources import tables
from stallbook.sources.sql import STAGED_ORDERS
from stallbook.sources.store import Store
from stallbook.warehouse import queries, sql
from stallbook.warehouse.entities import CRAFTSMAN, CUSTOMER, ENTITIES, ORDER, PRODUCT
from stallbook.warehouse.load import LOAD_COUNTS, BackdatedLoadError, Warehouse
from stallbook.warehouse.star import Star
from tests.rows import DAY_1, DAY_2, DAY_3, make_source_order, make_staged_df
from tests.support import (
    assert_unique,
    to_multiset,
)


def snapshot_warehouse(warehouse: Warehouse) -> dict:
    star_snapshot = {
        entity.name: to_multiset(df) for entity, df in warehouse.star().tables.items()
    }
    return star_snapshot | {"quarantine": to_multiset(warehouse.quarantine())}


def assert_ids_preserved_and_new_ids_higher(df, prior_column: str, column: str) -> None:
    assert_unique(df, column)
    id_pairs = to_multiset(df, prior_column, column)
    max_prior_id = max(prior_id for prior_id, _ in id_pairs if prior_id is not None)
    assert all(
        current_id > max_prior_id if prior_id is None else current_id == prior_id
        for prior_id, current_id in id_pairs
    )


def test_backdated_load_is_allowed_only_for_replayed_data(spark, location):
    warehouse = Warehouse.open(spark, location).load(
        make_staged_df(spark, make_source_order(1)), DAY_2
    )
    snapshot_before = snapshot_warehouse(warehouse)
    version = warehouse.store.version
    for row, run_time in [
        (make_source_order(2, customer_id=2), DAY_2),
        (make_source_order(1, status="done"), DAY_1),
    ]:
        with pytest.raises(BackdatedLoadError):
            warehouse.load(make_staged_df(spark, row), run_time)
    assert Store(spark, location).version == version
    assert (
        snapshot_warehouse(
            warehouse.load(
                make_staged_df(spark, make_source_order(1)), DAY_1, OnMatch.RESTAMP
            )
        )
        == snapshot_before
    )


def test_star_read_raises_when_tables_are_missing(spark, location):
    Store(spark, location).publish()
    with pytest.raises(FileNotFoundError, match="holds no d_craftsman"):
        Star.read(spark, location)


def test_deduplication_keeps_latest_address_and_most_advanced_status(spark, location):
    rows = [
        make_source_order(
            1, created=date(2024, 1, 1), customer_address="z, but earlier"
        ),
        make_source_order(2, status="done", days=4, customer_address="b"),
        make_source_order(3, status="delivery", days=9, customer_address="a"),
        make_source_order(4, status="on hold", days=9, customer_address=None),
    ]
    star = (
        Warehouse.open(spark, location).load(make_staged_df(spark, *rows), DAY_1).star()
    )
    assert to_multiset(star[CUSTOMER], "customer_address") == {("b",): 1}
    assert to_multiset(star[ORDER], *ORDER.values) == {
        (None, "created"): 1,
        (date(2024, 1, 14), "done"): 1,
    }


@pytest.mark.parametrize(
    ("on_match", "set_back", "unchanged_at"),
    [
        (OnMatch.RESTAMP, ("created", DAY_2), DAY_2),
        (OnMatch.CHANGES_ONLY, ("created", DAY_2), DAY_1),
        (OnMatch.ADVANCE_ONLY, ("done", DAY_1), DAY_1),
    ],
)
def test_matched_rows_follow_on_match_policy(
    spark, location, on_match, set_back, unchanged_at
):
    unchanged_order = make_source_order(2, product_id=2, status="delivery")
    warehouse = Warehouse.open(spark, location)
    warehouse.load(
        make_staged_df(spark, make_source_order(1, status="done"), unchanged_order),
        DAY_1,
    )
    original_ids = to_multiset(warehouse.star()[ORDER], "order_id", *ORDER.key)

    orders_df = warehouse.load(
        make_staged_df(spark, make_source_order(1), unchanged_order), DAY_2, on_match
    ).star()[ORDER]
    assert set(to_multiset(orders_df, "order_status", "load_dttm")) == {
        set_back,
        ("delivery", unchanged_at),
    }
    assert to_multiset(orders_df, "order_id", *ORDER.key) == original_ids
    log_df = warehouse.load_log().filter("table_name = 'f_order' and rows_before > 0")
    assert to_multiset(log_df, *LOAD_COUNTS) == {
        (2, 0, 2, int(set_back[1] == DAY_2), 0, 2): 1
    }


def test_order_without_customer_still_loads_craftsman_and_product(spark, location):
    warehouse = Warehouse.open(spark, location).load(
        make_staged_df(spark, make_source_order(customer_name=None)), DAY_1
    )
    counts = {entity: warehouse.star()[entity].count() for entity in ENTITIES}
    assert counts == {CRAFTSMAN: 1, PRODUCT: 1, CUSTOMER: 0, ORDER: 0}
    assert to_multiset(warehouse.quarantine(), "no_customer_key", "no_product_key") == {
        (True, False): 1
    }


def test_small_load_writes_only_upserted_rows(spark, location):
    history = [
        make_source_order(n, created=date(2023, n, 1), customer_id=n)
        for n in range(1, 13)
    ]
    warehouse = Warehouse.open(spark, location).load(
        make_staged_df(spark, *history), DAY_1
    )
    warehouse.load(
        make_staged_df(
            spark, history[2] | {"order_status": "done"}, make_source_order(20)
        ),
        DAY_2,
    )

    assert warehouse.store.read_last_write(ORDER.stored).count() == 2
    assert to_multiset(warehouse.star()[ORDER], "order_status", "load_dttm") == {
        ("created", DAY_1): 11,
        ("done", DAY_2): 1,
        ("created", DAY_2): 1,
    }
    log_df = warehouse.load_log().filter("table_name = 'f_order'")
    assert set(
        to_multiset(log_df, "run_time", "rows_inserted", "rows_changed", "rows_after")
    ) == {
        (DAY_1, 12, 0, 12),
        (DAY_2, 1, 1, 13),
    }
    snapshot_before = snapshot_warehouse(warehouse)
    warehouse.compact()
    assert snapshot_warehouse(Warehouse.open(spark, location)) == snapshot_before


def test_interrupted_load_is_not_visible_until_resumed_by_next_load(spark, location):
    committed_snapshot = snapshot_warehouse(
        Warehouse.open(spark, location).load(
            make_staged_df(spark, make_source_order(1)), DAY_1
        )
    )
    Warehouse.open(spark, location).start_load(
        make_staged_df(spark, make_source_order(2, customer_id=2)), DAY_2
    )

    warehouse = Warehouse.open(spark, location)
    assigned_ids = set(
        to_multiset(
            warehouse.store.read(CUSTOMER.stored), "customer_id", "customer_name"
        )
    )
    assert warehouse.unfinished and len(assigned_ids) == 2
    assert snapshot_warehouse(warehouse) == committed_snapshot

    star = warehouse.load(
        make_staged_df(spark, make_source_order(3, customer_id=3)), DAY_3
    ).star()
    assert assigned_ids < set(
        to_multiset(star[CUSTOMER], "customer_id", "customer_name")
    )
    assert set(to_multiset(star[ORDER], "load_dttm")) == {(DAY_1,), (DAY_2,), (DAY_3,)}
