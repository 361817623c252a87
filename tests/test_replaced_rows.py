"""Tests that replacing a few rows in a large table and reading it back shuffles little data."""

import pytest

from stallbook.operators import joins
from stallbook.sources.store import Store
from stallbook.sources.tables import Table
from stallbook.warehouse.load import Warehouse
from tests.support import to_multiset, get_shuffle_columns

VERSIONS = Table("versions", {"id": "bigint", "version": "int"}, key=("id",))
LATEST = {(None, 2): 1, (1, 2): 1} | {(n, int(n < 20)): 1 for n in range(2, 200)}


@pytest.fixture
def store(spark, location, configure) -> Store:
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = Store(spark, location)
    for version, row_count in enumerate((200, 20, 2)):
        store.add(
            VERSIONS,
            spark.range(row_count).selectExpr("nullif(id, 0) id", f"{version} version"),
        )
    return store


def test_few_replaced_rows_are_dropped_without_shuffle(store):
    assert get_shuffle_columns(store.read(VERSIONS)) == []
    assert to_multiset(store.read(VERSIONS)) == LATEST


def test_all_replaced_rows_are_dropped_above_broadcast_limit(store, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    assert to_multiset(store.read(VERSIONS)) == LATEST
