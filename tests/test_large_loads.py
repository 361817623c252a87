"""Tests for large loads, which look up surrogate ids by natural key hash."""

import re

import pytest
from pyspark.sql import functions as F

from stallbook.operators import joins
from stallbook.warehouse import load, lookup, queries, sql
from stallbook.warehouse.entities import CUSTOMER
from stallbook.warehouse.load import Warehouse
from tests.rows import DAY_1, make_source_order, make_staged_df
from tests.support import to_multiset


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


def test_hash_collisions_are_resolved_by_comparing_key_values(
    spark, location, monkeypatch
):
    monkeypatch.setattr(
        lookup, "_digest", lambda dimension: F.isnull(dimension.key[0]).cast("long")
    )
    rows = [
        make_source_order(order_id, customer_name=name)
        for order_id, name in enumerate("abc")
    ]
    star = (
        Warehouse.open(spark, location).load(make_staged_df(spark, *rows), DAY_1).star()
    )
    assert to_multiset(star.orders_with(CUSTOMER), "customer_name") == {
        ("a",): 1,
        ("b",): 1,
        ("c",): 1,
    }
