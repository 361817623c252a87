"""Tests that small batches do minimal work on large tables."""

from pyspark.sql import DataFrameReader

from stallbook.sources import tables
from stallbook.sources.feeds import Feed
from stallbook.warehouse.entities import ORDER
from stallbook.warehouse.load import Warehouse
from tests.rows import DAY_1, make_source_order, make_staged_df


def test_month_partition_listing_is_cached(spark, location, monkeypatch):
    store = (
        Warehouse.open(spark, location)
        .load(make_staged_df(spark, make_source_order()), DAY_1)
        .store
    )
    store.read(ORDER.stored)
    monkeypatch.delattr(DataFrameReader, "parquet")
    assert store.read(ORDER.stored).count() == 1
