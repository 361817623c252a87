"""Tests for reading published job output through SQL views and as input to analytics queries."""

import pytest

from stallbook.analytics import sql
from stallbook.analytics.loyalty import loyalty_tiers
from stallbook.catalog import create_views
from stallbook.warehouse.load import Warehouse
from tests.rows import DAY_1, DAY_2, make_source_order, make_staged_df


def test_views_exclude_uncommitted_load_and_stay_pinned_to_version(spark, location):
    warehouse = Warehouse.open(spark, location).load(
        make_staged_df(spark, make_source_order(1)), DAY_1
    )
    warehouse.start_load(
        make_staged_df(spark, make_source_order(2, customer_id=2)), DAY_2
    )
    create_views(spark, location)
    warehouse.finish_load()
    assert spark.table("d_customer").count() == 1
    create_views(spark, location)
    assert (
        spark.sql("select * from f_order join d_customer using (customer_id)").count()
        == 2
    )


def test_missing_location_raises_instead_of_reading_as_empty(spark, location):
    with pytest.raises(FileNotFoundError):
        create_views(spark, location)
    with pytest.raises(FileNotFoundError):
        loyalty_tiers(spark, "nowhere", report=location)
