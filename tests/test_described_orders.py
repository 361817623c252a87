"""Tests for denormalising order facts with their dimension attributes."""

from stallbook.warehouse.queries import denormalise_orders
from tests.rows import craftsman, make_fact, product, make_star
from tests.support import to_multiset


def test_fact_with_null_foreign_key_still_joins_other_dimension(spark):
    facts = [make_fact(1, product_id=None), make_fact(2, craftsman_id=None)]
    orders_df = denormalise_orders(
        make_star(spark, facts, [product()], craftsmen=[craftsman()])
    )
    assert to_multiset(orders_df, "product_name", "craftsman_name") == {
        (None, "craftsman 1"): 1,
        ("product 1", None): 1,
    }
