"""Tests for merging a large incoming batch into a large fact table."""

from functools import partial

import pytest

from stallbook.operators import joins
from stallbook.operators.merge import OnMatch, merge
from stallbook.session import caching
from stallbook.warehouse import queries
from stallbook.warehouse.entities import ORDER
from tests.rows import DAY_2
from tests.support import to_multiset


def make_skewed_facts(spark, start_id: int, end_id: int, status_expr: str):
    """Build order facts in which every tenth row shares the same hot key."""
    return spark.range(start_id, end_id).selectExpr(
        "id as order_id",
        "if(id % 10 = 0, 0, id) as product_id",
        "product_id as craftsman_id",
        "product_id as customer_id",
        "if(id % 7 = 0, null, date '2024-01-01') as order_created_date",
        "cast(null as date) as order_completion_date",
        f"{status_expr} as order_status",
        "timestamp_ntz '2024-01-01' as load_dttm",
        "true as received",
    )


@pytest.mark.parametrize("on_match", OnMatch)
def test_outer_join_merge_matches_two_join_merge(spark, on_match, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    stored_df = make_skewed_facts(spark, 0, 200, "'delivery'")
    incoming_df = make_skewed_facts(
        spark, 100, 300, "array('created', 'delivery', 'done', null)[int(id % 4)]"
    )
    run_merge = partial(
        merge,
        stored_df,
        incoming_df,
        ORDER,
        on_match=on_match,
        run_time=DAY_2,
        last_id=200,
    )
    with caching() as cache:
        assert to_multiset(run_merge(keep=cache)) == to_multiset(run_merge())
