"""Tests that reports refreshed together share a single fact table join."""

from stallbook.operators import joins
from stallbook.warehouse.load import Warehouse
from tests.support import to_multiset


def test_id_filter_broadcasts_exact_bitmap_above_row_limit(
    spark, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    bigint_bounds = [-(2**63), 2**63 - 1]
    expected_ids = [*range(-2_000, 2_000, 3), *bigint_bounds]
    ids_df, input_df = (
        spark.createDataFrame([(n,) for n in (*ids, None)], "id bigint")
        for ids in (expected_ids, [*range(-3_000, 3_000), *bigint_bounds])
    )
    filtered_df = joins.build_id_filter(ids_df, "id", len(expected_ids) + 1)(input_df)
    filtered_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert to_multiset(filtered_df) == {(n,): 1 for n in expected_ids}
