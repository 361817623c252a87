"""Tests that matched but unchanged rows are counted with minimal data movement."""

from pyspark.sql import functions as F

from stallbook.sources.store import Store
from stallbook.sources.tables import Table
from tests.support import to_multiset

NOTES = Table(
    "notes",
    {"id": "bigint", "day": "date", "note": "string"},
    ("id",),
    ("id",),
    month_of="day",
)


def test_unchanged_rows_reach_write_stage_with_values_nulled(spark, location):
    df = spark.range(100).selectExpr(
        "id", "date '2024-03-01' day", "'a' note", "id < 2 altered"
    )
    store = Store(spark, location)
    metric_exprs = {"met": F.count("*"), "notes": F.count("note")}
    metrics = store.merge(NOTES, df, 100, F.col("altered"), **metric_exprs)
    assert [metrics[name] for name in ("met", "rows", "notes")] == [100, 2, 2]
    assert to_multiset(store.read(NOTES, [202403]), "id", "note") == {
        (0, "a"): 1,
        (1, "a"): 1,
    }


def test_change_condition_can_reference_value_columns(spark, location):
    df = spark.range(4).selectExpr(
        "id", "date '2024-03-01' day", "if(id > 0, 'a', null) note"
    )
    store = Store(spark, location)
    store.merge(NOTES, df, 100, F.isnull("note"))
    assert to_multiset(store.read(NOTES), "id") == {(0,): 1}
