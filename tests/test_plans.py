"""Tests for the physical plan properties that large-scale runs depend on."""

import contextlib
import io
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from stallbook.analytics.sketches import approx_heavy_keys
from stallbook.operators import joins
from stallbook.operators.joins import build_id_filter, lookup_join, sieve
from stallbook.operators.merge import OnMatch, merge
from stallbook.operators.ordered import top_k
from stallbook.quality.sources import source_column_profile
from stallbook.sources import tables
from stallbook.sources.feeds import read_staged
from stallbook.warehouse.entities import ORDER, RECEIVED
from stallbook.warehouse.load import Warehouse
from tests.rows import DAY_1, DAY_2, DAY_3, make_source_order, make_staged_df


def get_query_plan(df) -> str:
    """Return the current physical plan, or the final plan if an action has run on ``df``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def skewed_facts(spark):
    """Return facts where a third of the rows share one natural key."""
    return spark.range(60_000, numPartitions=16).selectExpr(
        "id as order_id",
        "if(id % 3 = 0, 0, id) as product_id",
        "product_id as craftsman_id",
        "product_id as customer_id",
        "date_add(date '2024-01-01', cast(product_id % 300 as int)) as order_created_date",
        "cast(null as date) as order_completion_date",
        "'created' as order_status",
        "timestamp_ntz '2024-01-01' as load_dttm",
    )


def max_partition_rows(df) -> int:
    """Return the largest partition's row count, evaluating every column as a write would."""
    by_partition = df.groupBy(F.spark_partition_id())
    sizes_df = by_partition.agg(F.count("*").alias("rows"), F.max(F.hash(*df.columns)))
    return max(row["rows"] for row in sizes_df.collect())


def test_lookup_join_on_aggregated_table_splits_skewed_key(skewed_facts):
    lookup_df = skewed_facts.groupBy("customer_id").agg(
        F.max("order_id").alias("latest")
    )
    plain_join_df = skewed_facts.join(lookup_df, "customer_id")
    lookup_join_df = lookup_join(skewed_facts, lookup_df, ["customer_id"])
    assert max_partition_rows(plain_join_df) >= 20_000
    assert max_partition_rows(lookup_join_df) < 6_000


def test_merge_splits_natural_key_skewed_on_both_sides(skewed_facts):
    skewed_facts = skewed_facts.withColumn(RECEIVED, F.lit(True))
    incoming_df = skewed_facts.withColumn("order_status", F.lit("done"))
    merged_df = merge(
        skewed_facts,
        incoming_df,
        ORDER,
        on_match=OnMatch.RESTAMP,
        run_time=DAY_1,
        last_id=60_000,
    )
    assert merged_df.filter("order_status = 'done'").count() == 60_000
    assert max_partition_rows(merged_df) < 6_000


def test_sketches_are_partially_merged_before_final_merge(spark, small_sample):
    for query, table_count in ((approx_heavy_keys, 1), (source_column_profile, 8)):
        plan = get_query_plan(query(spark, small_sample))
        assert plan.count("Exchange hashpartitioning(_lane") == table_count


def test_prefilter_avoids_shuffle_and_is_skipped_above_broadcast_limit(skewed_facts):
    keys_df = skewed_facts.filter("order_id in (1, 2)")
    filtered_df = sieve(skewed_facts, keys_df, ORDER.key, counted=2)
    assert (
        "SortMergeJoin" not in get_query_plan(filtered_df) and filtered_df.count() == 2
    )
    assert (
        sieve(skewed_facts, keys_df, ORDER.key, joins.BROADCAST_ROWS + 1)
        is skewed_facts
    )


def test_fact_reads_prune_month_partitions(spark, location):
    rows = [
        make_source_order(month, created=date(2024, month, 1)) for month in (1, 2, 3)
    ]
    warehouse = Warehouse.open(spark, location).load(
        make_staged_df(spark, *rows), DAY_1
    )
    february_df = warehouse.store.read(ORDER.stored, months=[202402])
    assert re.search(r"PartitionFilters: \[[^]]*202402", get_query_plan(february_df))
    assert february_df.count() == 1


def test_reads_join_only_month_partitions_with_replaced_facts(spark, location):
    rows = [
        make_source_order(month, created=date(2024, month, 1)) for month in range(1, 13)
    ]
    warehouse = Warehouse.open(spark, location).load(
        make_staged_df(spark, *rows), DAY_1
    )
    initial_files = set(warehouse.star()[ORDER].inputFiles())
    assert "Join" not in get_query_plan(
        warehouse.load(make_staged_df(spark, make_source_order(13)), DAY_2).star()[
            ORDER
        ]
    )

    orders_df = warehouse.load(
        make_staged_df(spark, rows[2] | {"order_status": "done"}), DAY_3
    ).star()[ORDER]
    shuffled_scan_pattern = (
        r"Exchange.*\n(?:.*\n)*?.*PartitionFilters: (.*), ReadSchema"
    )
    shuffled_scans = re.findall(shuffled_scan_pattern, get_query_plan(orders_df))
    assert all(
        "= 202403" in scan or "LessThanOrEqual(order_id" in scan
        for scan in shuffled_scans
    )
    assert shuffled_scans and "NOT" not in "".join(shuffled_scans)
    assert initial_files < set(orders_df.inputFiles()) and orders_df.count() == 13


def test_top_k_applies_partial_limit_before_shuffle(skewed_facts):
    plan = get_query_plan(
        top_k(skewed_facts, ["customer_id"], ["order_id"], 10, "rank")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
