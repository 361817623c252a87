"""Approximate distinct buyer counts and heavy hitters, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import is_key_complete
from stallbook.functions.periods import month_number, format_month_number
from stallbook.operators.lanes import group_by_bucket
from stallbook.session import new_scratch_path
from stallbook.sources.store import Store
from stallbook.sources.tables import Table
from stallbook.warehouse.entities import DIMENSIONS, PRODUCT
from stallbook.warehouse.star import read_orders

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
BUYER_SKETCH_PRECISION = 14
BUYER_SKETCHES = Table(
    "buyer_sketches",
    {
        "product_type": "string",
        "month": "int",
        "count_order": "bigint",
        "sketch": "binary",
    },
)

# Enough counters to keep each key's count error below 0.05% of the total row count.
KEY_COUNTERS = 4096
# Halfway between the 1% that must be reported and the 0.5% that must not.
HEAVY_HITTER_THRESHOLD = 0.0075


def build_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Count orders and build a HyperLogLog sketch of buyers per category and month."""
    return (
        orders.filter(is_key_complete(["product_type", "order_created_date"]))
        .groupBy("product_type", month_number().alias("month"))
        .agg(
            F.count("*").alias("count_order"),
            F.hll_sketch_agg("customer_id", BUYER_SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_buyer_reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct buyers per month and over the trailing ``months``, using only sketches."""
    is_current_month = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(months)))))
        .withColumn("month", F.col("month") + F.col("age"))
        .groupBy("product_type", "month")
        .agg(
            format_month_number().alias("report_period"),
            F.max(F.when(is_current_month, F.col("count_order"))).alias("count_order"),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("sketch"))).alias(
                "buyers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"buyers_{months}_months"
            ),
        )
        .filter(F.col("count_order").isNotNull())
        .drop("month")
    )


def approx_buyer_reach(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Write the monthly buyer sketches and estimate each category's reach from them."""
    store = Store(spark, store_path or new_scratch_path(spark, "buyer-sketches"))
    store.replace(
        BUYER_SKETCHES, build_buyer_sketches(read_orders(spark, folder, PRODUCT))
    )
    return estimate_buyer_reach(store.publish().read(BUYER_SKETCHES))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: customers, craftsmen and products with about 1% or more of all orders.

    A single pass builds three frequent-item sketches per task, which are merged in two stages.
    Only the sketches are shuffled, not the keys.
    """
    max_keys = int(1 / HEAVY_HITTER_THRESHOLD) + 1
    sketch_exprs = (
        f"approx_top_k_accumulate({d.id}, {KEY_COUNTERS}) as {d.name}"
        for d in DIMENSIONS
    )
    merge_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {KEY_COUNTERS}), {max_keys}) as keys"
    return (
        group_by_bucket(read_orders(spark, folder))
        .agg(F.count("*").alias("orders"), *map(F.expr, sketch_exprs))
        .unpivot(
            "orders", [dimension.name for dimension in DIMENSIONS], "key_kind", "sketch"
        )
        .groupBy("key_kind")
        .agg(F.sum("orders").alias("total_orders"), F.expr(merge_expr))
        .select(
            "key_kind",
            F.inline("keys").alias("key_id", "estimated_orders"),
            "total_orders",
        )
        .filter(
            F.col("estimated_orders") >= HEAVY_HITTER_THRESHOLD * F.col("total_orders")
        )
    )
