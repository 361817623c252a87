"""Checks for staged rows that share a key, of which the load keeps only one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import is_key_complete
from stallbook.session import materialise
from stallbook.sources.feeds import (
    combine_feeds,
    read_feeds,
    read_staged,
    deduplicate_orders,
)
from stallbook.warehouse.entities import DIMENSIONS, STAGED_ORDER_KEY, Entity

_KEY_COLUMNS = ("dimension", "key_name", "key_detail", "key_price")


def _build_dimension_struct(dimension: Entity) -> Column:
    """Map key and values to a schema shared by all three dimensions. Only products have a price."""
    name_col, detail_col, *price_cols = dimension.key
    text_col, *date_cols = dimension.values
    return F.struct(
        F.lit(dimension.name).alias("dimension"),
        F.col(name_col).alias("key_name"),
        F.col(detail_col).alias("key_detail"),
        (F.col(*price_cols) if price_cols else F.lit(None).cast("bigint")).alias(
            "key_price"
        ),
        F.col(text_col).alias("text"),
        (F.col(*date_cols) if date_cols else F.lit(None).cast("date")).alias("day"),
        is_key_complete(dimension.key).alias("complete"),
    )


def find_dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return natural keys with conflicting addresses, birthdays or categories in the sources."""
    return (
        read_staged(spark, folder)
        .select(F.inline(F.array(*map(_build_dimension_struct, DIMENSIONS))))
        .filter("complete")
        .groupBy(*_KEY_COLUMNS, "text", "day")
        .count()
        .groupBy(*_KEY_COLUMNS)
        .agg(F.count("*").alias("variants"), F.sum("count").alias("staged_rows"))
        .filter(F.col("variants") > 1)
    )


def find_order_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return order keys that have more than one staged row.

    Multiple ``states`` of one source order mean it was re-sent. Multiple ``source_orders`` are
    distinct purchases that the load will merge into one fact row.
    """
    hashed_orders = (
        combine_feeds(read_feeds(spark, folder))
        .filter(is_key_complete(STAGED_ORDER_KEY))
        .withColumn("key_hash", F.xxhash64(*STAGED_ORDER_KEY))
    )
    # Duplicate keys are rare. Find their hashes first so that only the matching wide rows go
    # through the distinct counts, where grouping by the full key resolves any hash collisions.
    duplicate_hashes = (
        hashed_orders.groupBy("key_hash").count().filter(F.col("count") > 1)
    )
    # Materialise the hashes so that Spark knows their size before it starts shuffling wide rows.
    duplicate_hashes = materialise(duplicate_hashes.select("key_hash"))
    return (
        deduplicate_orders(
            hashed_orders.join(duplicate_hashes, "key_hash", "left_semi")
        )
        .groupBy(*STAGED_ORDER_KEY)
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("order_id").alias("source_orders"),
            F.count_distinct(F.struct("order_status", "order_completion_date")).alias(
                "states"
            ),
        )
        .filter(F.col("staged_rows") > 1)
    )
