"""Deduplicate customers that earlier loads inserted more than once."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.defaults import RUN_TIME
from stallbook.functions.keys import is_key_complete
from stallbook.functions.periods import timestamp_literal
from stallbook.operators.joins import lookup_join
from stallbook.session import run_concurrently
from stallbook.sources.tables import Table
from stallbook.warehouse.entities import CUSTOMER, ORDER
from stallbook.warehouse.load import BackdatedLoadError, Warehouse
from stallbook.warehouse.queries import bootstrap_warehouse

MERGED_CUSTOMERS = Table(
    "merged_customers", {"removed_id": "bigint", "kept_id": "bigint"}
)


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Map each duplicate customer id to the smallest id with the same name and email."""
    customer_keys = customers.filter(is_key_complete(CUSTOMER.key)).select(
        CUSTOMER.id, *CUSTOMER.key
    )
    duplicate_keys = (
        customer_keys.groupBy(*CUSTOMER.key)
        .agg(F.min(CUSTOMER.id).alias("kept_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        lookup_join(customer_keys, duplicate_keys, CUSTOMER.key)
        .filter(F.col(CUSTOMER.id) != F.col("kept_id"))
        .select(F.col(CUSTOMER.id).alias("removed_id"), "kept_id")
    )


def merge_duplicate_customers(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Remove duplicate customers and reassign their orders to the surviving row, in one commit.

    Reassigned orders get ``run_time`` as their load timestamp, which must be later than all existing
    ones, so the next refresh recomputes the surviving customer and drops the duplicates. Returns
    each ``removed_id`` with its ``kept_id``.
    """
    store = warehouse.finish_load().store
    customers = store.read(CUSTOMER.stored)
    removed_count = store.replace(
        MERGED_CUSTOMERS, find_duplicate_customers(customers)
    )["rows"]
    id_mapping = store.read(MERGED_CUSTOMERS)
    if removed_count:
        if run_time <= warehouse.latest_stamp:
            raise BackdatedLoadError(
                f"A repair needs a run time after {warehouse.latest_stamp}."
            )
        is_removed = F.col(CUSTOMER.id) == F.col("removed_id")
        orders = store.read(ORDER.stored).join(id_mapping, is_removed)
        orders = orders.withColumns(
            {CUSTOMER.id: F.col("kept_id"), "load_dttm": timestamp_literal(run_time)}
        )
        deduplicated_df = customers.join(id_mapping, is_removed, "left_anti")
        run_concurrently(
            warehouse.spark,
            partial(store.replace, CUSTOMER.stored, deduplicated_df),
            partial(
                store.merge, ORDER.stored, orders, warehouse.last_id(ORDER), F.lit(True)
            ),
        )
        warehouse.state["rows"][CUSTOMER.name] -= removed_count
        warehouse.record_stamp(run_time)
    store.publish()
    return id_mapping


def repair_duplicate_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Deduplicate customers; return reassigned order counts and each surviving id's new total."""
    warehouse = bootstrap_warehouse(spark, folder, location, [CUSTOMER, ORDER])

    def count_orders_per_customer(id_col: str, count_col: str) -> DataFrame:
        orders = warehouse.star([ORDER])[ORDER]
        return orders.groupBy(F.col(CUSTOMER.id).alias(id_col)).agg(
            F.count("*").alias(count_col)
        )

    before = count_orders_per_customer("removed_id", "moved_orders")
    id_mapping = merge_duplicate_customers(warehouse, RUN_TIME)
    after = count_orders_per_customer("kept_id", "orders_after")
    counts = lookup_join(
        id_mapping.join(before, "removed_id", "left"), after, ["kept_id"], "left"
    )
    return counts.select(
        "removed_id", "kept_id", "moved_orders", "orders_after"
    ).fillna(0)
