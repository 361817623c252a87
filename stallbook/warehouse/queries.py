"""Queries that run the load, or one of its steps, on a folder of source and star schema tables.

The folder is never modified. Each query writes a warehouse to ``location``, by default a new path
in the shared scratch folder, and returns rows read back from there.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.defaults import RUN_TIME
from stallbook.functions.periods import timestamp_literal
from stallbook.operators.joins import thin_out, with_digest
from stallbook.operators.merge import OnMatch
from stallbook.session import run_concurrently, new_scratch_path
from stallbook.sources.feeds import (
    EXTERNAL_FEED,
    FEEDS,
    STAGED_ORDERS,
    combine_feeds,
    read_feeds,
    read_staged,
)
from stallbook.sources.store import Store
from stallbook.sources.tables import STAGING_COLUMNS, Table
from stallbook.sources.unseen import add_unseen
from stallbook.warehouse.entities import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    ORDER,
    PRODUCT,
    Entity,
)
from stallbook.warehouse.load import LOAD_COUNTS, Warehouse, load_sources
from stallbook.warehouse.lookup import (
    REJECTED_ORDERS,
    UNMATCHED_ORDERS,
    match_orders,
    refused_orders,
)
from stallbook.warehouse.star import LOAD_TIMESTAMP_COLUMNS, Star


def denormalise_orders(star: Star) -> DataFrame:
    """Replace each fact's dimension ids with the dimension attributes, or nulls if unmatched.

    Product and craftsman attributes are joined once per distinct pair, not once per order. Only the
    customer's string columns are therefore shuffled with the facts, and only once.
    """
    offer_key = [PRODUCT.id, CRAFTSMAN.id]
    offers = star.with_orders(star[ORDER].select(*offer_key).distinct())
    offers = offers.orders_with(CRAFTSMAN, PRODUCT, how="left")
    offers = offers.withColumnsRenamed({name: f"offer_{name}" for name in offer_key})
    join_condition = [F.equal_null(name, f"offer_{name}") for name in offer_key]
    orders = star.orders_with(CUSTOMER, how="left").join(offers, join_condition, "left")
    id_cols = {dimension.id for dimension in DIMENSIONS}
    return orders.select(
        *(name for name in STAGING_COLUMNS if name not in id_cols),
        F.col(LOAD_TIMESTAMP_COLUMNS[ORDER]).alias("load_dttm"),
    )


def get_changed_values(before: Star, after: Star, run_time: datetime) -> DataFrame:
    """Return one row per value updated by the load at ``run_time``, with old and new as strings."""

    def compare_table(entity: Entity) -> DataFrame:
        new_df = after[entity].filter(F.col("load_dttm") == timestamp_literal(run_time))
        value_pairs = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"old.{name}").cast("string").alias("old_value"),
                F.col(f"new.{name}").cast("string").alias("new_value"),
            )
            for name in entity.values
        ]
        old_df = thin_out(before[entity], [entity.id], with_digest(new_df, [entity.id]))
        joined_df = old_df.alias("old").join(new_df.alias("new"), entity.id)
        return joined_df.select(
            F.lit(entity.table.name).alias("table_name"),
            F.col(entity.id).alias("row_id"),
            F.inline(F.array(*value_pairs)),
        )

    comparison_df = reduce(DataFrame.unionByName, map(compare_table, ENTITIES))
    return comparison_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def bootstrap_warehouse(
    spark: SparkSession,
    folder: str,
    location: str | None,
    entities: Sequence[Entity] = ENTITIES,
) -> Warehouse:
    """Create a warehouse, with no reports yet, from the star tables in ``folder``."""
    location = location or new_scratch_path(spark, "warehouse")
    return Warehouse.adopt(spark, location, folder, entities, reported=False)


def warehouse_load(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load all four sources into the given warehouse and return the denormalised facts."""
    before = bootstrap_warehouse(spark, folder, location)
    after = load_sources(
        spark, folder, before.store.location, RUN_TIME, OnMatch.RESTAMP
    )
    orders = denormalise_orders(after.star())
    return orders.select(before.known_id(ORDER).alias("prior_order_id"), "*")


def warehouse_initial_load(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build a warehouse from the four sources alone and return the denormalised facts."""
    location = location or new_scratch_path(spark, "warehouse")
    warehouse = load_sources(spark, folder, location, RUN_TIME)
    return denormalise_orders(warehouse.star()).drop("load_dttm")


def warehouse_load_successive(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the internal sources, then the external source, and return the denormalised facts.

    The second load writes only the rows that it inserts or advances, and the end result is the
    same as a single load of all four sources.
    """
    location = location or new_scratch_path(spark, "warehouse")
    internal_feeds = [feed for feed in FEEDS if feed is not EXTERNAL_FEED]
    load_sources(spark, folder, location, RUN_TIME, feeds=internal_feeds)
    next_day = RUN_TIME + timedelta(days=1)
    warehouse = load_sources(
        spark, folder, location, next_day, OnMatch.ADVANCE_ONLY, [EXTERNAL_FEED]
    )
    return denormalise_orders(warehouse.star())


def warehouse_load_changes_only(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the sources and return the changed values.

    Unchanged rows retain their load timestamps, which keeps incremental refreshes small.
    """
    before = bootstrap_warehouse(spark, folder, location)
    after = load_sources(
        spark, folder, before.store.location, RUN_TIME, OnMatch.CHANGES_ONLY
    )
    return get_changed_values(before.star(), after.star(), RUN_TIME)


def external_source_onboarding(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load only the external source into the given warehouse and return per-table row counts."""
    location = bootstrap_warehouse(spark, folder, location).store.location
    warehouse = load_sources(
        spark, folder, location, RUN_TIME, OnMatch.RESTAMP, [EXTERNAL_FEED]
    )
    return warehouse.load_log().select("table_name", *LOAD_COUNTS)


def _upsert(
    warehouse: Warehouse,
    entity: Entity,
    source_df: DataFrame,
    quarantines: dict[Table, DataFrame],
) -> DataFrame:
    """Upsert rows into one table and commit it together with the quarantined rows.

    Duplicates do not affect the merge result, so only the quarantined rows need deduplication.
    """
    quarantine_rows = partial(add_unseen, warehouse.store, distinct=True)
    prior_id = warehouse.known_id(entity).alias("prior_id")
    run_concurrently(
        warehouse.spark,
        partial(warehouse.upsert, entity, source_df, RUN_TIME, OnMatch.RESTAMP),
        *(partial(quarantine_rows, table, df) for table, df in quarantines.items()),
    )
    warehouse.store.publish()
    return warehouse.star([entity])[entity].select(prior_id, "*")


def _upsert_dimension(
    spark: SparkSession, folder: str, location: str | None, dimension: Entity
) -> DataFrame:
    orders = combine_feeds(read_feeds(spark, folder))
    warehouse = bootstrap_warehouse(spark, folder, location, [dimension])
    rejected_df = refused_orders(orders).distinct()
    return _upsert(warehouse, dimension, orders, {REJECTED_ORDERS: rejected_df})


def upsert_craftsman(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert staged rows by name and email, and return the craftsman dimension."""
    return _upsert_dimension(spark, folder, location, CRAFTSMAN)


def upsert_product(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert staged rows by name, description and price, and return the product dimension."""
    return _upsert_dimension(spark, folder, location, PRODUCT)


def upsert_customer(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert staged rows by name and email, and return the customer dimension."""
    return _upsert_dimension(spark, folder, location, CUSTOMER)


def _persist_staged(store: Store, staged: DataFrame) -> DataFrame:
    """Write the staged rows and read them back, so later steps do not repeat the source joins."""
    store.replace(STAGED_ORDERS, staged)
    return store.read(STAGED_ORDERS)


def upsert_order(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the staged orders that match the existing dimensions, and return the fact table."""
    staged = read_staged(spark, folder)
    warehouse = bootstrap_warehouse(spark, folder, location)
    orders = _persist_staged(warehouse.store, staged)
    candidates, unmatched_df = match_orders(
        warehouse.store, orders, warehouse.star(DIMENSIONS)
    )
    quarantines = {
        REJECTED_ORDERS: refused_orders(orders),
        UNMATCHED_ORDERS: unmatched_df,
    }
    facts = _upsert(warehouse, ORDER, candidates, quarantines)
    return facts.withColumnRenamed("prior_id", "prior_order_id")


def build_fact_candidates(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return staged orders with ids from the existing dimensions; quarantine unmatched orders."""
    dimensions = Star.read(spark, folder, DIMENSIONS)
    store = Store(spark, location or new_scratch_path(spark, "staging"))
    orders = _persist_staged(store, read_staged(spark, folder))
    candidates, unmatched_df = match_orders(store, orders, dimensions)
    store.replace(UNMATCHED_ORDERS, unmatched_df)
    store.publish()
    return candidates


def quarantine_staged_rows(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Quarantine staged rows with null key columns for repair, with all rejection reasons."""
    store = Store(spark, location or new_scratch_path(spark, "staging"))
    store.replace(REJECTED_ORDERS, refused_orders(read_staged(spark, folder)))
    return store.publish().read(REJECTED_ORDERS)
