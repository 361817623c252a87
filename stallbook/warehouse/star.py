"""The four star schema tables as DataFrames, independent of how they are stored."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.periods import (
    completion_days,
    month_number,
    report_period,
    timestamp_literal,
)
from stallbook.operators.joins import build_id_bitmap, in_bitmap, thin_out, with_digest
from stallbook.session import caching, run_concurrently
from stallbook.sources.reader import read_tables
from stallbook.sources.store import RowFilter, Store
from stallbook.sources.tables import CUSTOMER_COLUMNS
from stallbook.warehouse.entities import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    ORDER,
    PRODUCT,
    Entity,
)

# Alias for each table's load_dttm, so that the columns stay unambiguous after a join.
LOAD_TIMESTAMP_COLUMNS = {
    ORDER: "order_load_dttm",
    CRAFTSMAN: "craftsman_load_dttm",
    CUSTOMER: "customers_load_dttm",
    PRODUCT: "products_load_dttm",
}

# Warehouse state key that holds the version to read while a load is incomplete.
COMMITTED_VERSION = "settled_version"


def get_committed_snapshot(store: Store) -> Store:
    """Return a snapshot of ``store`` that excludes partial writes from an incomplete load."""
    if COMMITTED_VERSION in store.state:
        return Store(store.spark, store.location, store.state[COMMITTED_VERSION])
    return store


@dataclass(frozen=True)
class Star:
    """The order fact table and its dimensions; ``star[CUSTOMER]`` is the customer dimension."""

    tables: Mapping[Entity, DataFrame]
    # Set within joined_once: the report columns of orders that match all three dimensions.
    joined: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, entities: Sequence[Entity] = ENTITIES
    ) -> "Star":
        """Read the given tables from a warehouse store or a directory of Parquet tables.

        Raises if a table is missing, since treating it as empty would produce an empty report.
        """
        store = Store(spark, path)
        if not store.version:
            return cls.from_files(spark, path, entities)
        store = get_committed_snapshot(store)
        if missing := [
            entity.table.name for entity in entities if not store.holds(entity.stored)
        ]:
            raise FileNotFoundError(f"{path} holds no {', '.join(missing)}")
        return cls.from_store(store, entities)

    @classmethod
    def from_files(
        cls, spark: SparkSession, path: str, entities: Sequence[Entity]
    ) -> "Star":
        """Read plain Parquet tables, validating each against its declared schema."""
        return cls(
            dict(zip(entities, read_tables(spark, path, *(e.table for e in entities))))
        )

    @classmethod
    def from_store(cls, store: Store, entities: Sequence[Entity] = ENTITIES) -> "Star":
        """Read the tables from a warehouse store as of its latest completed load."""
        store = get_committed_snapshot(store)
        return cls(
            {
                entity: store.read(entity.stored).drop(*entity.notes)
                for entity in entities
            }
        )

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self.tables[entity]

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self[ORDER].sparkSession

    def as_of(self, timestamp: datetime | None) -> "Star":
        """Keep only the rows loaded at or before ``timestamp``, or all rows if it is ``None``."""
        if timestamp is None:
            return self
        is_visible = F.col("load_dttm") <= timestamp_literal(timestamp)
        return Star(
            {entity: df.filter(is_visible) for entity, df in self.tables.items()}
        )

    def with_orders(self, orders: DataFrame) -> "Star":
        """Return a star with the same dimensions and ``orders`` as its fact table."""
        return Star({**self.tables, ORDER: orders})

    def around(self, orders: DataFrame) -> "Star":
        """Return a star for a few ``orders``, pruning dimensions to roughly the referenced rows."""
        pruned = {
            d: thin_out(self[d], [d.id], with_digest(orders, [d.id]))
            for d in DIMENSIONS
        }
        return Star({**pruned, ORDER: orders})

    def narrowed_to(self, dimension: Entity, id_filter: RowFilter) -> "Star":
        """Keep only the ``dimension`` rows whose id passes ``id_filter``, and only their orders."""
        tables = {**self.tables, **{e: id_filter(self[e]) for e in (dimension, ORDER)}}
        return Star(tables, None if self.joined is None else id_filter(self.joined))

    def stamped(self, entity: Entity) -> DataFrame:
        """Return one table with ``load_dttm`` renamed as in :data:`LOAD_TIMESTAMP_COLUMNS`."""
        return self[entity].withColumnRenamed(
            "load_dttm", LOAD_TIMESTAMP_COLUMNS[entity]
        )

    def orders_with(self, *dimensions: Entity, how: str = "inner") -> DataFrame:
        """Join the orders to the given dimensions.

        The default inner join drops orders with no match in a dimension. Dimension ids are unique,
        so the joins do not fan out. Spark prunes the columns that the caller does not use,
        broadcasts small dimensions, and otherwise splits skewed partitions.
        """
        orders = self.stamped(ORDER)
        for dimension in dimensions:
            orders = orders.join(self.stamped(dimension), dimension.id, how)
        return orders

    def orders_by(self, group_dimension: Entity) -> DataFrame:
        """Return the columns that reports aggregate, for orders matching the other two dimensions.

        The caller should join ``group_dimension`` after aggregating, when even its most frequent
        key has been reduced to one row per month.
        """
        orders = self.orders_with(*(d for d in DIMENSIONS if d is not group_dimension))
        return _select_report_columns(orders, "product_type", "product_price")

    @contextmanager
    def joined_once(self) -> Iterator["Star"]:
        """Yield the star with its ``joined`` orders cached for all reports in the ``with`` block.

        Customers and craftsmen only need an existence check, which uses bitmaps of their ids,
        so the fact table is shuffled only for the product join.
        """
        if self.joined is not None:
            yield self
            return
        with caching() as cache:
            dimensions = (CUSTOMER, CRAFTSMAN)
            bitmaps = [cache(build_id_bitmap(self[d], d.id)) for d in dimensions]
            word_counts = run_concurrently(
                self.spark, *(bitmap.count for bitmap in bitmaps)
            )
            orders = _select_report_columns(self[ORDER], PRODUCT.id, "load_dttm")
            for dimension, bitmap, word_count in zip(dimensions, bitmaps, word_counts):
                orders = in_bitmap(orders, dimension.id, bitmap, word_count)
            products = self[PRODUCT].select(PRODUCT.id, "product_type", "product_price")
            joined = cache(orders.join(products, PRODUCT.id))
            # Materialise the cache now, or concurrent reports would each compute the join.
            joined.count()
            yield Star(self.tables, joined)

    def flatten(self, how: str = "inner") -> DataFrame:
        """Join orders to all three dimensions and add the report month and days to completion."""
        return self.orders_with(CRAFTSMAN, CUSTOMER, PRODUCT, how=how).withColumns(
            {"diff_order_date": completion_days(), "report_period": report_period()}
        )


def _select_report_columns(orders: DataFrame, *extra_columns: str) -> DataFrame:
    return orders.select(
        "customer_id",
        "craftsman_id",
        month_number().alias("month"),
        completion_days().alias("days"),
        "order_status",
        *extra_columns,
    )


def read_dimension(spark: SparkSession, path: str, dimension: Entity) -> DataFrame:
    """Read one dimension table from the warehouse at ``path``."""
    return Star.read(spark, path, [dimension])[dimension]


def read_orders(
    spark: SparkSession, path: str, *dimensions: Entity, how: str = "inner"
) -> DataFrame:
    """Read the orders at ``path`` joined to ``dimensions``, without opening any other table."""
    return Star.read(spark, path, (ORDER, *dimensions)).orders_with(
        *dimensions, how=how
    )


def order_star(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per order with customer, craftsman, product, month and days to completion."""
    orders = Star.read(spark, path).flatten()
    return orders.select(
        "order_id",
        *CUSTOMER_COLUMNS,
        "craftsman_id",
        "craftsman_name",
        "product_id",
        "product_name",
        "product_price",
        "product_type",
        "diff_order_date",
        "order_status",
        "report_period",
    )
