"""The four order feeds and their normalisation to the common 19-column staging schema.

A feed is an order table plus the lookup tables that enrich it. To onboard another site, declare
its tables and add a :class:`Feed` to :data:`FEEDS`; loads, streams and audits then pick it up.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import (
    DIGEST_COLUMN,
    flag_bloom_matches,
    thin_out,
    with_digest,
)
from stallbook.session import new_scratch_path
from stallbook.sources import tables
from stallbook.sources.reader import read_tables
from stallbook.sources.store import Store
from stallbook.sources.tables import STAGING_COLUMNS, Table

STAGED_ORDERS = Table("staged_orders", STAGING_COLUMNS)


@dataclass(frozen=True)
class Lookup:
    """A lookup table that enriches orders. If ``optional``, a left join keeps unmatched orders."""

    table: Table
    key: tuple[str, ...]
    optional: bool = False


@dataclass(frozen=True)
class Feed:
    """The order table and lookup tables of one source."""

    name: str
    orders: Table
    lookups: tuple[Lookup, ...] = ()

    @property
    def tables(self) -> list[Table]:
        """The order table, followed by the lookup tables."""
        return [self.orders, *(lookup.table for lookup in self.lookups)]

    def normalise(
        self, data: Mapping[Table, DataFrame], keep_repeats: bool = True
    ) -> DataFrame:
        """Return the feed's orders in the staging schema, one row per combination of join matches.

        If ``keep_repeats`` is false, lookups are deduplicated before the join. Callers that
        deduplicate afterwards should use this to avoid join fan-out from duplicates on both sides.
        """
        orders = data[self.orders]
        required = {
            *STAGING_COLUMNS,
            *(name for lookup in self.lookups for name in lookup.key),
        }
        for lookup in self.lookups:
            lookup_df = data[lookup.table]
            if not keep_repeats:
                lookup_df = lookup_df.select(
                    *(name for name in lookup_df.columns if name in required)
                ).distinct()
            orders = orders.join(
                lookup_df, list(lookup.key), "left" if lookup.optional else "inner"
            )
        return orders.selectExpr(*STAGING_COLUMNS)


WIDE_FEED = Feed("source1", tables.SRC1_WIDE)
TWO_TABLE_FEED = Feed(
    "source2",
    tables.SRC2_ORDERS,
    (Lookup(tables.SRC2_OFFERS, ("product_id", "craftsman_id")),),
)
THREE_TABLE_FEED = Feed(
    "source3",
    tables.SRC3_ORDERS,
    (
        Lookup(tables.SRC3_CRAFTSMEN, ("craftsman_id",)),
        Lookup(tables.SRC3_CUSTOMERS, ("customer_id",)),
    ),
)
EXTERNAL_FEED = Feed(
    "external",
    tables.EXT_ORDERS,
    (Lookup(tables.EXT_CUSTOMERS, ("customer_id",), optional=True),),
)

# An order that appears in several feeds is attributed to the first one listed.
FEEDS = (WIDE_FEED, TWO_TABLE_FEED, THREE_TABLE_FEED, EXTERNAL_FEED)


def read_feeds(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Table, DataFrame]:
    """Read all tables of ``feeds``, validating each against its declared schema."""
    feed_tables = [table for feed in feeds for table in feed.tables]
    return dict(zip(feed_tables, read_tables(spark, folder, *feed_tables)))


def combine_feeds(
    data: Mapping[Table, DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Union the orders of all ``feeds``, tagged with ``source_name``, without deduplicating."""
    normalised = (
        feed.normalise(data, keep_repeats=False).withColumn(
            "source_name", F.lit(feed.name)
        )
        for feed in feeds
    )
    return reduce(DataFrame.unionByName, normalised)


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Drop duplicates from combined feeds. Rows that differ in any staging column are kept."""
    return orders.selectExpr(*STAGING_COLUMNS).distinct()


def combine_incremental_feeds(
    data: Mapping[Table, DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Run :func:`combine_feeds` on a small batch, pre-filtering lookups to reduce the shuffle."""

    def prefilter_and_normalise(feed: Feed) -> DataFrame:
        orders = data[feed.orders]
        filtered_data = dict(data)
        for lookup in feed.lookups:
            if set(lookup.key) <= set(orders.columns):
                key_digests = with_digest(orders, lookup.key)
                filtered_data[lookup.table] = thin_out(
                    data[lookup.table], lookup.key, key_digests
                )
        return combine_feeds(filtered_data, [feed])

    return reduce(DataFrame.unionByName, map(prefilter_and_normalise, feeds))


def stage_feeds(
    data: Mapping[Table, DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Combine ``feeds``, applying :func:`deduplicate_orders` only to candidate duplicates.

    Duplicate staged rows come from orders that match on the columns common to all order tables.
    Digests of those columns are therefore counted first, and orders with a unique digest only
    need their lookup joins, not a full-row comparison.
    """
    order_tables = [feed.orders for feed in feeds]
    common_columns = [
        name
        for name in STAGING_COLUMNS
        if all(name in table.columns for table in order_tables)
    ]
    digests = (
        with_digest(data[table], common_columns).select(DIGEST_COLUMN)
        for table in order_tables
    )
    duplicate_digests = (
        reduce(DataFrame.union, digests)
        .groupBy(DIGEST_COLUMN)
        .count()
        .filter(F.col("count") > 1)
    )
    flagged = {
        table: flag_bloom_matches(
            data[table], common_columns, duplicate_digests, "repeats"
        )
        for table in order_tables
    }

    def combine_where(condition: str) -> DataFrame:
        filtered = {table: df.filter(condition) for table, df in flagged.items()}
        return combine_feeds({**data, **filtered}, feeds).selectExpr(*STAGING_COLUMNS)

    return combine_where("not repeats").unionByName(
        deduplicate_orders(combine_where("repeats"))
    )


def read_staged(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read the source tables in ``folder`` and return deduplicated orders in the staging schema."""
    return stage_feeds(read_feeds(spark, folder, feeds), feeds)


def normalise_wide_source(spark: SparkSession, folder: str) -> DataFrame:
    """Map the source with one wide row per order to the staging schema."""
    return WIDE_FEED.normalise(read_feeds(spark, folder, [WIDE_FEED]))


def normalise_two_table_source(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders to offers on product and craftsman, dropping unmatched orders."""
    return TWO_TABLE_FEED.normalise(read_feeds(spark, folder, [TWO_TABLE_FEED]))


def normalise_three_table_source(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders to craftsmen and customers, dropping orders that lack either."""
    return THREE_TABLE_FEED.normalise(read_feeds(spark, folder, [THREE_TABLE_FEED]))


def normalise_external_source(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the acquired site's orders to its customers, keeping unmatched orders."""
    return EXTERNAL_FEED.normalise(read_feeds(spark, folder, [EXTERNAL_FEED]))


def stage_sources(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the deduplicated orders of all four sources."""
    store = Store(spark, location or new_scratch_path(spark, "staging"))
    store.replace(STAGED_ORDERS, read_staged(spark, folder))
    return store.publish().read(STAGED_ORDERS)
