"""Streaming ingestion of deduplicated source orders into staging.

Rows can arrive arbitrarily late, so streaming state could never be evicted, and it would put all
rows for a key in one partition. Ingested rows are therefore persisted in tables, and each
micro-batch is matched against them with batch joins, where Spark can split skewed keys.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.keys import is_key_complete
from stallbook.operators.joins import sieve
from stallbook.session import run_concurrently, new_scratch_path
from stallbook.sources.feeds import EXTERNAL_FEED, STAGED_ORDERS, TWO_TABLE_FEED
from stallbook.sources.reader import read_table
from stallbook.sources.store import Store
from stallbook.sources.tables import EXT_CUSTOMERS, EXT_ORDERS, SRC2_OFFERS, SRC2_ORDERS
from stallbook.sources.unseen import add_unseen
from stallbook.streaming.runner import Inbox, Pace, rows_of


def start_external_intake(
    spark: SparkSession, sources: str, location: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream staging the acquired site's orders, joined to customers and deduplicated."""

    def stage_batch(batch: DataFrame, store: Store) -> None:
        source_dfs = {
            EXT_ORDERS: batch,
            EXT_CUSTOMERS: read_table(spark, sources, EXT_CUSTOMERS),
        }
        add_unseen(
            store,
            STAGED_ORDERS,
            EXTERNAL_FEED.normalise(source_dfs, keep_repeats=False),
        )
        store.publish()

    inbox = Inbox(spark, sources, [EXT_ORDERS], pace)
    return inbox.start(inbox.arrivals(), location, stage_batch)


def start_two_table_intake(
    spark: SparkSession, sources: str, location: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream staging each distinct order-offer pair, whichever side arrives first.

    Each micro-batch joins new orders to all offers, and new offers to existing orders. Both sides
    are deduplicated, so no pair is emitted twice.
    """
    join_key = TWO_TABLE_FEED.lookups[0].key

    def stage_batch(batch: DataFrame, store: Store) -> None:
        existing_orders = store.read(SRC2_ORDERS)
        order_count, offer_count = run_concurrently(
            spark,
            partial(add_unseen, store, SRC2_ORDERS, rows_of(batch, SRC2_ORDERS)),
            partial(add_unseen, store, SRC2_OFFERS, rows_of(batch, SRC2_OFFERS)),
        )
        new_orders, new_offers = map(store.read_last_write, (SRC2_ORDERS, SRC2_OFFERS))
        all_offers = sieve(store.read(SRC2_OFFERS), new_orders, join_key, order_count)
        existing_orders = sieve(existing_orders, new_offers, join_key, offer_count)
        new_order_matches = TWO_TABLE_FEED.normalise(
            {SRC2_ORDERS: new_orders, SRC2_OFFERS: all_offers}
        )
        new_offer_matches = TWO_TABLE_FEED.normalise(
            {SRC2_ORDERS: existing_orders, SRC2_OFFERS: new_offers}
        )
        store.add(STAGED_ORDERS, new_order_matches.unionByName(new_offer_matches))
        store.publish()

    inbox = Inbox(spark, sources, TWO_TABLE_FEED.tables, pace)
    return inbox.start(
        inbox.arrivals().filter(is_key_complete(join_key)), location, stage_batch
    )


def stream_external_source(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Ingest the acquired site's available files and return all staged rows."""
    location = location or new_scratch_path(spark, "external-intake")
    start_external_intake(spark, folder, location).awaitTermination()
    return Store(spark, location).read(STAGED_ORDERS)


def stream_two_table_source(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Join the available orders and offers and return all staged rows."""
    location = location or new_scratch_path(spark, "two-table-intake")
    start_two_table_intake(spark, folder, location).awaitTermination()
    return Store(spark, location).read(STAGED_ORDERS)
