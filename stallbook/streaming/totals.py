"""Streaming aggregations for order status and daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.money import commission, price_or_zero
from stallbook.functions.status import is_done, order_state
from stallbook.session import new_scratch_path
from stallbook.sources.reader import read_table
from stallbook.sources.store import Store
from stallbook.sources.tables import D_PRODUCT, F_ORDER, SRC1_WIDE, Table
from stallbook.streaming.runner import Inbox, Pace, add_to

STATUSES_SEEN = Table(
    "statuses_seen",
    {
        "order_id": "bigint",
        "order_status": "string",
        "order_completion_date": "date",
        "rows_seen": "bigint",
    },
    key=("order_id", "order_status"),
)
DAILY_SALES = Table(
    "daily_sales",
    {
        "order_created_date": "date",
        "product_type": "string",
        "count_order": "bigint",
        "count_order_done": "bigint",
        "sales_money": "bigint",
        "platform_money": "decimal(25,2)",
    },
)


def start_order_tracking(
    spark: SparkSession, sources: str, location: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Track the wide source's orders; read the result with :func:`get_latest_order_statuses`.

    The state is a count and a date per order and status. It is fixed-width and partially aggregated
    before the shuffle, however often an order is resent. Each batch writes only updated rows.
    """
    inbox = Inbox(spark, sources, [SRC1_WIDE], pace)
    status_counts = (
        inbox.arrivals()
        .filter(F.col("order_id").isNotNull())
        .groupBy(*STATUSES_SEEN.key)
        .agg(
            F.max("order_completion_date").alias("order_completion_date"),
            F.count("*").alias("rows_seen"),
        )
    )
    return inbox.start(
        status_counts, location, add_to(STATUSES_SEEN), output_mode="update"
    )


def get_latest_order_statuses(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's most advanced state, with counts of rows and distinct statuses seen."""
    latest_state = F.max(order_state())
    orders = Store(spark, location).read(STATUSES_SEEN).groupBy("order_id")
    return orders.agg(
        latest_state["order_status"].alias("order_status"),
        latest_state["order_completion_date"].alias("order_completion_date"),
        F.sum("rows_seen").alias("rows_seen"),
        F.count("order_status").alias("statuses_seen"),
    )


def start_daily_sales(
    spark: SparkSession, folder: str, location: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that incrementally aggregates order facts by creation date and category.

    The stored totals have one row per day and category, so they serve as the stream's only state.
    """

    def update_totals(batch: DataFrame, store: Store) -> None:
        measures = {
            "count_order": F.lit(1),
            "count_order_done": F.when(is_done(), 1).otherwise(0),
            "sales_money": price_or_zero(),
        }
        columns = ["order_created_date", "product_type", *measures]
        totals = (
            batch.filter(F.col("order_created_date").isNotNull())
            .join(read_table(spark, folder, D_PRODUCT), "product_id")
            .withColumns(measures)
            .select(*columns)
            .unionByName(store.read(DAILY_SALES).select(*columns))
            .groupBy("order_created_date", "product_type")
            .agg(*(F.sum(name).alias(name) for name in measures))
            .withColumn("platform_money", commission(F.col("sales_money")))
        )
        store.replace(DAILY_SALES, totals)
        store.publish()

    inbox = Inbox(spark, folder, [F_ORDER], pace)
    return inbox.start(inbox.arrivals(), location, update_totals)


def stream_order_status(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Process the wide source's available rows and return the current state of every order."""
    location = location or new_scratch_path(spark, "order-status")
    start_order_tracking(spark, folder, location).awaitTermination()
    return get_latest_order_statuses(spark, location)


def stream_daily_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Process available facts and return order counts, sales and commission by day and category."""
    location = location or new_scratch_path(spark, "daily-sales")
    start_daily_sales(spark, folder, location).awaitTermination()
    return Store(spark, location).read(DAILY_SALES)
