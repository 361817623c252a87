"""Expose stored tables as SQL views for analysts and their tools."""

from pyspark.sql import SparkSession

from stallbook.analytics.sketches import BUYER_SKETCHES
from stallbook.reports.customer import CUSTOMER_REPORT, REFUSED_MONTHS
from stallbook.reports.sales import CRAFTSMAN_REPORT, MARKETPLACE_REPORT
from stallbook.sources.feeds import STAGED_ORDERS
from stallbook.sources.store import Store
from stallbook.streaming.totals import DAILY_SALES, STATUSES_SEEN
from stallbook.warehouse.entities import ENTITIES
from stallbook.warehouse.lookup import REJECTED_ORDERS, UNMATCHED_ORDERS
from stallbook.warehouse.repair import MERGED_CUSTOMERS
from stallbook.warehouse.star import get_committed_snapshot

# Tables published for downstream consumers. Excludes internal state that jobs keep between runs.
PUBLISHED_TABLES = (
    STAGED_ORDERS,
    REJECTED_ORDERS,
    UNMATCHED_ORDERS,
    *(entity.stored for entity in ENTITIES),
    MERGED_CUSTOMERS,
    CUSTOMER_REPORT,
    REFUSED_MONTHS,
    CRAFTSMAN_REPORT,
    MARKETPLACE_REPORT,
    DAILY_SALES,
    STATUSES_SEEN,
    BUYER_SKETCHES,
)


def create_views(
    spark: SparkSession, location: str, version: int | None = None
) -> list[str]:
    """Register each published table at ``location`` as a temporary view and return the names.

    Views are named after their tables and pinned to one version (the latest by default), so later
    commits do not affect them.
    """
    store = get_committed_snapshot(Store.existing(spark, location, version))
    tables = [table for table in PUBLISHED_TABLES if store.holds(table)]
    for table in tables:
        store.read(table).createOrReplaceTempView(table.name)
    return [table.name for table in tables]
