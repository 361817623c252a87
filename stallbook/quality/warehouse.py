"""Warehouse integrity checks and reconciliation against the sources and the customer report."""

from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.defaults import LAST_REFRESH
from stallbook.functions.keys import is_key_complete
from stallbook.functions.periods import (
    completion_days,
    month_number,
    format_month_number,
)
from stallbook.functions.status import STATUSES, is_done, order_state
from stallbook.reports.customer import CustomerReport
from stallbook.session import new_scratch_path
from stallbook.sources.feeds import combine_feeds, read_feeds
from stallbook.warehouse.entities import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ORDER,
    PRODUCT,
    STAGED_ORDER_KEY,
    Entity,
)
from stallbook.warehouse.star import LOAD_TIMESTAMP_COLUMNS, Star


def _is_orphan() -> Column:
    """Flag orders with a missing dimension row after a left join to all three dimensions."""
    return ~is_key_complete(
        LOAD_TIMESTAMP_COLUMNS[dimension] for dimension in DIMENSIONS
    )


def _count_failures_per_key(
    star: Star, entity: Entity, **failure_conditions: Column
) -> DataFrame:
    """Count the rows (``checked_rows``) and the failures of each check per natural key."""
    row_count = F.count("*")
    key_complete = is_key_complete(entity.key)
    return (
        star[entity]
        .groupBy(*entity.key)
        .agg(
            row_count.alias("checked_rows"),
            F.when(~key_complete, row_count).alias("null_key"),
            F.when(key_complete & (row_count > 1), row_count).alias("repeated_key"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )


def _aggregate_check_results(entity: Entity, per_key: DataFrame) -> DataFrame:
    count_columns = (name for name in per_key.columns if name not in entity.key)
    totals = per_key.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )
    return totals.unpivot("checked_rows", None, "check_name", "failed_rows").select(
        F.lit(entity.table.name).alias("table_name"),
        "check_name",
        "checked_rows",
        "failed_rows",
    )


def audit_star(star: Star) -> DataFrame:
    """Check the unenforced constraints and return the failed row count per table and check."""
    status = F.col("order_status")
    order_checks = _count_failures_per_key(
        star,
        ORDER,
        unknown_status=status.isNull() | ~status.isin(*STATUSES),
        done_without_date=is_done() & F.col("order_completion_date").isNull(),
        completed_before_created=completion_days() < 0,
    )
    orphan_count = F.when(_is_orphan(), F.col("checked_rows")).alias("orphan")
    joined = star.with_orders(order_checks).orders_with(*DIMENSIONS, how="left")
    per_key = {
        CRAFTSMAN: _count_failures_per_key(star, CRAFTSMAN),
        CUSTOMER: _count_failures_per_key(star, CUSTOMER),
        PRODUCT: _count_failures_per_key(
            star, PRODUCT, price_not_positive=F.col("product_price") <= 0
        ),
        ORDER: joined.select(*order_checks.columns, orphan_count),
    }
    return reduce(
        DataFrame.unionByName, starmap(_aggregate_check_results, per_key.items())
    )


def audit_warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check the warehouse's referential integrity, natural keys, statuses, dates and prices."""
    return audit_star(Star.read(spark, folder))


def reconcile(source_orders: DataFrame, star: Star) -> DataFrame:
    """Count the order keys per month that are missing, stale, equal, or gone from the sources."""
    source = source_orders.select(*STAGED_ORDER_KEY, order_state().alias("sent"))
    target = star.flatten().select(*STAGED_ORDER_KEY, order_state().alias("held"))
    # Compare both sides in a single aggregation. All fact rows for a key match the source state
    # if and only if both their min and max states do.
    source_state = F.max("sent")
    target_min = F.min("held")
    target_max = F.max("held")
    outcome = (
        F.when(target_max.isNull(), "missing")
        .when(source_state.isNull(), "gone")
        .when((target_min == source_state) & (target_max == source_state), "equal")
        .otherwise("stale")
    )
    return (
        source.unionByName(target, allowMissingColumns=True)
        .filter(is_key_complete(STAGED_ORDER_KEY))
        .groupBy(*STAGED_ORDER_KEY)
        .agg(outcome.alias("outcome"))
        .groupBy(month_number().alias("month"), "outcome")
        .agg(F.count("*").alias("order_keys"), F.sum("product_price").alias("money"))
        .select(
            format_month_number().alias("report_period"),
            "outcome",
            "order_keys",
            "money",
        )
    )


def reconcile_sources_with_warehouse(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile the four sources by month against ``warehouse``, which defaults to ``folder``."""
    star = Star.read(spark, warehouse or folder)
    return reconcile(combine_feeds(read_feeds(spark, folder)), star)


def reconcile_order_counts(star: Star, report: CustomerReport) -> DataFrame:
    """Break down each month's warehouse orders into reported, quarantined and orphaned counts.

    ``unaccounted_orders`` is the remainder. It is 0 for every month when the report is up to date.
    """
    order_counts = [
        star.flatten("left")
        .groupBy(month_number().alias("month"))
        .agg(
            format_month_number().alias("report_period"),
            F.count("*").alias("warehouse_orders"),
            F.count_if(_is_orphan()).alias("orphan_orders"),
        ),
        report.rows().selectExpr("report_period", "count_order as reported_orders"),
        report.quarantine().selectExpr(
            "report_period", "count_order as refused_orders"
        ),
    ]
    count_columns = (
        "warehouse_orders",
        "reported_orders",
        "refused_orders",
        "orphan_orders",
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), order_counts)
        .groupBy("report_period")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumn("unaccounted_orders", F.expr(" - ".join(count_columns)))
    )


def reconcile_report_with_warehouse(
    spark: SparkSession, folder: str, report: str | None = None
) -> DataFrame:
    """Reconcile a stored customer report against the warehouse to find stale months.

    If no ``report`` location is given, the report is first built as of the last refresh.
    """
    star = Star.read(spark, folder)
    stored = CustomerReport.open(
        spark, report or new_scratch_path(spark, "customer-report")
    )
    return reconcile_order_counts(
        star, stored if report else stored.refresh(star, as_of=LAST_REFRESH)
    )
