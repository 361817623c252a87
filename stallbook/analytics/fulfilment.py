"""Fulfilment metrics: completion times, open order backlog and overdue orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.money import price_or_zero
from stallbook.functions.periods import (
    completion_days,
    month_number,
    format_month_number,
)
from stallbook.functions.status import is_done, is_open
from stallbook.operators.joins import lookup_join
from stallbook.warehouse.entities import PRODUCT
from stallbook.warehouse.star import read_orders

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error within each group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def open_order_backlog(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the count and value of orders open at the end of each day, by category.

    An order is open from its creation until the day before its completion; without a completion
    date it counts only if its status is open. The backlog is a running sum of +1 (open) and -1
    (close) events, so each order produces two rows regardless of how long it stays open.
    """
    end_exclusive = F.lit(end_date + timedelta(days=1))
    open_date = F.greatest("order_created_date", F.lit(start_date))
    close_date = F.least("order_completion_date", end_exclusive)
    has_open_interval = F.col("order_created_date").isNotNull() & (
        F.col("order_completion_date").isNotNull() | is_open()
    )
    events = [
        F.struct(day.alias("day"), F.lit(sign).alias("sign"))
        for day, sign in ((open_date, 1), (close_date, -1))
    ]
    category_window = Window.partitionBy("product_type").orderBy("day")
    return (
        read_orders(spark, folder, PRODUCT)
        .filter(has_open_interval & (open_date < close_date))
        .select("product_type", "product_price", F.inline(F.array(*events)))
        .groupBy("product_type", "day")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(F.col("sign") * price_or_zero()).alias("money"),
        )
        .withColumns(
            {
                "open_orders": F.sum("orders").over(category_window),
                "open_money": F.sum("money").over(category_window),
                "until": F.date_sub(F.lead("day").over(category_window), 1),
            }
        )
        .filter(F.col("open_orders") > 0)
        .select(
            F.explode(F.sequence("day", "until")).alias("backlog_date"),
            "product_type",
            "open_orders",
            "open_money",
        )
    )


def overdue_orders(
    spark: SparkSession,
    folder: str,
    today: date = date(2025, 1, 1),
    min_finished: int = 5,
) -> DataFrame:
    """Return open orders older than twice their craftsman's median completion time.

    Craftsmen with fewer than ``min_finished`` completed orders fall back to the global median.
    """
    orders = read_orders(spark, folder)
    duration_counts = (
        orders.filter(is_done() & (completion_days() >= 0))
        .groupBy("craftsman_id", completion_days().alias("days"))
        .count()
    )
    median = F.percentile("days", 0.5, F.col("count"))
    craftsman_medians = (
        duration_counts.groupBy("craftsman_id")
        .agg(median.alias("own_days"), F.sum("count").alias("finished"))
        .filter(F.col("finished") >= min_finished)
    )
    return (
        lookup_join(
            orders.filter(is_open()), craftsman_medians, ["craftsman_id"], "left"
        )
        .select(
            "order_id",
            "craftsman_id",
            "customer_id",
            "order_status",
            F.datediff(F.lit(today), "order_created_date").alias("age_days"),
            F.coalesce("own_days", duration_counts.agg(median).scalar()).alias(
                "usual_days"
            ),
        )
        .filter(F.col("age_days") > 2 * F.col("usual_days"))
    )


def approx_completion_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of days to completion per category and month, for delivery promises."""
    estimates = F.percentile_approx("days", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        read_orders(spark, folder, PRODUCT)
        .select(
            "product_type",
            month_number().alias("month"),
            completion_days().alias("days"),
        )
        .filter(F.col("days").isNotNull())
        .groupBy("product_type", "month")
        .agg(F.count("*").alias("count_order"), estimates.alias("estimates"))
        .select(
            "product_type",
            format_month_number().alias("report_period"),
            "count_order",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
