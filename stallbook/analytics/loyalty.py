"""Tiers, RFM scores and purchase streaks for the loyalty programme."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.money import price_or_zero
from stallbook.functions.periods import month_number, format_month_number
from stallbook.functions.status import is_done
from stallbook.operators.ordered import add_exclusive_running_sum
from stallbook.reports.customer import read_customer_report
from stallbook.reports.customer_months import build_report_rows
from stallbook.session import materialise
from stallbook.warehouse.entities import ORDER, PRODUCT
from stallbook.warehouse.star import Star, read_orders

# Cutoff for each tier, as the top percentage of customers ranked by spend.
TIERS = {"gold": 5, "silver": 20, "bronze": 50, "basic": 100}
SCORE_LEVELS = 5


def assign_tiers(report: DataFrame) -> DataFrame:
    """Rank the customers in ``report`` by total spend and assign tiers. Ties share a rank."""
    customers = materialise(
        report.groupBy("customer_id").agg(
            F.sum("customer_money_pay").alias("money"),
            F.sum("platform_money").alias("platform_money"),
            F.sum("count_order").alias("count_order"),
            F.count("*").alias("active_months"),
        )
    )
    spend_counts = customers.groupBy(F.lit("all").alias("league"), "money").count()
    ranked = add_exclusive_running_sum(
        spend_counts, ["league"], [F.desc("money")], F.col("count"), "ahead"
    )
    higher_count = F.col("ahead")
    total_count = customers.agg(F.count("*")).scalar()
    tier_cases = (
        F.when(100 * higher_count < pct * total_count, tier)
        for tier, pct in TIERS.items()
    )
    return customers.join(ranked, "money").select(
        *customers.columns,
        (higher_count + 1).alias("spend_rank"),
        F.coalesce(*tier_cases).alias("tier"),
    )


def loyalty_tiers(
    spark: SparkSession, folder: str, year: int = 2024, report: str | None = None
) -> DataFrame:
    """Return each customer's tier, based on their spend for ``year`` in the customer report.

    ``report`` is the path of a stored report. If omitted, the rows are computed from the warehouse.
    """
    if report:
        in_year = F.col("report_period").startswith(f"{year}-")
        return assign_tiers(read_customer_report(spark, report).filter(in_year))
    star = Star.read(spark, folder)
    in_year = F.col("order_created_date").between(date(year, 1, 1), date(year, 12, 31))
    return assign_tiers(
        build_report_rows(star.with_orders(star[ORDER].filter(in_year)))
    )


def add_quantile_scores(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Score each integer metric from 1 to 5 by the exact fraction of rows with a lower value.

    Scores are non-decreasing in the metric, so only each score's lower bound is collected to the
    driver (at most five values per metric). The input rows are neither sorted nor joined.
    """
    metrics_df = df.select(
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
    )
    value_counts = (
        metrics_df.unpivot([], None, "name", "merit").groupBy("name", "merit").count()
    )
    thresholds = (
        add_exclusive_running_sum(
            value_counts, ["name"], ["merit"], F.col("count"), "worse"
        )
        .withColumn("everyone", df.agg(F.count("*")).scalar())
        .groupBy("name", F.expr(f"1 + {SCORE_LEVELS} * worse div everyone"))
        .agg(F.min("merit"))
        .collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, lower_bound in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)


def customer_rfm_scores(
    spark: SparkSession, folder: str, today: date = date(2025, 1, 1)
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores, 1 to 5, for orders before ``today``."""
    customers = materialise(
        read_orders(spark, folder, PRODUCT, how="left")
        .filter(F.col("order_created_date") < today)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(today), F.max("order_created_date")).alias("recency_days"),
            F.count("*").alias("count_order"),
            F.sum(price_or_zero()).alias("money"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("count_order"),
        "m_score": F.col("money"),
    }
    return add_quantile_scores(customers, metrics)


def purchase_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive months with a completed order; flag each customer's longest."""
    customer_window = Window.partitionBy("customer_id")
    # Gaps and islands: the month minus its row number is constant within a streak.
    streak_id = F.col("month") - F.row_number().over(customer_window.orderBy("month"))
    longest_first = customer_window.orderBy(F.desc("months"), F.desc("first"))
    return (
        read_orders(spark, folder)
        .filter(is_done() & F.col("order_created_date").isNotNull())
        .groupBy("customer_id", month_number().alias("month"))
        .count()
        .withColumn("run", streak_id)
        .groupBy("customer_id", "run")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.count("*").cast("int").alias("months"),
            F.sum("count").alias("count_order"),
        )
        .select(
            "customer_id",
            format_month_number("first").alias("first_period"),
            format_month_number("last").alias("last_period"),
            "months",
            "count_order",
            (F.row_number().over(longest_first) == 1).alias("is_longest"),
        )
    )
