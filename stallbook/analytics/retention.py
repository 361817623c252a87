"""Monthly cohort retention, spend trends and customer lifecycle metrics.

Orders are pre-aggregated by customer and month, so a customer's window partition has one row per
month regardless of order volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.money import commission, price_or_zero
from stallbook.functions.periods import month_number, format_month_number
from stallbook.warehouse.entities import PRODUCT
from stallbook.warehouse.star import read_orders


def _monthly_spending(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_orders(spark, folder, PRODUCT, how="left")
        .filter(F.col("order_created_date").isNotNull())
        .groupBy("customer_id", month_number().alias("month"))
        .agg(F.count("*").alias("count_order"), F.sum(price_or_zero()).alias("money"))
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and cumulative commission for each monthly cohort of first-time buyers."""
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    # Every customer is active in the first month of their cohort.
    cohort_size = F.first("active_customers").over(cohort_window)
    return (
        _monthly_spending(spark, folder)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("money").alias("money"))
        .select(
            format_month_number("cohort").alias("cohort_period"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "money",
            commission(F.sum("money").over(cohort_window)).alias(
                "platform_money_to_date"
            ),
        )
    )


def customer_spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's monthly spend from first to last order, filling gaps with zero."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month_range = F.sequence("month", F.coalesce(F.col("next_month") - 1, "month"))
    is_active = F.col("months_idle") == 0
    return (
        _monthly_spending(spark, folder)
        .withColumn("next_month", F.lead("month").over(customer_window))
        .select(
            "customer_id",
            "count_order",
            "money",
            F.posexplode(month_range).alias("months_idle", "month"),
        )
        .withColumns(
            {
                c: F.when(is_active, F.col(c)).otherwise(0)
                for c in ("count_order", "money")
            }
        )
        .select(
            "customer_id",
            format_month_number().alias("report_period"),
            "count_order",
            "money",
            (F.col("money") - F.lag("money").over(customer_window)).alias(
                "money_change"
            ),
            F.sum("money")
            .over(customer_window.rowsBetween(-2, 0))
            .alias("money_3_months"),
            F.sum("money").over(customer_window).alias("money_to_date"),
        )
    )


def customer_lifecycle_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, new, retained, returned and lapsed customers per month."""
    orders = read_orders(spark, folder).filter(F.col("order_created_date").isNotNull())
    orders = orders.select("customer_id", month_number().alias("month"))
    gap = F.col("month") - F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    monthly_counts = (
        orders.distinct()
        .withColumn("gap", gap)
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.col("gap").isNull()).alias("new_customers"),
            F.count_if(F.col("gap") == 1).alias("retained_customers"),
            F.count_if(F.col("gap") > 1).alias("returned_customers"),
        )
    )
    # Copy each month's counts into the next month, where they are needed to count lapsed customers.
    lagged_counts = monthly_counts.withColumn("ago", F.explode(F.lit([0, 1])))
    lagged_counts = lagged_counts.withColumn("month", F.col("month") + F.col("ago"))
    calendar = orders.agg(F.sequence(F.min("month"), F.max("month")).alias("months"))

    def get_count(name: str, lag: int = 0):
        return F.zeroifnull(F.max(F.when(F.col("ago") == lag, F.col(name))))

    lapsed_count = get_count("active_customers", lag=1) - get_count(
        "retained_customers"
    )
    return (
        calendar.select(F.explode("months").alias("month"))
        .join(lagged_counts, "month", "left")
        .groupBy("month")
        .agg(
            format_month_number().alias("report_period"),
            *(get_count(name).alias(name) for name in monthly_counts.columns[1:]),
            lapsed_count.alias("lapsed_customers"),
        )
        .drop("month")
    )
