"""Forecast monthly order volume per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import is_key_complete
from stallbook.functions.periods import month_number, format_month_number
from stallbook.session import materialise
from stallbook.warehouse.entities import PRODUCT
from stallbook.warehouse.star import read_orders

# Prior strength: at this many orders, category and marketplace seasonality are weighted equally.
PRIOR_ORDERS = 200


def forecast_demand(history: DataFrame, first_month: int, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months from ``first_month``, given historical monthly ``orders``.

    A category's level is its monthly mean over the last twelve months, or all months if fewer.
    The level is multiplied by the target month's ratio to the level at the same point in previous
    years, which captures both seasonality and trend. For low-volume categories the ratio shrinks
    towards the marketplace ratio; with no previous years it is 1.
    """
    history_months = first_month - (
        history.agg(F.min("month")).first()[0] or first_month
    )
    months_ago = first_month - F.col("month")
    # Each month contributes to one year's level and may be an outcome for the previous year's.
    years_ago = F.floor((months_ago - 1) / 12)
    months_ahead = F.pmod(-months_ago, 12)
    level = F.col("orders") / F.least(F.lit(12), history_months - 12 * years_ago)
    is_outcome = (months_ahead == F.col("ahead")) & (
        history_months > 12 * (years_ago + 1)
    )

    def sum_if(amount: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0))

    category_stats = (
        history.withColumn("ahead", F.explode(F.lit(list(range(horizon)))))
        .groupBy("product_type", "ahead")
        .agg(
            sum_if(level, years_ago == 0).alias("level"),
            sum_if(level, years_ago > 0).alias("past_levels"),
            sum_if(F.col("orders"), is_outcome).alias("outcomes"),
        )
    )
    market_ratio = F.coalesce(
        F.try_divide(F.sum("outcomes"), F.sum("past_levels")), F.lit(1.0)
    )
    market_stats = category_stats.groupBy("ahead").agg(
        market_ratio.alias("market_ratio")
    )
    smoothed_ratio = (F.col("outcomes") + PRIOR_ORDERS * F.col("market_ratio")) / (
        F.col("past_levels") + PRIOR_ORDERS
    )
    return category_stats.join(market_stats, "ahead").select(
        "product_type",
        (first_month + F.col("ahead")).alias("month"),
        (F.col("level") * smoothed_ratio).alias("forecast_orders"),
    )


def category_demand_forecast(
    spark: SparkSession,
    warehouse_dir: str,
    cut_off: date = date(2024, 10, 1),
    horizon: int = 3,
) -> DataFrame:
    """Return forecast and actual orders per category for up to 12 months from the cut-off month."""
    first_month = cut_off.year * 12 + cut_off.month - 1
    monthly_orders = materialise(
        read_orders(spark, warehouse_dir, PRODUCT)
        .filter(is_key_complete(["product_type", "order_created_date"]))
        .groupBy("product_type", month_number().alias("month"))
        .agg(F.count("*").alias("orders"))
    )
    forecast = forecast_demand(
        monthly_orders.filter(F.col("month") < first_month), first_month, horizon
    )
    return forecast.join(monthly_orders, ["product_type", "month"], "left").select(
        "product_type",
        format_month_number().alias("report_period"),
        F.zeroifnull("orders").alias("actual_orders"),
        "forecast_orders",
    )
