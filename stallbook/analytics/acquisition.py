"""The acquired site's contribution to marketplace buyers and sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import normalise_text, is_key_complete
from stallbook.functions.money import commission
from stallbook.functions.periods import month_number, format_month_number
from stallbook.sources.feeds import EXTERNAL_FEED, FEEDS, combine_feeds, read_feeds
from stallbook.warehouse.entities import STAGED_ORDER_KEY


def site_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly buyers on the original site only, the acquired site only, and both.

    Buyers are identified by email, ignoring case and surrounding spaces. ``new_audience`` counts
    the acquired site's buyers who never ordered on the original site, in any month.
    """
    is_external_row = F.col("source_name") == EXTERNAL_FEED.name
    on_own_site = F.col("own")
    on_acquired_site = F.col("acquired")
    return (
        combine_feeds(read_feeds(spark, folder))
        .withColumns(
            {"buyer": normalise_text("customer_email"), "month": month_number()}
        )
        .filter(is_key_complete(["buyer", "month"]))
        .groupBy("buyer", "month")
        .agg(
            F.bool_or(~is_external_row).alias("own"),
            F.bool_or(is_external_row).alias("acquired"),
        )
        .withColumn(
            "ever_own", F.bool_or(on_own_site).over(Window.partitionBy("buyer"))
        )
        .groupBy("month")
        .agg(
            format_month_number().alias("report_period"),
            F.count_if(on_own_site & ~on_acquired_site).alias("own_only"),
            F.count_if(on_acquired_site & ~on_own_site).alias("acquired_only"),
            F.count_if(on_own_site & on_acquired_site).alias("both_sites"),
            F.count_if(on_acquired_site & ~F.col("ever_own")).alias("new_audience"),
        )
        .drop("month")
    )


def source_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly orders and sales per source.

    Each order is attributed to the first source in ``FEEDS`` that contains it.
    """
    source_names = F.lit([feed.name for feed in FEEDS])
    source_priority = F.array_position(source_names, F.col("source_name")).cast("int")
    sales = F.sum("product_price")
    month_total = F.sum("count_order").over(Window.partitionBy("month"))
    return (
        combine_feeds(read_feeds(spark, folder))
        .filter(is_key_complete(STAGED_ORDER_KEY))
        .groupBy(*STAGED_ORDER_KEY)
        .agg(
            F.min(source_priority).alias("first"), F.max(source_priority).alias("last")
        )
        .groupBy(month_number().alias("month"), "first")
        .agg(
            F.count("*").alias("count_order"),
            F.count_if(F.col("last") > F.col("first")).alias("shared_orders"),
            sales.alias("sales_money"),
            commission(sales).alias("platform_money"),
        )
        .select(
            format_month_number().alias("report_period"),
            F.element_at(source_names, F.col("first")).alias("source_name"),
            "count_order",
            "shared_orders",
            "sales_money",
            "platform_money",
            (F.col("count_order") / month_total).alias("order_share"),
        )
    )
