"""Reconstruct customer address history from orders, since the load overwrites old addresses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import is_key_complete
from stallbook.sources.feeds import combine_feeds, read_feeds
from stallbook.warehouse.entities import CUSTOMER


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one SCD Type 2 row per customer and address period, numbered by ``address_no``.

    A period runs from the first order with an address to the day before the address next changes;
    ``valid_to`` is null for the current period. Same-day ties go to the greatest address, as in
    the load. Orders missing a customer key, date or address are ignored.
    """
    customer_window = Window.partitionBy(*CUSTOMER.key).orderBy("valid_from")
    address = F.col("customer_address")
    return (
        combine_feeds(read_feeds(spark, folder))
        .filter(
            is_key_complete([*CUSTOMER.key, "order_created_date", "customer_address"])
        )
        # Aggregate to one row per day to keep the window small for customers with many orders.
        .groupBy(*CUSTOMER.key, F.col("order_created_date").alias("valid_from"))
        .agg(F.max(address).alias("customer_address"))
        .withColumn("stayed", address.eqNullSafe(F.lag(address).over(customer_window)))
        .filter(~F.col("stayed"))
        .select(
            *CUSTOMER.key,
            F.row_number().over(customer_window).alias("address_no"),
            address,
            "valid_from",
            F.date_sub(F.lead("valid_from").over(customer_window), 1).alias("valid_to"),
        )
    )
