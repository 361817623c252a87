"""Customer category preferences and how they vary over time and by age."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.reports.customer import read_customer_report
from stallbook.reports.customer_months import build_report_rows
from stallbook.session import materialise
from stallbook.warehouse.entities import CUSTOMER, PRODUCT
from stallbook.warehouse.star import Star, read_orders

UNKNOWN_AGE_BAND = -1


def category_shares(orders: DataFrame) -> DataFrame:
    """Count orders per customer and non-null category, with their share of the customer's total."""
    customer_total = F.sum("count_order").over(Window.partitionBy("customer_id"))
    return (
        orders.filter(F.col("product_type").isNotNull())
        .groupBy("customer_id", "product_type")
        .agg(F.count("*").alias("count_order"))
        .withColumn("customer_share", F.col("count_order") / customer_total)
    )


def customer_category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's share of a customer's orders and its lift over the market share."""
    shares = materialise(category_shares(read_orders(spark, folder, PRODUCT)))
    category_totals = shares.groupBy("product_type").agg(
        F.sum("count_order").alias("of_category")
    )
    market_share = (
        F.col("of_category") / category_totals.agg(F.sum("of_category")).scalar()
    )
    market = category_totals.select("product_type", market_share.alias("market_share"))
    lift = F.col("customer_share") / F.col("market_share")
    return lookup_join(shares, market, ["product_type"]).select(
        *shares.columns, lift.alias("lift")
    )


def category_shifts(report: DataFrame) -> DataFrame:
    """Count favourite category transitions between each customer's consecutive report rows."""
    customer_window = Window.partitionBy("customer_id").orderBy("report_period")
    outgoing_total = F.sum("shifts").over(Window.partitionBy("from_category"))
    return (
        report.withColumnRenamed("top_product_category", "from_category")
        .withColumn("to_category", F.lead("from_category").over(customer_window))
        .filter(F.col("to_category").isNotNull())
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("shifts"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("share", F.col("shifts") / outgoing_total)
    )


def favourite_category_shifts(
    spark: SparkSession, folder: str, report_path: str | None = None
) -> DataFrame:
    """Count favourite category transitions from ``report_path``, or the warehouse if omitted."""
    report = (
        read_customer_report(spark, report_path)
        if report_path
        else build_report_rows(Star.read(spark, folder))
    )
    return category_shifts(report)


def _age_in_years(birthday_col: str, as_of_col: str) -> Column:
    """Return age in whole years. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(date_col: str) -> Column:
        return F.month(date_col) * 100 + F.dayofmonth(date_col)

    is_before_birthday = to_month_day(as_of_col) < to_month_day(birthday_col)
    return F.year(as_of_col) - F.year(birthday_col) - is_before_birthday.cast("int")


def age_band_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders by ten-year age band and category; a null in either marks a subtotal."""
    age = _age_in_years("customer_birthday", "order_created_date")
    age_band = F.when(age.between(0, 99), F.floor(age / 10) * 10).otherwise(
        UNKNOWN_AGE_BAND
    )
    # Pre-aggregate per customer to reduce the input to the grouping sets.
    customer_totals = (
        # Avoid joining customers last: Spark won't split a skewed key the next step groups by.
        read_orders(spark, folder, CUSTOMER, PRODUCT)
        .filter(F.col("product_type").isNotNull())
        .groupBy("customer_id", age_band.cast("int").alias("age_band"), "product_type")
        .agg(F.count("*").alias("orders"), F.sum("product_price").alias("money"))
    )
    metrics = (
        F.zeroifnull(F.sum("orders")).alias("count_order"),
        F.count_distinct("customer_id").alias("count_customer"),
        F.sum("money").alias("sales_money"),
    )
    group_cols = ["age_band", "product_type"]
    grouped = customer_totals.groupingSets(
        [group_cols, ["age_band"], ["product_type"]], *group_cols
    )
    return grouped.agg(*metrics).unionByName(
        customer_totals.agg(*metrics), allowMissingColumns=True
    )
