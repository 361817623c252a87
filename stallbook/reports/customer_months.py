"""Monthly per-customer aggregates for the customer report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import any_of, is_key_complete
from stallbook.functions.money import commission
from stallbook.functions.periods import format_month_number
from stallbook.functions.status import status_counts
from stallbook.operators.joins import lookup_join
from stallbook.sources.tables import CUSTOMER_COLUMNS
from stallbook.warehouse.entities import CUSTOMER
from stallbook.warehouse.star import Star

# Flag columns for the ways a customer month can violate the report's declared schema.
REJECTION_REASONS = (
    "no_period",
    "customer_incomplete",
    "no_price",
    "no_category",
    "too_large",
)


def aggregate_customer_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the report columns (except ``id``) and rejection flags per customer and month.

    A customer's undated orders are grouped under a null period. The median and top category are
    exact. They use frequency counts per distinct duration and per category, partially aggregated
    before the shuffle, so the aggregation buffers do not grow with a customer's order count.
    """
    monthly = orders.groupBy("customer_id", "month").agg(
        F.sum(F.col("product_price").cast("decimal(19,0)")).alias("price_sum"),
        F.count("product_price").alias("priced_orders"),
        F.count("product_type").alias("typed_orders"),
        F.count("*").alias("count_order"),
        F.median("days").alias("median_days"),
        F.mode("product_type", deterministic=True).alias("top_product_category"),
        *status_counts(),
    )
    total_price = F.col("price_sum").try_cast("decimal(15,2)")
    mean_price = F.try_divide(total_price, F.col("priced_orders")).try_cast(
        "decimal(10,2)"
    )
    customers = customers.select(*CUSTOMER_COLUMNS)
    customer_months = (
        monthly.join(customers, "customer_id")
        .join(_get_top_craftsman(orders), "customer_id", "left")
        .withColumns(
            {
                "report_period": format_month_number(),
                "customer_money_pay": total_price,
                "platform_money": commission(total_price).cast("decimal(15,2)"),
                # A decimal cast rounds half away from zero; rint rounds half to even.
                "avg_price_order": mean_price,
                "median_time_order_completed": F.rint("median_days").cast("bigint"),
                "no_period": F.col("month").isNull(),
                "customer_incomplete": ~is_key_complete(CUSTOMER_COLUMNS),
                "no_price": F.col("priced_orders") == 0,
                "no_category": F.col("typed_orders") == 0,
                "too_large": (F.col("priced_orders") > 0) & mean_price.isNull(),
            }
        )
    )
    return customer_months.withColumn(
        "refused", any_of(map(F.col, REJECTION_REASONS))
    ).drop("month", "price_sum", "priced_orders", "typed_orders", "median_days")


def build_report_rows(star: Star) -> DataFrame:
    """Build the customer report rows for ``star`` without assigning ids or persisting them."""
    customer_months = aggregate_customer_months(
        star.orders_by(CUSTOMER), star[CUSTOMER]
    )
    return customer_months.filter(~F.col("refused")).drop("refused", *REJECTION_REASONS)


def _count_orders_per_craftsman(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy("customer_id", "craftsman_id")
    return grouped.agg(F.count("*").alias("count_order_craftsman"))


def _get_top_craftsman(orders: DataFrame) -> DataFrame:
    """Return each customer's top craftsman by all-time order count, breaking ties by lowest id."""
    top_id = F.min(F.struct(-F.col("count_order_craftsman"), "craftsman_id"))[
        "craftsman_id"
    ]
    per_customer = _count_orders_per_craftsman(orders).groupBy("customer_id")
    return per_customer.agg(top_id.cast("string").alias("top_craftsman_id_customer"))


def customer_top_craftsmen(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's top craftsmen by all-time order count, including ties."""
    star = Star.read(spark, folder)
    pair_counts = _count_orders_per_craftsman(star.orders_by(CUSTOMER))
    order_count = F.col("count_order_craftsman")
    # Aggregate to avoid a skewed window: a wholesale customer may have bought from every craftsman.
    top_counts = (
        pair_counts.groupBy("customer_id", order_count)
        .agg(F.count("*").alias("craftsmen"))
        .groupBy("customer_id")
        .agg(
            F.max(order_count).alias("count_order_craftsman"),
            F.sum(order_count * F.col("craftsmen")).alias("count_order"),
            F.max_by("craftsmen", order_count).alias("tied_craftsmen"),
        )
        .join(star[CUSTOMER].select("customer_id"), "customer_id")
    )
    return lookup_join(
        pair_counts, top_counts, ["customer_id", "count_order_craftsman"]
    ).select(
        "customer_id",
        "craftsman_id",
        "count_order_craftsman",
        "count_order",
        "tied_craftsmen",
    )


def customer_category_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by order count within each customer and month; ties share a rank."""
    star = Star.read(spark, folder)
    rank_window = Window.partitionBy("customer_id", "month").orderBy(
        F.desc("count_product")
    )
    return (
        star.orders_by(CUSTOMER)
        .filter(is_key_complete(["month", "product_type"]))
        .groupBy("customer_id", "month", "product_type")
        .agg(F.count("*").alias("count_product"))
        .join(star[CUSTOMER].select("customer_id"), "customer_id")
        .select(
            "customer_id",
            format_month_number().alias("report_period"),
            "product_type",
            "count_product",
            F.rank().over(rank_window).alias("category_rank"),
        )
    )
