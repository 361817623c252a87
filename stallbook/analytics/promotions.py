"""Promotion analytics: best sellers, price history, basket analysis and win-back audiences."""

import math
from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import is_key_complete
from stallbook.functions.periods import month_number, format_month_number
from stallbook.operators.cooccurrence import find_top_related_items
from stallbook.operators.ordered import top_k
from stallbook.operators.shelves import get_top_unowned_candidates
from stallbook.session import materialise, get_shuffle_partitions
from stallbook.warehouse.entities import CUSTOMER, ORDER, PRODUCT
from stallbook.warehouse.star import Star, read_orders


def best_sellers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by order count for each category and month."""
    star = Star.read(spark, folder, [ORDER, PRODUCT])
    group_cols = ["month", "product_type"]
    sales = materialise(
        star[ORDER]
        .filter(F.col("order_created_date").isNotNull())
        .groupBy("product_id", month_number().alias("month"))
        .agg(
            F.count("*").alias("count_order"),
            F.count_distinct("customer_id").alias("count_customer"),
        )
        .join(
            star[PRODUCT].select("product_id", "product_name", "product_type"),
            "product_id",
        )
        .filter(F.col("product_type").isNotNull())
    )
    totals = sales.groupBy(*group_cols).agg(F.sum("count_order").alias("all_orders"))
    top_products = top_k(
        sales, group_cols, [F.desc("count_order"), "product_id"], k, "sales_rank"
    )
    return top_products.join(totals, group_cols).select(
        format_month_number().alias("report_period"),
        "product_type",
        "product_id",
        "sales_rank",
        "product_name",
        "count_order",
        "count_customer",
        (F.col("count_order") / F.col("all_orders")).alias("order_share"),
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise orders at each price for repriced products, identified by name and description."""
    star = Star.read(spark, folder, [ORDER, PRODUCT])
    # Each window partition has one row per price, regardless of the number of orders or listings.
    product_window = Window.partitionBy("product_name", "product_description")
    history_window = product_window.orderBy("first_order_date", "product_price")
    return (
        star[ORDER]
        .filter(F.col("order_created_date").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.min("order_created_date").alias("first"),
            F.max("order_created_date").alias("last"),
        )
        .join(star[PRODUCT].filter(is_key_complete(PRODUCT.key)), "product_id")
        .groupBy(*PRODUCT.key)
        .agg(
            F.min("product_id").alias("product_id"),
            F.sum("orders").alias("count_order"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
        .withColumn("previous_price", F.lag("product_price").over(history_window))
        .withColumn("next_price", F.lead("product_price").over(history_window))
        .filter(F.coalesce("previous_price", "next_price").isNotNull())
        .select(
            "product_id",
            "product_name",
            "product_price",
            "previous_price",
            "count_order",
            "first_order_date",
            "last_order_date",
        )
    )


def products_bought_together(
    spark: SparkSession, folder: str, min_buyers: int = 3, k: int = 10
) -> DataFrame:
    """For each product, return the ``k`` products that share the most buyers with it."""
    purchases = read_orders(spark, folder).select("customer_id", "product_id")
    return find_top_related_items(
        purchases.toDF("basket", "item"), min_buyers, k
    ).select(
        F.col("item").alias("product_id"),
        F.col("related").alias("related_product_id"),
        F.col("rank").alias("related_rank"),
        F.col("common").alias("common_buyers"),
        "jaccard",
    )


def mine_association_rules(
    baskets: DataFrame, support_divisor: int = 500, min_confidence: float = 0.1
) -> DataFrame:
    """Mine association rules from the ``items`` column with FP-Growth.

    An itemset must appear in at least ``1 / support_divisor`` of the baskets, and in at least two.
    """
    baskets = materialise(baskets)
    basket_count = baskets.count()
    min_count = max(2, math.ceil(basket_count / support_divisor))
    # Subtract 0.5 so that FPGrowth rounds the support threshold up to exactly min_count.
    support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    fp_growth = FPGrowth(
        minSupport=support, numPartitions=get_shuffle_partitions(baskets.sparkSession)
    )
    frequent = fp_growth.fit(baskets).freqItemsets.filter(F.col("freq") >= min_count)
    itemsets = materialise(
        frequent.select(F.array_sort("items").alias("items"), "freq")
    )

    item_counts = itemsets.filter(F.size("items") == 1).select(
        F.explode("items"), "freq"
    )
    confidence = F.col("freq") / F.col("with_antecedent")
    return (
        itemsets.withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
        .join(item_counts.toDF("consequent", "with_consequent"), "consequent")
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            F.col("freq").alias("baskets"),
            confidence.alias("confidence"),
            (confidence / (F.col("with_consequent") / basket_count)).alias("lift"),
        )
    )


def category_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules between categories a customer buys on the same day, for bundles."""
    baskets = (
        read_orders(spark, folder, PRODUCT)
        .filter(is_key_complete(["order_created_date", "product_type"]))
        .groupBy("customer_id", "order_created_date")
        .agg(F.collect_set("product_type").alias("items"))
    )
    return mine_association_rules(baskets.select("items"))


def winback_audience(
    spark: SparkSession,
    folder: str,
    lapsed_since: date = date(2024, 7, 1),
    min_orders: int = 3,
) -> DataFrame:
    """Return repeat buyers with no orders since ``lapsed_since``, each with a product to offer.

    The offer is the best-selling product since that date in the customer's favourite category,
    excluding products they have already ordered.
    """
    star = Star.read(spark, folder, [ORDER, CUSTOMER, PRODUCT])
    order_date = F.col("order_created_date")
    orders = star.orders_with(PRODUCT).filter(order_date.isNotNull())
    customers_with_email = star[CUSTOMER].filter(F.trim("customer_email") != "")
    audience = materialise(
        orders.groupBy("customer_id")
        .agg(
            F.count("*").alias("count_order"),
            F.max(order_date).alias("last_order_date"),
            F.mode("product_type", deterministic=True).alias("favourite_category"),
        )
        .filter(
            (F.col("count_order") >= min_orders)
            & (F.col("last_order_date") < lapsed_since)
        )
        .join(
            customers_with_email.select("customer_id", "customer_email"), "customer_id"
        )
    )
    recent_sales = (
        star[ORDER]
        .filter(order_date >= lapsed_since)
        .groupBy("product_id")
        .count()
        .join(star[PRODUCT].filter(F.col("product_type").isNotNull()), "product_id")
        .select("product_type", "product_id", "count")
    )
    purchases = (
        star[ORDER]
        .filter(order_date.isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )
    candidates = get_top_unowned_candidates(
        wanted=audience.select("customer_id", "favourite_category").toDF(
            "owner", "shelf"
        ),
        shelves=recent_sales.toDF("shelf", "item", "sold"),
        owned=purchases.join(audience, "customer_id", "left_semi").toDF(
            "owner", "item"
        ),
        order=[F.desc("sold"), "item"],
        k=1,
    )
    offers = candidates.groupBy("owner").agg(F.min_by("item", "place"))
    with_offers = audience.join(
        offers.toDF("customer_id", "offer_product_id"), "customer_id", "left"
    )
    return with_offers.select(
        "customer_id",
        "customer_email",
        "count_order",
        "last_order_date",
        "favourite_category",
        "offer_product_id",
    )
