"""Recommend products a customer has not yet bought, mostly from craftsmen they have bought from."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.operators.ordered import top_k
from stallbook.operators.shelves import get_top_unowned_candidates
from stallbook.session import run_concurrently, materialise
from stallbook.warehouse.star import read_orders

# Half-life of the exponential decay applied to an order's contribution to product popularity.
HALF_LIFE_DAYS = 180


def recommend_products(orders: DataFrame, as_of_date: date, k: int = 10) -> DataFrame:
    """Return each customer's top ``k`` products in ``orders``, excluding their past purchases.

    The score estimates the probability that the customer orders the product next, as the maximum
    over two candidate sources. The first multiplies the craftsman's share of the customer's orders
    by the product's share of that craftsman's recency-weighted sales. The second is the product's
    share of recency-weighted sales across the catalogue. Within a candidate group (``shelf``) the
    ranking is the same for all customers, so the exact top ``k`` can be taken from the top of a few
    groups without scoring every customer-product pair.
    """
    recency_weight = F.pow(
        0.5, F.datediff(F.lit(as_of_date), "order_created_date") / HALF_LIFE_DAYS
    )
    # Scale to integers so that sums and ties do not depend on row order.
    sales = orders.groupBy("craftsman_id", F.col("product_id").alias("item")).agg(
        F.sum(F.floor(1e6 * recency_weight) + 1).alias("sold")
    )
    owner = F.col("customer_id").alias("owner")
    sales, interactions, owned = run_concurrently(
        orders.sparkSession,
        lambda: materialise(sales),
        lambda: materialise(orders.groupBy(owner, "craftsman_id").count()),
        lambda: materialise(
            orders.select(owner, F.col("product_id").alias("item")).distinct()
        ),
    )
    customers = interactions.groupBy("owner").agg(F.sum("count").alias("orders"))

    def score_candidates(affinities: DataFrame, group_sales: DataFrame) -> DataFrame:
        group_sales = group_sales.toDF("shelf", "item", "sold")
        affinities = affinities.toDF("owner", "shelf", "chance", "shelf_sold")
        score = F.col("chance") * F.col("sold") / F.col("shelf_sold")
        candidates = get_top_unowned_candidates(
            affinities, group_sales, owned, [F.desc("sold"), "item"], k
        )
        return candidates.select("owner", "item", score.alias("score"))

    def get_craftsman_candidates() -> DataFrame:
        totals = sales.groupBy("craftsman_id").agg(F.sum("sold").alias("sold"))
        with_totals = lookup_join(
            lookup_join(interactions, customers, ["owner"]), totals, ["craftsman_id"]
        )
        affinities = with_totals.selectExpr(
            "owner", "craftsman_id", "count / orders", "sold"
        )
        return score_candidates(affinities, sales)

    def get_catalogue_candidates() -> DataFrame:
        catalogue = sales.groupBy(F.lit("catalogue"), "item").sum("sold")
        total_sold = sales.agg(F.sum("sold")).scalar()
        affinities = customers.select(
            "owner", F.lit("catalogue"), F.lit(1.0), total_sold
        )
        return score_candidates(affinities, catalogue)

    all_candidates = DataFrame.union(
        *run_concurrently(
            orders.sparkSession, get_craftsman_candidates, get_catalogue_candidates
        )
    )
    scored = all_candidates.groupBy("owner", "item").max("score")
    scored = scored.toDF("customer_id", "product_id", "score")
    ranked = top_k(
        scored, ["customer_id"], [F.desc("score"), "product_id"], k, "list_rank"
    )
    return ranked.select("customer_id", "list_rank", "product_id", "score")


def product_recommendations(
    spark: SparkSession, warehouse_dir: str, cut_off: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on orders before ``cut_off``."""
    training_orders = read_orders(spark, warehouse_dir).filter(
        F.col("order_created_date") < cut_off
    )
    return recommend_products(training_orders, cut_off)
