"""Graph analytics on craftsmen linked by shared customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.communities import bipartite_communities
from stallbook.operators.joins import lookup_join
from stallbook.operators.ordered import add_lag_column
from stallbook.operators.pagerank import pagerank
from stallbook.session import materialise
from stallbook.warehouse.star import read_orders


def _read_dated_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_orders(spark, folder).filter(F.col("order_created_date").isNotNull())
    return orders.select(
        "customer_id", "order_created_date", "order_id", "craftsman_id"
    )


def craftsman_network_rank(
    spark: SparkSession, folder: str, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank of craftsmen, using customer transitions between them as weighted edges."""
    orders = _read_dated_orders(spark, folder)
    sort_cols = ["order_created_date", "order_id"]
    edges = materialise(
        add_lag_column(orders, ["customer_id"], sort_cols, "craftsman_id", "sender")
        .filter(F.col("sender") != F.col("craftsman_id"))
        .groupBy("sender", F.col("craftsman_id").alias("receiver"))
        .agg(F.count("*").alias("weight"))
    )
    craftsmen = orders.select(F.col("craftsman_id").alias("node")).distinct()
    scores = pagerank(craftsmen, edges, iterations, damping).toDF(
        "craftsman_id", "score"
    )
    in_weights = (
        edges.groupBy("receiver").sum("weight").toDF("craftsman_id", "incoming_moves")
    )
    return scores.join(in_weights, "craftsman_id", "left").fillna({"incoming_moves": 0})


def build_loyalty_edges(orders: DataFrame, min_days: int = 2) -> DataFrame:
    """Build edges for customer-craftsman pairs with orders on at least ``min_days`` distinct days.

    An edge's ``weight`` is its share of the customer's purchase days summed over all craftsmen, in
    parts per million and rounded up. This normalisation stops a wholesale buyer from outweighing
    other customers and merging the whole marketplace into one community.
    """
    days = F.count_distinct("order_created_date").alias("days")
    purchase_days = materialise(orders.groupBy("customer_id", "craftsman_id").agg(days))
    totals = purchase_days.groupBy("customer_id").agg(F.sum("days").alias("all_days"))
    edges = lookup_join(
        purchase_days.filter(F.col("days") >= min_days), totals, ["customer_id"]
    )
    weight = F.ceil(1_000_000 * F.col("days") / F.col("all_days")).alias("weight")
    return edges.select("customer_id", "craftsman_id", weight)


def buyer_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of craftsmen and their repeat customers, for joint promotions.

    Returns one row per customer or craftsman with a loyalty edge, including the community's
    craftsman and customer counts. A community's id is its lowest craftsman id.
    """
    customers, craftsmen = bipartite_communities(
        build_loyalty_edges(_read_dated_orders(spark, folder))
    )
    members = craftsmen.withColumn("member_kind", F.lit("craftsman")).unionByName(
        customers.withColumn("member_kind", F.lit("customer"))
    )
    is_craftsman = F.col("member_kind") == "craftsman"
    communities = members.groupBy("community").agg(
        F.min(F.when(is_craftsman, F.col("node"))).alias("community_id"),
        F.count_if(is_craftsman).alias("craftsmen"),
        F.count_if(~is_craftsman).alias("customers"),
    )
    return lookup_join(members, communities, ["community"]).select(
        "community_id",
        "member_kind",
        F.col("node").alias("member_id"),
        "craftsmen",
        "customers",
    )
