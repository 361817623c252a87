"""Segment customers by the distribution of their orders across categories."""

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.analytics.interests import category_shares
from stallbook.operators.joins import lookup_join
from stallbook.operators.ordered import add_exclusive_running_sum
from stallbook.session import materialise
from stallbook.warehouse.entities import PRODUCT
from stallbook.warehouse.star import read_orders


def _sum_over_map(map_col: str, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(key, value)`` over the entries of a map column."""
    terms = F.map_values(F.transform_values(map_col, term_fn))
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def segment_customers(orders: DataFrame, k: int = 8, seed: int = 1) -> DataFrame:
    """Cluster customers' category-share profiles with k-means and compute centroid distances.

    Each category is a dimension, with no limit on their number. Profiles are sparse and hold only
    the categories the customer bought. ``squared_distance`` is measured to the unweighted mean of
    the segment's profiles.
    """
    shares = materialise(category_shares(orders))
    categories = shares.select("product_type").distinct().withColumn("all", F.lit(0))
    categories = add_exclusive_running_sum(
        categories, ["all"], ["product_type"], F.lit(1), "dimension"
    )
    entries = F.sort_array(F.collect_list(F.struct("dimension", "customer_share")))
    profiles = materialise(
        shares.join(categories, "product_type")
        .groupBy("customer_id")
        .agg(F.sum("count_order").alias("count_order"), entries.alias("entries"))
    ).withColumn("profile", F.map_from_entries("entries"))
    segmented = _assign_segments(profiles, k, seed)
    segment_sizes = segmented.groupBy("segment").count()
    centroid_entry = F.struct("key", F.col("shares") / F.col("count"))
    centroids = (
        segmented.select("segment", F.explode("profile"))
        .groupBy("segment", "key")
        .agg(F.sum("value").alias("shares"))
        .join(segment_sizes, "segment")
        .groupBy("segment")
        .agg(F.map_from_entries(F.collect_list(centroid_entry)).alias("centre"))
        .withColumn(
            "centre_norm", _sum_over_map("centre", lambda _, share: share * share)
        )
    )
    squared_distance = F.col("centre_norm") + _sum_over_map(
        "profile",
        lambda category, share: share * (share - 2 * F.col("centre")[category]),
    )
    return lookup_join(segmented, centroids, ["segment"]).select(
        "customer_id",
        "count_order",
        "segment",
        F.greatest(squared_distance, F.lit(0.0)).alias("squared_distance"),
    )


def _sparse_vector(map_col: str, size: int) -> Column:
    """Convert a map to a sparse vector via JSON, since Spark has no function to build one."""
    indices = F.map_keys(map_col).alias("indices")
    values = F.map_values(map_col).alias("values")
    vector_struct = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), indices, values
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _assign_segments(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    max_index = F.max(F.array_max(F.map_keys("profile")))
    min_profile, max_profile, max_index = profiles.agg(
        F.min("entries"), F.max("entries"), max_index
    ).first()
    if min_profile == max_profile:
        # k-means requires at least two distinct points.
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", _sparse_vector("profile", max_index + 1)
    )
    model = KMeans(k=k, seed=seed, predictionCol="segment").fit(features_df)
    return materialise(model.transform(features_df).drop("features"))


def customer_interest_segments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Cluster the warehouse's customers into eight segments by the categories they buy."""
    return segment_customers(read_orders(spark, warehouse_dir, PRODUCT))
