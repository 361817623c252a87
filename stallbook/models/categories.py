"""Predict a product's category from its name and description."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import normalise_text
from stallbook.functions.periods import timestamp_literal
from stallbook.operators.joins import lookup_join
from stallbook.warehouse.entities import PRODUCT
from stallbook.warehouse.star import read_dimension

# Pseudo-count added to the denominator of a word's precision, to down-weight rare words.
SMOOTHING_COUNT = 2
# Exponent applied to a word's precision, so one discriminative word outweighs many generic ones.
VOTE_EXPONENT = 3


def _extract_words(products: DataFrame, passthrough_col: str) -> DataFrame:
    """Return one row per distinct word in a product's full name and description, in any script."""
    text = F.lower(F.concat_ws(" ", "product_name", "product_description"))
    words = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    return products.select(passthrough_col, F.explode(words).alias("word"))


def predict_categories(labelled: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to ``products``, training on the ``label`` column of ``labelled``.

    Each word in a product votes for each label, weighted by its precision: that label's share of
    the labelled products containing the word. Marketing terms common to all categories therefore
    carry almost no weight, regardless of description length. The model is a table joined to the
    products' words, so vocabulary size is unlimited. Products with only out-of-vocabulary words
    fall back to the most frequent label.
    """
    doc_frequency = F.sum("count").over(Window.partitionBy("word"))
    # Scale to integers so identical texts get identical scores regardless of summation order.
    weight = F.ceil(
        1e9 * F.pow(F.col("count") / (doc_frequency + SMOOTHING_COUNT), VOTE_EXPONENT)
    )
    model = (
        _extract_words(labelled, "label")
        .groupBy("word", "label")
        .count()
        .withColumn("weight", weight)
        .groupBy("word")
        .agg(F.collect_list(F.struct("label", "weight")).alias("votes"))
    )
    predictions = (
        lookup_join(_extract_words(products, "product_id"), model, ["word"])
        .select("product_id", F.inline("votes"))
        .groupBy("product_id", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("product_id")
        .agg(F.min(F.struct(-F.col("weight"), "label"))["label"].alias("voted"))
    )
    majority_label = labelled.agg(F.mode("label", deterministic=True)).scalar()
    return products.join(predictions, "product_id", "left").select(
        *products.columns, F.coalesce("voted", majority_label).alias("predicted_type")
    )


def product_category_imputation(
    spark: SparkSession, warehouse_dir: str, cut_off: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Predict categories for unlabelled products and all those loaded at or after ``cut_off``."""
    products = read_dimension(spark, warehouse_dir, PRODUCT).withColumn(
        "label", normalise_text("product_type")
    )
    is_training = F.col("label").isNotNull() & (
        F.col("load_dttm") < timestamp_literal(cut_off)
    )
    predictions = predict_categories(
        products.filter(is_training), products.filter(~is_training)
    )
    return predictions.select(
        "product_id", F.col("label").alias("known_type"), "predicted_type"
    )
