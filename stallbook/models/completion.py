"""Predict an order's completion time in days from features available at order creation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.periods import completion_days
from stallbook.session import materialise
from stallbook.warehouse.entities import PRODUCT
from stallbook.warehouse.star import read_orders

# Categorical features, each with its own multiplicative effect on completion time.
FACTORS = ("product_type", "craftsman_id", "month_of_year")
# Prior strength: shrinks each multiplier towards 1, equivalent to this many baseline orders.
PRIOR_ORDERS = 1.0


def _with_effects(
    df: DataFrame, effects: dict[str, DataFrame]
) -> tuple[DataFrame, Column]:
    """Join the fitted effects and return their sum. Null is its own level; unseen levels add 0."""
    total_effect = F.lit(0.0)
    for factor, effect_df in effects.items():
        level_col = f"{factor}_level"
        effect_col = f"{factor}_effect"
        df = df.join(
            effect_df.toDF(level_col, effect_col),
            F.col(factor).eqNullSafe(F.col(level_col)),
            "left",
        )
        total_effect += F.zeroifnull(effect_col)
    return df, total_effect


def predict_days(
    completed_orders: DataFrame, orders: DataFrame, num_iterations: int = 2
) -> DataFrame:
    """Add ``predicted_days`` to ``orders``, training on the ``days`` of ``completed_orders``.

    The model is a baseline duration with multiplicative category, craftsman and season effects.
    It is fitted in log space by backfitting each factor to the residuals of the others, so it
    predicts the typical duration without being skewed by a few very late orders. Effects are stored
    as DataFrames rather than in a model object, so the number of craftsmen is unlimited.
    """
    month_of_year = F.month("order_created_date")
    group_stats = materialise(
        completed_orders.withColumn("month_of_year", month_of_year)
        .groupBy(*FACTORS)
        .agg(F.count("*").alias("orders"), F.sum(F.log1p("days")).alias("log_days"))
    )
    intercept = group_stats.agg(F.sum("log_days") / F.sum("orders")).first()[0] or 0.0
    effects: dict[str, DataFrame] = {}
    for factor in FACTORS * num_iterations:
        effects.pop(factor, None)
        df, other_effects = _with_effects(group_stats, effects)
        residual_sum = F.sum(
            F.col("log_days") - F.col("orders") * (intercept + other_effects)
        )
        effect = residual_sum / (F.sum("orders") + PRIOR_ORDERS)
        effects[factor] = materialise(df.groupBy(factor).agg(effect))

    df, effect = _with_effects(
        orders.withColumn("month_of_year", month_of_year), effects
    )
    predicted_days = F.greatest(F.expm1(intercept + effect), F.lit(0.0))
    return df.select(*orders.columns, predicted_days.alias("predicted_days"))


def completion_days_forecast(
    spark: SparkSession, warehouse_dir: str, cut_off: date = date(2024, 7, 1)
) -> DataFrame:
    """Return predicted and actual days for orders created on or after ``cut_off``.

    The model is trained on orders completed before the cut-off.
    """
    days = F.when(completion_days() >= 0, completion_days())
    orders = read_orders(spark, warehouse_dir, PRODUCT, how="left").withColumn(
        "days", days
    )
    completed_orders = orders.filter(
        days.isNotNull() & (F.col("order_completion_date") < cut_off)
    )
    predictions = predict_days(
        completed_orders, orders.filter(F.col("order_created_date") >= cut_off)
    )
    return predictions.select(
        "order_id", F.col("days").alias("actual_days"), "predicted_days"
    )
