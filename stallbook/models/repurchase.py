"""Predict the probability that a customer orders again within a quarter."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.session import materialise
from stallbook.warehouse.star import read_orders


def _build_snapshots(orders: DataFrame, cut_off: date, num_quarters: int) -> DataFrame:
    """Build point-in-time customer features and labels at the cut-off and at earlier quarters."""
    order_date = F.col("order_created_date")
    snapshot_date = F.col("start")
    is_historical = order_date < snapshot_date
    age_days = F.when(is_historical, F.datediff(snapshot_date, order_date))
    return (
        orders.filter(order_date.isNotNull())
        .groupBy("customer_id", order_date)
        .count()
        .withColumn("quarters_back", F.explode(F.lit(list(range(num_quarters + 1)))))
        .withColumn("start", F.add_months(F.lit(cut_off), -3 * F.col("quarters_back")))
        .groupBy("customer_id", "quarters_back")
        .agg(
            F.sum(F.when(is_historical, F.col("count"))).alias("count_order"),
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count(age_days).alias("visits"),
            F.count_if(age_days <= 365).alias("visits_in_year"),
            F.count_if(age_days <= 91).alias("visits_in_quarter"),
            F.bool_or(
                ~is_historical & (order_date < F.add_months(snapshot_date, 3))
            ).alias("ordered_again"),
        )
        .filter(F.col("visits") > 0)
    )


def _build_features() -> dict[str, Column]:
    history_cols = (
        "recency_days",
        "tenure_days",
        "visits",
        "visits_in_year",
        "visits_in_quarter",
    )
    features = {f"log_{name}": F.log1p(name) for name in history_cols}
    # Scale recency by visit rate: inactivity is a stronger signal for frequent customers.
    features["visits_missed"] = F.log1p(F.expr("recency_days * visits / tenure_days"))
    features["years_silent"] = F.col("recency_days") / 365
    features["same_season"] = (F.pmod("quarters_back", 4) == 0).cast("double")
    return features


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Return the fitted probability as a column expression, constant if all labels are equal."""
    num_examples, num_positives = training_df.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    features = _build_features()
    labelled = training_df.withColumns(
        features | {"label": F.col("ordered_again").cast("double")}
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        assembler.transform(labelled)
    )
    terms = zip(features.values(), model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(feature * weight for feature, weight in terms)
    return 1 / (1 + F.exp(-log_odds))


def score_repurchase(
    orders: DataFrame, cut_off: date, training_quarters: int = 4
) -> DataFrame:
    """Predict each customer's ``probability`` of ordering in the quarter starting at ``cut_off``.

    A logistic regression is trained on outcomes in the ``training_quarters`` before the cut-off,
    with features from the customer's full history up to each quarter. For model evaluation,
    ``ordered_again`` holds the actual outcome after the cut-off, as far as ``orders`` covers it.
    """
    snapshots = materialise(_build_snapshots(orders, cut_off, training_quarters))
    probability = _fit_logistic_regression(
        snapshots.filter(F.col("quarters_back") > 0)
    ).alias("probability")
    current_snapshot = snapshots.filter(F.col("quarters_back") == 0)
    output_cols = ("customer_id", "count_order", "recency_days", "ordered_again")
    return current_snapshot.select(*output_cols, probability)


def repurchase_scores(
    spark: SparkSession,
    warehouse_dir: str,
    cut_off: date = date(2024, 10, 1),
    training_quarters: int = 4,
) -> DataFrame:
    """Score repurchase probability so the loyalty programme can target at-risk customers."""
    return score_repurchase(
        read_orders(spark, warehouse_dir), cut_off, training_quarters
    )
