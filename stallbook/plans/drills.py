"""Restart simulations: interrupt a job at its riskiest point and report each stage's stored state.

They let a team verify recovery on its own storage and data. Every step reopens its location, so
steps share only persisted state.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.defaults import LAST_REFRESH, RUN_TIME
from stallbook.functions.periods import timestamp_literal
from stallbook.operators.merge import OnMatch
from stallbook.reports.customer import CustomerReport
from stallbook.session import new_scratch_path
from stallbook.sources.feeds import read_staged
from stallbook.warehouse.load import Warehouse, load_sources
from stallbook.warehouse.star import Star


def simulate_warehouse_load_restart(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Interrupt a load between dimensions and facts, resume and rerun it, and return row counts."""
    location = location or new_scratch_path(spark, "warehouse")
    initial_warehouse = Warehouse.adopt(spark, location, folder, reported=False)
    counts = []

    def record_counts(stage: str) -> None:
        counts.extend(
            df.agg(
                F.lit(stage).alias("stage"),
                F.lit(entity.table.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(entity.id).alias("distinct_ids"),
                F.count_if(initial_warehouse.known_id(entity).isNull()).alias(
                    "rows_inserted"
                ),
                F.count_if(F.col("load_dttm") == timestamp_literal(RUN_TIME)).alias(
                    "rows_stamped"
                ),
            )
            for entity, df in Warehouse.open(spark, location).star().tables.items()
        )

    staged = read_staged(spark, folder)
    Warehouse.open(spark, location).start_load(staged, RUN_TIME, OnMatch.RESTAMP)
    Warehouse.open(spark, location).finish_load()
    record_counts("after_restart")
    load_sources(spark, folder, location, RUN_TIME, OnMatch.RESTAMP)
    record_counts("after_repeat")
    return reduce(DataFrame.unionByName, counts)


def simulate_customer_report_restart(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Interrupt a refresh between write and publish, rerun it twice, and return monthly totals."""
    location = location or new_scratch_path(spark, "customer-report")
    star = Star.read(spark, folder)
    snapshots = []

    def record_snapshot(stage: str) -> None:
        df = CustomerReport.open(spark, location).rows()
        snapshots.append(df.withColumn("stage", F.lit(stage)))

    CustomerReport.open(spark, location).refresh(star, as_of=LAST_REFRESH)
    record_snapshot("first_run")
    CustomerReport.open(spark, location).prepare(star)
    record_snapshot("after_stop")
    CustomerReport.open(spark, location).refresh(star)
    record_snapshot("after_restart")
    CustomerReport.open(spark, location).refresh(star)
    record_snapshot("after_repeat")
    return (
        reduce(DataFrame.unionByName, snapshots)
        .groupBy("stage", "report_period")
        .agg(
            F.count("*").alias("report_rows"),
            F.sum("count_order").alias("count_order"),
            F.sum("customer_money_pay").alias("customer_money_pay"),
        )
    )
