"""Order-dependent calculations over groups that may be too large for one task.

A standard window sorts each group in a single task. To handle skew, rows are range-partitioned
into partitions of similar size, regardless of group boundaries. The window runs within each
partition, and one value is propagated for a group that continues into the next partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.session import materialise

SortOrder = Sequence[str | Column]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    No range partitioning is needed: Spark limits each task to ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def add_exclusive_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the group's preceding rows. ``order_by`` must have no ties."""
    partitioned_df = _range_partition(
        df.withColumn("_amount", amount), group_cols, order_by
    )

    def sum_preceding(partition_cols: Sequence[str], sort_cols: SortOrder) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.sum("_amount").over(window)

    partition_totals_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        F.sum("_amount").alias("_amount")
    )
    local_sum_df = partitioned_df.withColumn(
        output_col, sum_preceding([*group_cols, "_slice"], order_by)
    )
    joined_df = _propagate_across_partitions(
        local_sum_df,
        partition_totals_df,
        group_cols,
        sum_preceding(group_cols, ["_slice"]),
    )
    running_sum = F.zeroifnull(output_col) + F.zeroifnull("_carried")
    return joined_df.select(*df.columns, running_sum.alias(output_col))


def add_lag_column(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add the value of ``column`` from the previous row in the group as ``output_col``.

    ``column`` must be non-null and ``order_by`` must have no ties.
    """
    partitioned_df = _range_partition(df, group_cols, order_by)

    def lag(partition_cols: Sequence[str], sort_cols: SortOrder) -> Column:
        return F.lag(column).over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )

    last_value = F.max_by(column, F.struct(*order_by)).alias(column)
    last_values_df = partitioned_df.groupBy(*group_cols, "_slice").agg(last_value)
    local_lag_df = partitioned_df.withColumn(
        output_col, lag([*group_cols, "_slice"], order_by)
    )
    joined_df = _propagate_across_partitions(
        local_lag_df, last_values_df, group_cols, lag(group_cols, ["_slice"])
    )
    return joined_df.select(
        *df.columns, F.coalesce(output_col, "_carried").alias(output_col)
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition ``df`` and record each row's partition ID in ``_slice``.

    Boundaries are sampled, so the result is materialised to keep them identical for all consumers.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by)
    return materialise(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _propagate_across_partitions(
    df: DataFrame,
    partition_agg_df: DataFrame,
    group_cols: Sequence[str],
    carry_expr: Column,
) -> DataFrame:
    """Add ``_carried``, the value propagated from the group's preceding partitions.

    Only a partition's first group can start in an earlier partition, so at most one row per
    partition is broadcast.
    """
    join_key = F.struct("_slice", *group_cols)
    carry_df = partition_agg_df.select(
        join_key.alias("_place"), carry_expr.alias("_carried")
    )
    carry_df = carry_df.filter(F.col("_carried").isNotNull())
    return df.join(F.broadcast(carry_df), join_key == F.col("_place"), "left")
