"""Surrogate id generation without a sequence, a global sort or a counting pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.session import get_shuffle_partitions

# Multiple hash buckets (lanes) per partition reduce skew when buckets are hashed to partitions.
LANES_PER_PARTITION = 16


def assign_surrogate_ids(
    df: DataFrame, key: Sequence[str], column: str, max_id: int
) -> DataFrame:
    """Assign an id above ``max_id`` to each row without one. ``df`` must be unique on ``key``.

    Keys are hashed into n buckets, and bucket k assigns the offsets k + 1, k + 1 + n, k + 1 + 2n
    and so on in key order. Buckets fill evenly, so there are few gaps. Ids depend only on the set
    of keys, so a task retried after an executor failure assigns the same ids.
    """
    num_buckets = LANES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    existing_id = F.col(column) if column in df.columns else F.lit(None).cast("bigint")
    running_window = (
        Window.partitionBy("_lane")
        .orderBy(*key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    index_in_bucket = F.count_if(existing_id.isNull()).over(running_window) - 1
    new_id = F.try_add(
        F.lit(max_id), index_in_bucket * num_buckets + F.col("_lane") + 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*key), F.lit(num_buckets)))
        .withColumn(column, F.coalesce(existing_id, new_id))
        .drop("_lane")
    )


def require_unique(df: DataFrame, column: str) -> None:
    """Raise ``ValueError`` if ``column`` contains duplicate non-null values."""
    duplicate_count = df.agg(F.count(column) - F.count_distinct(column)).first()[0]
    if duplicate_count:
        raise ValueError(f"{duplicate_count} rows repeat a value of {column}")
