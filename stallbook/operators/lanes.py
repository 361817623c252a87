"""Two-stage global aggregation, so that no single task merges all partial aggregates."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# With a million input tasks, each bucket and the final stage merge about 1,000 partial aggregates.
NUM_BUCKETS = 1024


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group ``df`` into at most :data:`NUM_BUCKETS` buckets. Each partition maps to one bucket."""
    return df.withColumn("_lane", F.spark_partition_id() % NUM_BUCKETS).groupBy("_lane")
