"""Pre-load checks: schema inventory, column profiling and join audits."""

from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import is_key_complete
from stallbook.operators.joins import lookup_join
from stallbook.operators.lanes import group_by_bucket
from stallbook.session import run_concurrently
from stallbook.sources.feeds import EXTERNAL_FEED, FEEDS, Feed, Lookup, read_feeds
from stallbook.sources.footers import stored_columns
from stallbook.sources.reader import table_path
from stallbook.sources.tables import Table
from stallbook.warehouse.entities import ENTITIES, ORDER

# The standard SQL names of the column types that the tables declare.
SQL_TYPE_NAMES = {
    "bigint": "bigint",
    "string": "character varying",
    "date": "date",
    "timestamp_ntz": "timestamp without time zone",
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def schema_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored and declared columns of the warehouse and external feed, using file footers.

    If a table's files disagree, the worst problem is reported: a type mismatch takes precedence
    over a missing column.
    """
    tables = [*(entity.table for entity in ENTITIES), *EXTERNAL_FEED.tables]
    readers = (
        partial(stored_columns, spark, table, table_path(folder, table))
        for table in tables
    )
    inventory = []
    for table, columns in zip(tables, run_concurrently(spark, *readers)):
        by_severity = sorted(
            columns, key=lambda c: (c not in table.columns.items(), c[1] or "")
        )
        for name, data_type in dict(by_severity).items():
            sql_type = data_type and SQL_TYPE_NAMES.get(data_type, "other")
            inventory.append(
                (table.name, name, sql_type, table.columns.get(name) == data_type)
            )
    schema = (
        "table_name string, column_name string, data_type string, as_declared boolean"
    )
    return spark.createDataFrame(inventory, schema)


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute null and blank counts, maximum length and an HLL sketch per column and bucket."""

    def build_profile_sql(name: str, data_type: str) -> str:
        blank_count = (
            f"count_if(trim({name}) = '')" if data_type == "string" else "null"
        )
        max_length = f"max(length({name}))" if data_type == "string" else "null"
        # Hash the value first because the sketch does not support dates and ignores empty strings.
        hashed = f"if({name} is null, null, xxhash64({name}))"
        return f"""struct(
            '{name}' as column_name,
            count(*) as row_count,
            count(*) - count({name}) as null_count,
            cast({blank_count} as bigint) as blank_count,
            cast({max_length} as int) as max_length,
            hll_sketch_agg({hashed}, {SKETCH_PRECISION}) as sketch
        )"""

    profiles = F.expr(
        f"array({', '.join(starmap(build_profile_sql, table.columns.items()))}) as profiles"
    )
    # An empty table has no buckets, so add a zero-row profile to ensure its columns are listed.
    bucket_profiles = (
        group_by_bucket(df)
        .agg(profiles)
        .select("profiles")
        .union(df.limit(0).agg(profiles))
    )
    return bucket_profiles.select(
        F.lit(table.name).alias("table_name"), F.inline("profiles")
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the eight source tables, scanning each table once."""
    profiles = (
        profile_columns(df, table) for table, df in read_feeds(spark, folder).items()
    )
    by_column = reduce(DataFrame.unionByName, profiles).groupBy(
        "table_name", "column_name"
    )
    return by_column.agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "null_count", "blank_count")
        ),
        F.max("max_length").alias("max_length"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
    )


def audit_lookup(
    orders_df: DataFrame, lookup_df: DataFrame, lookup: Lookup
) -> DataFrame:
    """Count orders a lookup would drop or fan out, using per-key row counts instead of a join."""
    combined_keys = orders_df.select(
        *lookup.key, F.lit(True).alias("is_order")
    ).unionByName(lookup_df.select(*lookup.key, F.lit(False).alias("is_order")))
    key_counts = combined_keys.groupBy(*lookup.key).agg(
        F.count_if("is_order").alias("orders"),
        F.count_if(~F.col("is_order")).alias("entries"),
    )
    order_count = F.col("orders")
    lookup_count = F.col("entries")
    is_complete = is_key_complete(lookup.key)

    def sum_if(amount: Column | int, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))

    return key_counts.agg(
        F.lit(lookup.table.name).alias("lookup_table"),
        sum_if(order_count, F.lit(True)).alias("order_rows"),
        sum_if(order_count, ~is_complete).alias("null_key_rows"),
        sum_if(order_count, is_complete & (lookup_count == 0)).alias("orphan_rows"),
        sum_if(order_count, is_complete & (lookup_count > 1)).alias("multiplied_rows"),
        sum_if(order_count * lookup_count, is_complete).alias("matched_pairs"),
        sum_if(1, is_complete & (lookup_count > 1)).alias("repeated_keys"),
        sum_if(lookup_count, ~is_complete | (order_count == 0)).alias(
            "unused_lookup_rows"
        ),
    )


def audit_source_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each lookup join in the source feeds independently."""
    feeds = [feed for feed in FEEDS if feed.lookups]
    source_dfs = read_feeds(spark, folder, feeds)
    audits = (
        audit_lookup(source_dfs[feed.orders], source_dfs[lookup.table], lookup)
        for feed in feeds
        for lookup in feed.lookups
    )
    return reduce(DataFrame.unionByName, audits)


def find_source_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return source orders with no matching lookup row, so they can be fixed upstream.

    There is one row per distinct order and unmatched ``lookup_table``; ``source_rows`` counts its
    occurrences. If ``lost`` is true, the order is never staged and therefore never quarantined.
    """
    feeds = [feed for feed in FEEDS if feed.lookups]
    source_dfs = read_feeds(spark, folder, feeds)

    def find_orphans(feed: Feed, lookup: Lookup) -> DataFrame:
        keys = source_dfs[lookup.table].select(*lookup.key).distinct()
        return lookup_join(
            source_dfs[feed.orders], keys, lookup.key, "left_anti"
        ).select(
            F.lit(feed.name).alias("source_name"),
            F.lit(lookup.table.name).alias("lookup_table"),
            "order_id",
            *ORDER.key,
            F.lit(not lookup.optional).alias("lost"),
        )

    orphan_dfs = (
        find_orphans(feed, lookup) for feed in feeds for lookup in feed.lookups
    )
    orphans = reduce(DataFrame.unionByName, orphan_dfs)
    return orphans.groupBy(*orphans.columns).agg(F.count("*").alias("source_rows"))
