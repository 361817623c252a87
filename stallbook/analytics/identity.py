"""Identity resolution for customer accounts across the sources and the warehouse.

Queries read the sources from ``folder``, which is also the default for ``warehouse_path``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import normalise_text, is_key_complete
from stallbook.operators.components import connected_components
from stallbook.operators.joins import lookup_join
from stallbook.operators.near_texts import join_within_one_edit
from stallbook.sources.feeds import FEEDS
from stallbook.sources.reader import read_table, read_tables
from stallbook.sources.tables import EXT_CUSTOMERS
from stallbook.warehouse.entities import CUSTOMER
from stallbook.warehouse.star import read_dimension

# Account origins, in priority order for choosing a person's canonical account.
ORIGINS = ("warehouse", "external")


def source_customer_crosswalk(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Map each source's customer ids, which the load discards, to warehouse ids."""
    tables = [t for feed in FEEDS for t in feed.tables if "customer_email" in t.columns]
    customers = read_dimension(spark, warehouse_path or folder, CUSTOMER)
    source_dfs = (
        df.select(
            F.lit(table.name).alias("source_table"),
            F.col("customer_id").alias("source_customer_id"),
            *CUSTOMER.key,
        )
        for table, df in zip(tables, read_tables(spark, folder, *tables))
    )
    accounts = (
        reduce(DataFrame.unionByName, source_dfs)
        .filter(F.col("source_customer_id").isNotNull())
        .groupBy("source_table", "source_customer_id", *CUSTOMER.key)
        .agg(F.count("*").alias("source_rows"))
    )
    ids = customers.groupBy(*CUSTOMER.key).agg(
        F.min("customer_id").alias("warehouse_customer_id")
    )
    crosswalk = lookup_join(accounts, ids, CUSTOMER.key, "left")
    return crosswalk.select(*accounts.columns, "warehouse_customer_id")


def find_probable_matches(external: DataFrame, customers: DataFrame) -> DataFrame:
    """Find account pairs with the same birthday and names within edit distance 1, ignoring case.

    External rows that the load already matches by exact name and email are excluded.
    """

    def select_match_keys(df: DataFrame, origin: str) -> DataFrame:
        account = F.col("customer_id").alias(f"{origin}_customer_id")
        df = df.select(
            account, "customer_birthday", normalise_text("customer_name").alias("name")
        )
        return df.filter(is_key_complete(df.columns))

    known_keys = customers.select(*CUSTOMER.key).distinct()
    unmatched = lookup_join(external, known_keys, CUSTOMER.key, "left_anti")
    join_inputs = select_match_keys(
        unmatched, "external"
    ).distinct(), select_match_keys(customers, "warehouse")
    return (
        join_within_one_edit(*join_inputs, "customer_birthday", "name")
        .groupBy("external_customer_id", "warehouse_customer_id")
        .agg(F.min("edits").alias("name_edits"))
    )


def external_customer_matches(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Find warehouse customers who probably use the acquired site under another email."""
    customers = read_dimension(spark, warehouse_path or folder, CUSTOMER)
    return find_probable_matches(read_table(spark, folder, EXT_CUSTOMERS), customers)


def resolve_identities(df: DataFrame) -> DataFrame:
    """Return each ``account`` with its cluster's minimum account (``person``) and size.

    ``df`` has customer columns and a non-unique ``account``. Accounts are linked transitively by a
    shared match key: either email, or name and birthday. Each account is linked to the minimum
    account with the same key rather than to all of them, so the edge count stays linear even for
    very common keys.
    """
    name = normalise_text("customer_name")
    email = normalise_text("customer_email")
    # A match key is null if any of its fields is null.
    match_keys = F.array(
        F.concat(F.lit("email "), email),
        F.concat(
            F.lit("born "), F.col("customer_birthday").cast("string"), F.lit(" "), name
        ),
    )
    account_keys = df.select("account", F.explode(match_keys).alias("trait")).dropna(
        subset="trait"
    )
    shared_keys = (
        account_keys.groupBy("trait")
        .agg(F.min("account").alias("b"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(account_keys, shared_keys, ["trait"]).select(
        F.col("account").alias("a"), "b"
    )
    members = connected_components(edges).withColumnRenamed("node", "account")
    clusters = members.groupBy("component").agg(
        F.min("account").alias("person"), F.count("*").alias("accounts")
    )
    linked_accounts = lookup_join(members, clusters, ["component"])
    return (
        df.select("account")
        .distinct()
        .join(linked_accounts, "account", "left")
        .select(
            "account",
            F.coalesce("person", "account").alias("person"),
            F.coalesce("accounts", F.lit(1)).alias("accounts"),
        )
    )


def customer_identity_clusters(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Map every warehouse and acquired-site account to its resolved identity."""
    customers = read_dimension(spark, warehouse_path or folder, CUSTOMER)
    account_dfs = (
        df.withColumn(
            "account", F.struct(F.lit(origin_index).alias("origin"), "customer_id")
        )
        .filter(F.col("customer_id").isNotNull())
        .select("account", "customer_name", "customer_birthday", "customer_email")
        for origin_index, df in enumerate(
            [customers, read_table(spark, folder, EXT_CUSTOMERS)]
        )
    )
    origins = F.lit(list(ORIGINS))
    return resolve_identities(reduce(DataFrame.unionByName, account_dfs)).select(
        origins[F.col("account.origin")].alias("origin"),
        F.col("account.customer_id").alias("customer_id"),
        origins[F.col("person.origin")].alias("person_origin"),
        F.col("person.customer_id").alias("person_id"),
        "accounts",
    )
