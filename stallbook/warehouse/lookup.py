"""Resolve staged orders' natural keys to warehouse ids, and find rejected and unmatched orders."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import any_of, is_key_complete
from stallbook.operators.joins import (
    DIGEST_COLUMN,
    flag_bloom_matches,
    lookup_join,
    secondary_digest,
)
from stallbook.session import run_concurrently, materialise
from stallbook.sources.store import Store
from stallbook.sources.tables import STAGING_COLUMNS, Table
from stallbook.warehouse.entities import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ORDER,
    PRODUCT,
    Entity,
)
from stallbook.warehouse.star import Star

# Rejection reasons, each mapped to the columns that must be non-null to load a row as a fact.
NULL_KEY_REASONS = {
    "no_craftsman_key": CRAFTSMAN.key,
    "no_product_key": PRODUCT.key,
    "no_customer_key": CUSTOMER.key,
    "no_created_date": ("order_created_date",),
}
REJECTED_ORDERS = Table(
    "refused_orders", STAGING_COLUMNS | dict.fromkeys(NULL_KEY_REASONS, "boolean")
)
UNMATCHED_ORDERS = Table(
    "unmatched_orders",
    STAGING_COLUMNS | {f"unknown_{d.name}": "boolean" for d in DIMENSIONS},
)
CANDIDATE_FACTS = Table(
    "candidate_facts",
    {name: ORDER.table.columns[name] for name in (*ORDER.key, *ORDER.values)},
)

# Alias the warehouse ids to avoid clashing with the source ids on staged rows.
_MATCHED_ID_COLUMNS = {dimension: f"found_{dimension.id}" for dimension in DIMENSIONS}
_DIGEST_COLUMNS = {dimension: f"{dimension.name}_digest" for dimension in DIMENSIONS}
_KEY_HASH_COLUMNS = ("keys_high", "keys_low")


def refused_orders(staged: DataFrame) -> DataFrame:
    """Return the staged rows with a null key column, flagged with all rejection reasons."""
    reasons = {
        reason: ~is_key_complete(key) for reason, key in NULL_KEY_REASONS.items()
    }
    rejected_df = staged.filter(any_of(reasons.values())).withColumns(reasons)
    return rejected_df.select(*REJECTED_ORDERS.columns)


def build_digest_lookups(store: Store, star: Star) -> dict[Entity, DataFrame]:
    """Build a digest-to-id lookup table for each dimension that has no digest collisions.

    For a key known to exist in such a dimension, joining on its digest is equivalent to joining on
    the natural key. Collisions are detected with a secondary digest to avoid shuffling strings.
    """

    def build_lookup(dimension: Entity) -> DataFrame | None:
        digest_col = _DIGEST_COLUMNS[dimension]
        id_col = _MATCHED_ID_COLUMNS[dimension]
        table = Table(
            f"{dimension.name}_digests", {digest_col: "bigint", id_col: "bigint"}
        )
        keys = star[dimension].filter(is_key_complete(dimension.key))
        keys = keys.groupBy(
            _digest(dimension).alias(digest_col), secondary_digest(dimension.key)
        )
        keys = keys.agg(F.min(dimension.id).alias(id_col))
        ids = keys.groupBy(digest_col).agg(
            F.min(id_col).alias(id_col), F.count("*").alias("keys")
        )
        metrics = store.replace(table, ids, shared=F.count_if(F.col("keys") > 1))
        return None if metrics["shared"] else store.read(table)

    lookups = run_concurrently(
        store.spark, *(partial(build_lookup, d) for d in DIMENSIONS)
    )
    return {
        dimension: ids for dimension, ids in zip(DIMENSIONS, lookups) if ids is not None
    }


def lookup_dimension_ids(
    staged: DataFrame, star: Star, digests: Mapping[Entity, DataFrame] = {}
) -> DataFrame:
    """Add the matching id from each dimension to the staged rows, or null if there is no match.

    Duplicate dimension keys resolve to the smallest id, which prevents join fan-out. With
    ``digests``, the joins use an 8-byte digest instead of the natural key. These must come from
    :func:`build_digest_lookups` on a star that contains every complete staged key.
    """
    staged = staged.select(
        "*", *(_digest(d).alias(_DIGEST_COLUMNS[d]) for d in digests)
    )
    # Join products first, so that their long descriptions pass through at most one join.
    for dimension in (PRODUCT, CRAFTSMAN, CUSTOMER):
        if dimension in digests:
            staged = staged.join(digests[dimension], _DIGEST_COLUMNS[dimension], "left")
        else:
            staged = lookup_join(
                staged, _get_min_id_per_key(star, dimension), dimension.key, "left"
            )
    return staged.drop(*_DIGEST_COLUMNS.values())


def _get_min_id_per_key(star: Star, dimension: Entity) -> DataFrame:
    return (
        star[dimension]
        .groupBy(*dimension.key)
        .agg(F.min(dimension.id).alias(_MATCHED_ID_COLUMNS[dimension]))
    )


def _digest(dimension: Entity) -> Column:
    return F.when(is_key_complete(dimension.key), F.xxhash64(*dimension.key))


def candidate_facts(resolved_df: DataFrame) -> DataFrame:
    """Return the warehouse ids, dates and status of rows that matched all three dimensions."""
    return (
        resolved_df.dropna(subset=list(_MATCHED_ID_COLUMNS.values()))
        .withColumns(
            {
                dimension.id: F.col(id_col)
                for dimension, id_col in _MATCHED_ID_COLUMNS.items()
            }
        )
        .select(*CANDIDATE_FACTS.columns)
    )


def match_orders(
    store: Store, staged: DataFrame, star: Star
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into :func:`candidate_facts` and unmatched rows, flagged by dimension.

    ``staged`` is scanned several times, a few columns at a time, so it should be a stored table.
    The lookup carries only digests, ids, dates and status. Potentially unmatched rows also carry a
    128-bit hash of their keys, used to join the unmatched ones back to their remaining columns.
    """
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    all_keys = Star(
        {d: union_by_name(star[d], staged.select(*d.key)) for d in DIMENSIONS}
    )
    digests = build_digest_lookups(store, all_keys)
    keys = [name for dimension in DIMENSIONS for name in dimension.key]
    maybe_unmatched = ~is_key_complete(keys) | F.lit(len(digests) < len(DIMENSIONS))
    for dimension, ids in digests.items():
        unknown_digests = (
            ids.filter(F.isnull(_MATCHED_ID_COLUMNS[dimension]))
            .select(_DIGEST_COLUMNS[dimension])
            .toDF(DIGEST_COLUMN)
        )
        staged = flag_bloom_matches(
            staged, dimension.key, unknown_digests, f"may_miss_{dimension.name}"
        )
        maybe_unmatched |= F.col(f"may_miss_{dimension.name}")

    key_hashes = {
        name: F.xxhash64(F.lit(name), *keys, *map(F.isnull, keys))
        for name in _KEY_HASH_COLUMNS
    }
    hashed_df = staged.withColumns(
        {name: F.when(maybe_unmatched, value) for name, value in key_hashes.items()}
    )
    lookup_cols = [
        *_KEY_HASH_COLUMNS,
        *_MATCHED_ID_COLUMNS.values(),
        "order_created_date",
        *ORDER.values,
    ]
    resolved_df = materialise(
        lookup_dimension_ids(hashed_df, star, digests).select(*lookup_cols)
    )
    reasons = {
        f"unknown_{d.name}": F.isnull(column)
        for d, column in _MATCHED_ID_COLUMNS.items()
    }
    failed_lookups = resolved_df.filter(any_of(reasons.values())).withColumns(reasons)
    maybe_unmatched_df = staged.filter(maybe_unmatched).withColumns(key_hashes)
    unmatched_df = lookup_join(
        maybe_unmatched_df,
        failed_lookups.select(*_KEY_HASH_COLUMNS, *reasons).distinct(),
        _KEY_HASH_COLUMNS,
    )
    return candidate_facts(resolved_df), unmatched_df.select(*UNMATCHED_ORDERS.columns)
