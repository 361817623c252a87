"""Exact top-k item co-occurrence that scales to very large baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.operators.ordered import top_k
from stallbook.session import materialise, get_shuffle_partitions

# Baskets above this size are never exploded into item pairs, however many there are.
LARGE_BASKET_THRESHOLD = 500
# Other baskets are split into blocks of about this many items; block pairs are spread across tasks.
BLOCK_SIZE = 200


def find_top_related_items(
    basket_items: DataFrame,
    min_common: int,
    k: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` ``related`` items per ``item`` sharing at least ``min_common`` baskets.

    ``basket_items`` has the columns ``basket`` and ``item``. The result also has ``common``,
    ``jaccard`` and ``rank``; ties go to the smaller item.

    A wholesale basket with half the catalogue would yield more pairs than all others combined, so
    each item instead stores its large baskets in the ``giants`` array, largest first. A pair's
    co-occurrence count is its small-basket count plus the size of the two arrays' intersection.
    Pairs that co-occur only in large baskets are derived from the arrays when they could still
    enter an item's top k. All counts are exact.
    """
    basket_items = materialise(basket_items.select("basket", "item").distinct())
    sizes = (
        basket_items.groupBy("basket")
        .count()
        .filter(F.col("count") > large_basket_threshold)
    )
    by_size = sizes.orderBy(F.desc("count"), "basket")
    large_baskets = materialise(
        by_size.select("basket", F.monotonically_increasing_id().alias("giant"))
    )
    basket_items = basket_items.join(large_baskets, "basket", "left")
    items = materialise(
        basket_items.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.sort_array(F.collect_list("giant")).alias("giants"),
        )
        .filter(F.col("baskets") >= min_common)
    )

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        return top_k(pairs, ["item"], [F.desc("common"), "related"], k, "rank")

    small_basket_items = basket_items.filter(F.col("giant").isNull()).join(
        items, "item"
    )
    pairs = _add_large_basket_counts(
        _count_small_basket_pairs(small_basket_items, min_common), items, min_common
    )
    symmetric_pairs_expr = "stack(2, item, related, related, item) as (item, related)"
    top_pairs = select_top_pairs(
        pairs.selectExpr(symmetric_pairs_expr, "common", "jaccard")
    )
    eligible = items.filter(F.size("giants") >= min_common)
    if eligible.isEmpty():
        return top_pairs
    top_pairs = materialise(top_pairs)
    thresholds = top_pairs.filter(F.col("rank") == k).select(
        "item", F.col("common").alias("bar")
    )
    eligible = eligible.join(thresholds, "item", "left").fillna({"bar": min_common})
    large_basket_pairs = _find_large_basket_only_pairs(
        eligible, min_common, k
    ).withColumn("count", F.lit(0))
    # Pairs that also share small baskets are undercounted here. Any that belong in the top k are
    # already in top_pairs with their true, higher values, so taking the maximum is exact.
    combined = top_pairs.drop("rank").unionByName(
        _add_large_basket_counts(large_basket_pairs, items, min_common)
    )
    max_metrics = (F.max(name).alias(name) for name in ("common", "jaccard"))
    return select_top_pairs(combined.groupBy("item", "related").agg(*max_metrics))


def _add_large_basket_counts(
    pairs: DataFrame, items: DataFrame, min_common: int
) -> DataFrame:
    """Add shared large baskets to each pair's ``count`` and drop pairs below ``min_common``."""
    intersection_size = F.col("count") + F.size(
        F.array_intersect("giants", "related_giants")
    )
    union_size = F.col("baskets") + F.col("related_baskets") - intersection_size
    return (
        pairs.join(items, "item")
        .join(items.toDF("related", "related_baskets", "related_giants"), "related")
        .filter(intersection_size >= min_common)
        .select(
            "item",
            "related",
            intersection_size.alias("common"),
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def _count_small_basket_pairs(basket_items: DataFrame, min_common: int) -> DataFrame:
    """Count small baskets for each pair (``item`` < ``related``) that could reach ``min_common``.

    Each item's large baskets are encoded in a 64-bit mask. The number two items share is at most
    the bits their masks have in common plus the baskets lost to bit collisions. This upper bound
    prunes most pairs before the full arrays are joined.
    """
    mask = F.expr(
        "aggregate(giants, 0L, (bits, giant) -> bits | shiftleft(1L, int(giant % 64)))"
    )
    collisions = F.size("giants") - F.bit_count(mask)
    blocks = _split_into_blocks(
        basket_items, F.struct("item", mask.alias("mask"), collisions.alias("hidden"))
    )
    left_item = F.col("member.item")
    right_item = F.col("other.item")
    shared_bits = F.bit_count(F.col("member.mask").bitwiseAND(F.col("other.mask")))
    max_large_overlap = F.max(
        shared_bits + F.least("member.hidden", "other.hidden")
    ).alias("in_giants")
    return (
        _join_block_pairs(blocks, blocks, F.col("block") <= F.col("other_block"))
        .filter((F.col("block") < F.col("other_block")) | (left_item < right_item))
        .groupBy(
            F.least(left_item, right_item).alias("item"),
            F.greatest(left_item, right_item).alias("related"),
        )
        .agg(F.count("*").alias("count"), max_large_overlap)
        .filter(F.col("count") + F.col("in_giants") >= min_common)
    )


def _find_large_basket_only_pairs(
    items: DataFrame, min_common: int, k: int
) -> DataFrame:
    """Find candidate pairs that reach an item's top-k threshold (``bar``) in large baskets alone.

    Items with the same ``giants`` array are equivalent here, so arrays are compared, and only the
    k + 1 smallest items per array are needed (one may be the item itself). Prefix filtering limits
    the search: arrays that share n baskets must share one outside their n - 1 largest. The higher
    an item's threshold, the fewer and smaller the baskets it has to probe.
    """

    def build_prefix_blocks(
        df: DataFrame, min_overlap: Column, member: Column
    ) -> DataFrame:
        prefix_baskets = F.slice("giants", min_overlap.cast("int"), F.size("giants"))
        return _split_into_blocks(
            df.withColumn("basket", F.explode(prefix_baskets)), member
        )

    probe_keys = ["giants", "bar"]
    probe_blocks = build_prefix_blocks(
        items.select(*probe_keys).distinct(), F.col("bar"), F.struct(*probe_keys)
    )
    candidates = top_k(items, ["giants"], ["item"], k + 1, "rank")
    candidate_blocks = build_prefix_blocks(
        candidates, F.lit(min_common), F.struct("item", "giants")
    )
    shared = F.array_intersect("member.giants", "other.giants")
    overlaps = (
        _join_block_pairs(probe_blocks, candidate_blocks, F.lit(True))
        .filter(
            (F.size(shared) >= F.col("member.bar"))
            & (F.array_max(shared) == F.col("basket"))
        )
        .select(
            "member.*",
            F.col("other.item").alias("related"),
            F.size(shared).alias("overlap"),
        )
    )
    top_overlaps = top_k(
        overlaps, probe_keys, [F.desc("overlap"), "related"], k + 1, "rank"
    )
    pairs = lookup_join(items, top_overlaps, probe_keys).select("item", "related")
    return pairs.filter(F.col("item") != F.col("related"))


def _split_into_blocks(basket_items: DataFrame, member: Column) -> DataFrame:
    """Split each basket's members into arrays of about :data:`BLOCK_SIZE` elements."""
    block_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks")
    )
    return (
        lookup_join(basket_items, block_counts, ["basket"])
        .groupBy("basket", F.pmod(F.xxhash64(member), "blocks").alias("block"))
        .agg(F.collect_list(member).alias("members"))
    )


def _join_block_pairs(
    blocks: DataFrame, other_blocks: DataFrame, wanted: Column
) -> DataFrame:
    """Join blocks on basket, filter by ``wanted`` and explode to (``member``, ``other``) pairs."""
    # Use a fixed partition count: these rows are small, but grow considerably once exploded.
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    return (
        blocks.join(other_blocks.toDF("basket", "other_block", "others"), "basket")
        .filter(wanted)
        .repartition(num_partitions, "basket", "block", "other_block")
        .withColumn("member", F.explode("members"))
        .withColumn("other", F.explode("others"))
    )
