"""Find verified similarity links from hash buckets without materialising all candidate pairs.

Similar texts share many buckets, so shuffling each text to all of its buckets would replicate it
dozens of times. Instead, overlapping buckets are grouped into *cells*, such that any two texts in a
bucket also share a cell. Each text is shuffled once to each of its few cells. There, a task
compares only texts that are not yet connected and returns a spanning forest. Cells are never
truncated, regardless of size.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import ColumnBatch, map_partitions, map_slices
from stallbook.llm.shared_keys import filter_duplicate_keys
from stallbook.llm.shingles import JaccardTest
from stallbook.operators.joins import lookup_join
from stallbook.session import Materialise, get_shuffle_partitions

# Block size is the total text size to verify divided evenly across tasks, clamped to these bounds.
BLOCK_BYTES = 1 << 20
_MIN_BLOCK_BYTES = 256 << 10

# Minimum weight per text, which limits a block's row count as well as its size in bytes.
_MIN_TEXT_BYTES = 1024

# Above this many blocks per cell, pruning is cheaper than shuffling every pair of blocks.
SMALL_CELL_MAX_BLOCKS = 8
# Approximate sample size per cell for detecting shingles that are too common to be worth counting.
_SAMPLE_TEXTS = 16

SimilarityFactory = Callable[[pa.Array], JaccardTest]


def find_verified_links(
    materialise: Materialise,
    entries: DataFrame,
    attach_texts: Callable[[DataFrame], DataFrame],
    similarity: SimilarityFactory,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return links (``id``, ``root``) connecting every pair of similar items that share a bucket.

    ``entries`` pairs each item's ``id`` with the ``key`` of each of its buckets, in the
    deterministic order required by ``filter_duplicate_keys``. ``attach_texts`` adds the ``text``
    column to a DataFrame of ids. Items are linked only if a chain of similar pairs connects them.

    A cell larger than one block is verified in two passes. The first replicates one pivot to every
    block, and the texts found to be connected to it form the cell's core. This resolves a large
    group of near-duplicates in linear time. Large cells are then pruned, also in linear time, of
    texts with too many unique shingles to have a match, such as those that share only a passage.
    The second pass compares blocks of texts outside the core with all remaining blocks in the cell.
    """
    primary_cells_df, members_df = _assign_cells(materialise, entries)
    weight = F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES))
    members_df = materialise(
        members_df.join(attach_texts(primary_cells_df.select("id")), "id").withColumn(
            "weight", weight
        )
    )
    bytes_per_task = (
        members_df.agg(F.sum("weight")).first()[0] or 0
    ) / get_shuffle_partitions(members_df.sparkSession)
    block_bytes = min(max(bytes_per_task, _MIN_BLOCK_BYTES), block_bytes)

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_bytes
        )

    size_aggs = F.count("*").alias("size"), count_blocks(F.lit(True)).alias("blocks")
    cells_df = materialise(
        members_df.groupBy("cell").agg(
            *size_aggs, F.min_by("id", _id_hash()).alias("pivot")
        )
    )
    initial_tiles_df = _build_block_tiles(
        members_df.join(cells_df, "cell"), F.col("id") == F.col("pivot")
    )
    links_df = materialise(
        _link_within_tiles(initial_tiles_df.withColumn("root", F.col("id")), similarity)
    )
    max_blocks = cells_df.agg(F.max("blocks")).first()[0] or 0
    if max_blocks > 1:
        members_df = members_df.join(cells_df.filter(F.col("blocks") > 1), "cell")
        members_df = members_df.join(links_df, ["cell", "id"], "left")
        members_df = materialise(
            members_df.withColumns(
                {"root": F.coalesce("root", "id"), "plain": F.lit(True)}
            )
        )
        if max_blocks > SMALL_CELL_MAX_BLOCKS:
            members_df = materialise(_prune_by_unique_shingles(members_df, similarity))
        links_df = links_df.union(
            materialise(
                _link_within_tiles(
                    _build_remaining_tiles(members_df, count_blocks), similarity
                )
            )
        )
    return links_df.select("id", "root")


def _assign_cells(
    materialise: Materialise, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the primary cell (``home``) and all ``cell`` assignments of items sharing a bucket.

    An item's leader is the smallest id in its buckets, and its primary cell is its leader's leader.
    It is also assigned to any lower-numbered primary cells of the items in its buckets, so every
    pair in a bucket shares a cell.
    """
    shared_df = materialise(filter_duplicate_keys(entries))
    buckets_df = shared_df.groupBy("key").agg(F.min("id").alias("leader"))
    leaders_df = (
        lookup_join(shared_df, buckets_df, ["key"])
        .groupBy("id")
        .agg(F.min("leader").alias("leader"))
    )
    leaders_df = materialise(leaders_df)
    primary_cells_df = materialise(
        lookup_join(leaders_df, leaders_df.toDF("leader", "home"), ["leader"]).select(
            "id", "home"
        )
    )

    assigned_df = shared_df.join(primary_cells_df, "id")
    bucket_cells_df = assigned_df.select("key", F.col("home").alias("cell")).distinct()
    secondary_cells_df = assigned_df.join(bucket_cells_df, "key").filter(
        F.col("cell") < F.col("home")
    )
    return primary_cells_df, primary_cells_df.toDF("id", "cell").union(
        secondary_cells_df.select("id", "cell").distinct()
    )


def _id_hash() -> Column:
    return F.xxhash64("id").alias("draw")


def _block_index(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id", "cell"), F.col(blocks))


def _build_block_tiles(members_df: DataFrame, is_common: Column) -> DataFrame:
    """Create one ``tile`` per block of a cell, replicating ``common`` rows to all of its tiles."""
    all_tile_ids = F.sequence(F.lit(0), F.col("blocks") - 1)
    tile_ids = F.when(is_common, all_tile_ids).otherwise(
        F.array(_block_index("blocks"))
    )
    return members_df.select(
        "*", is_common.alias("common"), F.explode(tile_ids).alias("tile")
    )


def _collect_tile_members(tiles: DataFrame, *fields: str) -> DataFrame:
    """Collect each tile's rows into a ``members`` array, with the pivot first if present."""
    members = F.sort_array(F.collect_list(F.struct(_id_hash(), *fields))).alias(
        "members"
    )
    # Repartition explicitly, or Spark would reuse the previous join's partitioning by cell.
    return (
        tiles.repartition("cell", "tile")
        .groupBy("cell", "tile")
        .agg(members)
        .drop("tile")
    )


def _prune_by_unique_shingles(
    members_df: DataFrame, similarity: SimilarityFactory
) -> DataFrame:
    """Drop texts in large cells that have too many unique shingles to match another text.

    A shingle is unique if only one text in the cell contains it. Texts with more than ``spare``
    unique shingles are dropped. Only texts flagged ``plain``, which have at most about half that
    many, can be the smaller text of a similar pair.
    """
    large_cells_df = members_df.filter(F.col("blocks") > SMALL_CELL_MAX_BLOCKS)
    tiles_df = _collect_tile_members(
        _build_block_tiles(large_cells_df, _block_index("size") < _SAMPLE_TEXTS),
        "id",
        "common",
        "text",
    )
    schema = "cell long, shingle long, id long, spare long, plain_spare long"
    shingles_df = map_partitions(
        tiles_df, partial(_uncommon_shingles, similarity=similarity), schema
    )
    item_cols = ["id", "spare", "plain_spare"]
    shingle_stats_df = shingles_df.groupBy("cell", "shingle").agg(
        *(F.min(name).alias(name) for name in item_cols), F.max("id").alias("last")
    )
    unique_counts_df = (
        shingle_stats_df.filter(F.col("id") == F.col("last"))
        .groupBy("cell", *item_cols)
        .count()
    )
    with_counts_df = members_df.join(unique_counts_df, ["cell", "id"], "left").fillna(
        0, ["count", "spare", "plain_spare"]
    )
    return with_counts_df.filter("count <= spare").withColumn(
        "plain", F.expr("count <= plain_spare")
    )


def _uncommon_shingles(
    parts: Iterator[pa.RecordBatch], similarity: SimilarityFactory
) -> Iterator[ColumnBatch]:
    for cell, members in (
        row for batch in parts for row in zip(batch["cell"], batch["members"])
    ):
        jaccard_test = similarity(members.values.field("text"))
        row_indices, shingles = jaccard_test.uncommon_shingles(
            np.asarray(members.values.field("common"))
        )
        max_unique, max_unique_if_smaller = jaccard_test.spare_shingles()
        yield {
            "cell": pa.repeat(cell, len(row_indices)),
            "shingle": shingles,
            "id": members.values.field("id").take(row_indices),
            "spare": max_unique[row_indices],
            "plain_spare": max_unique_if_smaller[row_indices],
        }


def _build_remaining_tiles(
    members_df: DataFrame, blocks: Callable[[Column], Column]
) -> DataFrame:
    """Build second-pass tiles from pairs of blocks in which at least one block is active.

    Every missing link has an endpoint outside the pivot's component and a ``plain`` endpoint.
    Either set of texts can therefore be the active set, so the one needing fewer blocks is used.
    Active blocks are numbered first.
    """
    is_outside_core = F.col("root") != F.col("pivot")
    can_be_smaller = F.col("plain")

    def build_plan(active: Column, uses_non_core: bool) -> Column:
        block_counts = blocks(active).alias("active"), blocks(~active).alias("passive")
        return F.struct(*block_counts, F.lit(uses_non_core).alias("by_loose"))

    cheapest_plan = F.least(
        build_plan(is_outside_core, True), build_plan(can_be_smaller, False)
    ).alias("plan")
    plans_df = (
        members_df.groupBy("cell")
        .agg(cheapest_plan)
        .select("cell", "plan.*")
        .filter(F.col("active") > 0)
    )
    is_active = F.when(F.col("by_loose"), is_outside_core).otherwise(can_be_smaller)
    own_block = F.when(is_active, _block_index("active")).otherwise(
        F.col("active") + _block_index("passive")
    )
    num_paired_blocks = F.col("active") + F.when(is_active, F.col("passive")).otherwise(
        0
    )
    other_block = F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("other")
    members_df = lookup_join(members_df, plans_df, ["cell"]).select("*", other_block)
    return members_df.withColumn(
        "tile", F.struct(F.least(own_block, "other"), F.greatest(own_block, "other"))
    )


def _link_within_tiles(tiles: DataFrame, similarity: SimilarityFactory) -> DataFrame:
    """Compute a spanning forest for each tile, keeping the pivot as a root."""
    grouped_df = _collect_tile_members(tiles, "root", "text").filter(
        F.size("members") > 1
    )
    build_forests = partial(_tile_forests, similarity=similarity)
    return map_slices(grouped_df, build_forests, "cell long, id long, root long")


def _tile_forests(tiles: pa.RecordBatch, similarity: SimilarityFactory) -> ColumnBatch:
    members = tiles["members"].flatten()
    tile_sizes = tiles["members"].value_lengths().to_numpy()
    roots = members.field("root").to_numpy()
    find_similar = similarity(members.field("text"))
    labels = np.empty(len(members), np.int64)
    for start, end in pairwise([0, *tile_sizes.cumsum().tolist()]):
        first_index_by_root: dict[int, int] = {}
        tile_labels = labels[start:end]
        tile_labels[:] = [
            first_index_by_root.setdefault(r, i)
            for i, r in enumerate(roots[start:end].tolist(), start)
        ]
        for idx in range(start, end - 1):
            unconnected = (labels[idx + 1 : end] != labels[idx]).nonzero()[0] + (
                idx + 1
            )
            min_label, *labels_to_merge = sorted(
                {labels[idx], *labels[find_similar(idx, unconnected)]}
            )
            for label in labels_to_merge:
                tile_labels[tile_labels == label] = min_label
    root_changed = roots != roots[labels]
    cells = np.repeat(tiles["cell"].to_numpy(), tile_sizes)
    return {
        "cell": cells[root_changed],
        "id": roots[root_changed],
        "root": roots[labels[root_changed]],
    }
