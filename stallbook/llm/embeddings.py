"""Find near-duplicate embeddings with an inverted multi-index and exact cosine verification.

Each vector is indexed in its nearest cell (``home``) and probes the next nearest as a query. A pair
is searched only from the side with the lower cell id, so it is found at most once and can be
counted locally. Tasks return counts and spanning forests, never pairs.

A very large group of near-duplicates forms a dense cluster (``crowd``), tight enough that all its
vectors are known to be linked. These links are counted without comparisons, and members are
compared only with vectors outside their cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import ColumnBatch, map_partitions, map_slices
from stallbook.llm.corpus import bounded_sample
from stallbook.llm.multi_index import (
    MultiIndex,
    find_dense_cluster_centres,
    assign_dense_clusters,
    l2_normalise_rows,
)
from stallbook.llm.text import lengths_to_row_indices
from stallbook.llm.union_find import local_roots, find_components
from stallbook.operators.joins import lookup_join
from stallbook.session import Materialise, materialise, scratch_tables

# Target vectors per index cell, and sampled vectors required per centroid.
CELL_VECTORS, SAMPLES_PER_CENTROID = 16, 8

_MIN_SAMPLED_CLUSTER_SIZE = 16
_COSINE_BATCH_SIZE = 1 << 20
_SHARD_KEY = ["length", "shard"]


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_vectors: int = 20_000,
    block_vectors: int = 4_096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two ``embedding`` values are linked if they have the same length and a cosine similarity of at
    least ``threshold``, in double precision. A pair exactly at the threshold is found with
    probability ``recall``, closer pairs with higher probability, and identical vectors always.
    ``n_links`` counts the other rows that are directly linked. In each connected component, the row
    with the smallest id is kept and provides the ``component_id``.

    The index is fitted on at most ``sample_vectors`` vectors but covers all of them. A task
    compares two blocks of about ``block_vectors`` at a time, so skewed cells are split across tasks.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links.
    Duplicate rows count as separate vectors. A row with a null id never provides a component id,
    and is kept only if no other row in its component does. Empty input gives empty output. Other
    columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall must be in (0, 1].")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    with scratch_tables(vectors.sparkSession) as store:
        distinct = rows.filter(_is_valid_vector(F.col("embedding"))).groupBy(
            "embedding"
        )
        distinct = distinct.agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies")
        )
        distinct = store(distinct.withColumn("id", F.monotonically_increasing_id()))
        router = _fit_routing(
            distinct, threshold, recall, sample_vectors, block_vectors
        )
        schema = (
            "id long, home long, crowd long, length int, shard long, cells array<long>"
        )
        routes = store(map_slices(distinct.select("id", "embedding"), router, schema))
        verified = _verify_candidates(
            _build_tiles(store, routes, distinct, block_vectors), threshold
        )
        links = store(verified.union(_link_within_clusters(routes, distinct)))

        link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        components = find_components(store, links.filter(F.col("id") != F.col("root")))
        linked = distinct.join(link_counts, "id", "left").join(components, "id", "left")
        linked = linked.withColumn(
            "n_links", F.zeroifnull("n_links") + F.col("copies") - 1
        )
        linked = linked.withColumn("component", F.coalesce("component", "id"))
        linked = store(linked.filter(F.col("n_links") > 0))
        component_ids = linked.groupBy("component").agg(
            F.min("first").alias("component_id")
        )
        labelled = rows.join(
            lookup_join(linked, component_ids, ["component"]), "embedding", "left"
        )

        component_id = F.coalesce("component_id", "vec_id")
        return materialise(
            labelled.select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return all_finite & F.exists(vector, lambda value: value != 0)


def _to_unit_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return L2-normalised float64 rows, truncating or zero-padding vectors to ``dimension``."""
    resized = pc.list_slice(
        vectors, 0, dimension, return_fixed_size_list=True
    ).flatten()
    return l2_normalise_rows(
        resized.cast(pa.float64()).fill_null(0).to_numpy().reshape(-1, dimension)
    )


def _fit_routing(
    distinct: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    block_size: int,
) -> "_Routing":
    sample = bounded_sample(
        distinct.select("embedding"), "embedding", sample_size
    ).toArrow()
    if not len(sample):
        return _Routing(
            MultiIndex((np.zeros((1, 1)),) * 2), np.zeros((0, 2)), threshold, 1
        )
    vectors = sample["embedding"].combine_chunks()
    total = distinct.count()
    sample = _to_unit_matrix(
        vectors, pc.mode(vectors.value_lengths())[0]["mode"].as_py()
    )
    n_centroids = min(
        math.isqrt(total // CELL_VECTORS), len(sample) // SAMPLES_PER_CENTROID
    )
    index = MultiIndex.fit(sample, max(n_centroids, 1), threshold, recall)
    min_cluster_size = max(
        block_size * len(sample) // (8 * total), _MIN_SAMPLED_CLUSTER_SIZE
    )
    shard_cells = max(index.cells * block_size // (2 * total), 1)
    return _Routing(
        index,
        find_dense_cluster_centres(sample, threshold, min_cluster_size),
        threshold,
        shard_cells,
    )


@dataclass(frozen=True)
class _Routing:
    """Routes vectors to shards, which are contiguous ranges of cells.

    Each vector gets one query row per probed shard, listing the ``cells`` it probes there, plus one
    row with empty ``cells`` for the shard where it is indexed.
    """

    index: MultiIndex
    centres: np.ndarray
    threshold: float
    shard_cells: int

    def __call__(self, batch: pa.RecordBatch) -> ColumnBatch:
        vectors = _to_unit_matrix(batch["embedding"], self.index.dimension)
        lengths = batch["embedding"].value_lengths().to_numpy()
        cluster_ids = assign_dense_clusters(vectors, self.centres, self.threshold)
        nearest = self.index.nearest_cells(vectors)
        home_cells = nearest[:, 0]
        nearest = np.sort(nearest, axis=1)
        query_rows, probe_indices = np.nonzero(nearest >= home_cells[:, None])
        cells = nearest[query_rows, probe_indices]
        route_keys = query_rows * self.index.cells + cells // self.shard_cells
        route_starts = np.flatnonzero(np.diff(route_keys, prepend=-1))
        rows = np.concatenate([query_rows[route_starts], np.arange(len(batch))])
        offsets = np.concatenate([route_starts, np.full(len(batch) + 1, len(cells))])
        return {
            "id": batch["id"].take(rows),
            "home": home_cells[rows],
            "crowd": np.where(lengths == self.index.dimension, cluster_ids, -1)[rows],
            "length": lengths[rows],
            "shard": np.concatenate([cells[route_starts], home_cells])
            // self.shard_cells,
            "cells": pa.ListArray.from_arrays(offsets, cells),
        }


def _link_within_clusters(routes: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return the cluster root and intra-cluster link count for each vector in a dense cluster."""
    members = routes.filter((F.col("crowd") >= 0) & (F.size("cells") == 0)).join(
        distinct, "id"
    )
    clusters = members.groupBy("crowd").agg(
        F.min("id").alias("root"), F.sum("copies").alias("all")
    )
    return lookup_join(members, clusters, ["crowd"]).selectExpr(
        "id", "root", "all - copies"
    )


def _build_tiles(
    store: Materialise, routes: DataFrame, distinct: DataFrame, block_size: int
) -> DataFrame:
    """Collect each tile's ``members``: a block of a shard's indexed vectors and one of queries."""
    routes = routes.withColumn("visits", F.size("cells") > 0)
    group_cols = [*_SHARD_KEY, "visits", "crowd"]
    block_counts = store(
        routes.groupBy(*group_cols).agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
    )
    other_counts = block_counts.toDF(
        *_SHARD_KEY, "other_visits", "other_crowd", "other_blocks"
    )
    paired = routes.join(block_counts, group_cols).join(other_counts, _SHARD_KEY)
    paired = paired.filter(
        "visits != other_visits and (crowd < 0 or crowd != other_crowd)"
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias(
        "other_block"
    )
    paired = paired.join(distinct, "id").select("*", other_block)

    block_key = F.array("crowd", F.pmod(F.xxhash64("id"), F.col("blocks")))
    blocks = F.array(block_key, F.array("other_crowd", "other_block"))
    tile_key = F.struct(
        *_SHARD_KEY, F.when(F.col("visits"), blocks).otherwise(F.reverse(blocks))
    )
    members = F.collect_list(F.struct("id", "home", "copies", "cells", "embedding"))
    tiles = paired.withColumn("tile", tile_key).repartition("tile")
    return tiles.groupBy("tile").agg(members.alias("members"))


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the link count and spanning forest root of each linked vector in each tile."""
    return map_partitions(
        tiles.select("members"),
        lambda batches: (
            _link_tile(tile.values, threshold)
            for batch in batches
            for tile in batch["members"]
        ),
        "id long, root long, n_links long",
    )


def _link_tile(members: pa.StructArray, threshold: float) -> ColumnBatch:
    ids = members.field("id").to_numpy()
    copies = members.field("copies").to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in _linked_pairs(members, threshold):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = local_roots(len(ids), roots[left], roots[right])[roots]
    has_links = n_links > 0
    return {
        "id": ids[has_links],
        "root": ids[roots[has_links]],
        "n_links": n_links[has_links],
    }


def _linked_pairs(
    members: pa.StructArray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of linked (query, indexed) pairs in each cell, in bounded batches."""
    ids = members.field("id").to_numpy()
    home_cells = members.field("home").to_numpy()
    vectors = _to_unit_matrix(
        members.field("embedding"), len(members.field("embedding")[0])
    )
    n_probes = members.field("cells").value_lengths().to_numpy()
    indexed_by_cell = _group_by_cell(
        home_cells[n_probes == 0], np.flatnonzero(n_probes == 0)
    )
    queries_by_cell = _group_by_cell(
        members.field("cells").flatten().to_numpy(), lengths_to_row_indices(n_probes)
    )
    for cell in indexed_by_cell.keys() & queries_by_cell.keys():
        indexed = indexed_by_cell[cell]
        batch_size = _COSINE_BATCH_SIZE // len(indexed) + 1
        for start in range(0, len(queries_by_cell[cell]), batch_size):
            queries = queries_by_cell[cell][start : start + batch_size]
            query_pos, indexed_pos = (
                vectors[queries] @ vectors[indexed].T >= threshold
            ).nonzero()
            left = queries[query_pos]
            right = indexed[indexed_pos]
            dedup_mask = (home_cells[left] != cell) | (ids[left] < ids[right])
            if dedup_mask.any():
                yield left[dedup_mask], right[dedup_mask]


def _group_by_cell(cells: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells)
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))
