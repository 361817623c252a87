"""Distributed union-find: build a bounded-size forest per task, then merge roots recursively."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import ColumnBatch, map_partitions
from stallbook.llm.text import splitmix64
from stallbook.session import Materialise

LINKS_PER_TASK = 1_000_000


def find_components(
    materialise: Materialise,
    links: DataFrame,
    links_per_task: int = LINKS_PER_TASK,
    level: int = 0,
) -> DataFrame:
    """Return the ``component`` of each ``id`` in the materialised ``links`` (``id``, ``root``).

    Each component is labelled with one of its ids. Links are range-partitioned, which keeps small
    trees together and splits very large ones. An id that appears in several partitions links its
    local roots, and those links are the input to the next recursion level. Roots are chosen at
    random, so each level retains only a fraction of the links, even for a single long chain.
    Recursion stops when the links fit in a single task.
    """
    min_partitions = 1 if level else links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(links.count() / links_per_task), min_partitions)
    links = links.select("id", "root")
    partitioned = (
        links.repartitionByRange(num_partitions, "root", "id")
        if num_partitions > 1
        else links.coalesce(1)
    )
    forests = materialise(
        map_partitions(
            partitioned,
            partial(_build_spanning_forest, seed=level),
            "id long, root long",
        )
    )
    if num_partitions == 1:
        return forests.toDF("id", "component")

    min_roots = forests.groupBy("id").agg(F.min("root").alias("chosen"))
    root_links = forests.join(min_roots, "id").filter(F.col("root") != F.col("chosen"))
    root_links = materialise(
        root_links.select("root", "chosen").distinct().toDF("id", "root")
    )
    root_components = find_components(
        materialise, root_links, links_per_task, level + 1
    ).toDF("chosen", "component")
    return min_roots.join(root_components, "chosen", "left").select(
        "id", F.coalesce("component", "chosen").alias("component")
    )


def local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return parent


def _build_spanning_forest(
    parts: Iterator[pa.RecordBatch], seed: int
) -> Iterator[ColumnBatch]:
    links = [np.column_stack([batch["id"], batch["root"]]) for batch in parts]
    if links:
        endpoints = np.concatenate(links).ravel()
        hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + seed)
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        ids = endpoints[first_indices]
        yield {
            "id": ids,
            "root": ids[local_roots(len(ids), node_indices[::2], node_indices[1::2])],
        }
