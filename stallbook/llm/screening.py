"""Prefilter MinHash buckets by splitting them on compact signatures before fetching any text.

Unrelated texts collide in a bucket when a few common shingles produce their MinHash values, which
affects nearly every text in a large corpus. A 32-byte signature separates these false positives
from near duplicates.
"""

import math
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import ColumnBatch, map_slices
from stallbook.llm.shared_keys import filter_duplicate_keys
from stallbook.llm.text import lengths_to_row_indices, splitmix64
from stallbook.llm.union_find import local_roots
from stallbook.operators.joins import broadcast_if_small
from stallbook.session import Materialise

# Number of MinHash values per signature, at four bits each. Each column stores one bit plane.
SIGNATURE_LENGTH = 64
SIGNATURE_COLUMNS = [f"bits_{bit}" for bit in range(4)]

# Probability that a pair exactly at the similarity threshold exceeds the Hamming distance limit.
FALSE_NEGATIVE_RATE = 1e-6

BLOCK_ENTRIES = 4096


def pack_signatures(minima: np.ndarray) -> ColumnBatch:
    """Pack each row of at least ``SIGNATURE_LENGTH`` MinHash values into ``SIGNATURE_COLUMNS``."""
    bits = splitmix64(minima[:, :SIGNATURE_LENGTH].astype(np.uint64)).astype(np.uint8)
    planes = (np.packbits(bits >> bit & 1) for bit in range(len(SIGNATURE_COLUMNS)))
    return {
        name: plane.view(np.int64) for name, plane in zip(SIGNATURE_COLUMNS, planes)
    }


def max_hamming_distance(threshold: float, false_negative_rate: float) -> int:
    """Return the Hamming distance limit that misses at most ``false_negative_rate`` of matches."""
    p_mismatch = (1 - threshold) * (1 - 0.5 ** len(SIGNATURE_COLUMNS))
    probabilities = (
        math.comb(SIGNATURE_LENGTH, k)
        * p_mismatch**k
        * (1 - p_mismatch) ** (SIGNATURE_LENGTH - k)
        for k in range(SIGNATURE_LENGTH, 0, -1)
    )
    return sum(p_tail > false_negative_rate for p_tail in accumulate(probabilities))


def prefilter_entries(
    materialise: Materialise,
    entries: DataFrame,
    signatures: DataFrame,
    threshold: float,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    block_size: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Split the buckets of ``entries`` (``id``, ``key``), keeping similar signatures together.

    ``signatures`` holds the ``SIGNATURE_COLUMNS`` for each ``id``. Buckets larger than one block
    are compared in block pairs, so no task has to load a whole large bucket. Large buckets of
    highly similar items, such as near duplicates or templated texts, pass through unchanged: there
    is little to split, and verification resolves them without an all-pairs comparison.
    """
    candidates = materialise(
        filter_duplicate_keys(entries).join(
            signatures.select("id", *SIGNATURE_COLUMNS), "id"
        )
    )
    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    large_buckets = materialise(
        candidates.groupBy("key").agg(num_blocks).filter(F.col("blocks") > 1)
    )
    tiles = candidates.withColumn("tile", F.lit(0))
    passthrough = candidates.limit(0)
    if num_buckets := large_buckets.count():
        large_buckets = materialise(
            _with_agreement(candidates, large_buckets, num_buckets)
        )
        candidates = candidates.join(
            broadcast_if_small(large_buckets, num_buckets), "key", "left"
        )
        candidates = candidates.fillna({"blocks": 1, "agreement": 0})
        is_similar = F.col("agreement") >= threshold / 2
        tiles = _block_pairs(candidates.filter(~is_similar))
        passthrough = candidates.filter(is_similar)

    members = F.collect_list(F.struct("id", *SIGNATURE_COLUMNS)).alias("members")
    tiles = (
        tiles.repartition("key", "tile")
        .groupBy("key", "tile")
        .agg(members)
        .select("members")
    )
    split_tiles = partial(
        _near_groups, radius=max_hamming_distance(threshold, false_negative_rate)
    )
    groups = map_slices(tiles, split_tiles, "id long, key long")
    return materialise(groups.distinct().union(passthrough.select("id", "key")))


def _with_agreement(
    candidates: DataFrame, large_buckets: DataFrame, num_buckets: int
) -> DataFrame:
    """Add each bucket's mean fraction of signature positions that match a random pivot member."""
    members = candidates.join(broadcast_if_small(large_buckets, num_buckets), "key")
    pivot = F.min_by(F.struct(*SIGNATURE_COLUMNS), F.xxhash64("id", "key")).alias(
        "pivot"
    )
    members = members.join(
        broadcast_if_small(members.groupBy("key").agg(pivot), num_buckets), "key"
    )
    diff_planes = (
        F.col(name).bitwiseXOR(F.col("pivot")[name]) for name in SIGNATURE_COLUMNS
    )
    agreement = (
        1
        - F.avg(F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), diff_planes)))
        / SIGNATURE_LENGTH
    )
    return members.groupBy("key", "blocks").agg(agreement.alias("agreement"))


def _block_pairs(candidates: DataFrame) -> DataFrame:
    """Replicate rows into one ``tile`` per pair of blocks. Single-block buckets get one tile."""
    block_id = F.pmod(F.xxhash64("id", "key"), F.col("blocks"))
    pairs = candidates.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    pairs = pairs.filter((block_id != F.col("other")) | (F.col("blocks") == 1))
    tile_id = F.least(block_id, "other") * F.col("blocks") + F.greatest(
        block_id, "other"
    )
    return pairs.withColumn("tile", tile_id)


def _near_groups(tiles: pa.RecordBatch, radius: int) -> ColumnBatch:
    """Find connected components of signatures within Hamming distance ``radius`` in each tile.

    Each component is keyed by its minimum id. Singletons are dropped.
    """
    sizes = tiles["members"].value_lengths().to_numpy()
    tile_idx = lengths_to_row_indices(sizes)
    # Sort by descending tile size, so tiles with members at a given row lag form a prefix.
    order = np.argsort(-sizes[tile_idx], kind="stable")
    members = tiles["members"].flatten().take(order)
    tile_idx = tile_idx[order]
    planes = np.stack(
        [members.field(name).to_numpy() for name in SIGNATURE_COLUMNS]
    ).view(np.uint64)
    ends = np.searchsorted(-sizes[tile_idx], -np.arange(1, sizes.max()))
    roots = np.arange(len(members))
    for lag, end in enumerate(ends.tolist(), start=1):
        diff_bits = np.bitwise_or.reduce(planes[:, : end - lag] ^ planes[:, lag:end])
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        matches = matches[
            (tile_idx[matches] == tile_idx[matches + lag])
            & (roots[matches] != roots[matches + lag])
        ]
        if len(matches):
            roots[:end] = local_roots(end, roots[matches], roots[matches + lag])[
                roots[:end]
            ]
    ids = members.field("id").to_numpy()
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    has_match = np.bincount(roots)[roots] > 1
    return {"id": ids[has_match], "key": min_ids[roots[has_match]]}
