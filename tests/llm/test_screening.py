"""Tests for splitting buckets by signature, checked against all pairs within each bucket."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from stallbook.llm import screening
from stallbook.llm.screening import (
    FALSE_NEGATIVE_RATE,
    SIGNATURE_LENGTH,
    SIGNATURE_COLUMNS,
    max_hamming_distance,
    prefilter_entries,
    pack_signatures,
)
from stallbook.session import scratch_tables
from tests.llm.support import table


def get_candidate_pairs(
    spark, minhashes: np.ndarray, keys: list[int], block_entries: int
) -> set:
    rows = zip(
        range(len(keys)),
        keys,
        *(bit_plane.tolist() for bit_plane in pack_signatures(minhashes).values()),
    )
    schema = ", ".join(f"{name} long" for name in ["id", "key", *SIGNATURE_COLUMNS])
    items_df = table(spark, list(rows), schema)
    buckets = defaultdict(set)
    with scratch_tables(spark) as store:
        candidates_df = prefilter_entries(
            store,
            items_df.select("id", "key"),
            items_df,
            0.8,
            FALSE_NEGATIVE_RATE,
            block_entries,
        )
        for item_id, key in candidates_df.collect():
            buckets[key].add(item_id)
    return {
        pair for bucket in buckets.values() for pair in combinations(sorted(bucket), 2)
    }


@pytest.mark.parametrize("block_entries", [30, 1000])
def test_pairs_only_similar_items_in_same_bucket_regardless_of_size(
    spark, block_entries
):
    minhashes = np.random.default_rng(1).integers(
        2**32, size=(404, SIGNATURE_LENGTH), dtype=np.uint32
    )
    minhashes[250:300, 12:] = minhashes[:50, 12:]
    minhashes[300:400, 6:] = minhashes[300, 6:]
    minhashes[402] = minhashes[400]
    keys = [-1] * 300 + [-2] * 100 + [-3, -3, -4, -4]
    expected = {(n, n + 250) for n in range(50)} | set(combinations(range(300, 400), 2))
    assert get_candidate_pairs(spark, minhashes, keys, block_entries) == expected


def test_oversized_bucket_of_near_duplicates_skips_blockwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(tiles, radius):
        raise AssertionError("Near copies were compared block by block.")

    monkeypatch.setattr(screening, "_near_groups", fail_if_called)
    minhashes = np.random.default_rng(3).integers(
        2**32, size=(100, SIGNATURE_LENGTH), dtype=np.uint32
    )
    minhashes[:, 6:] = minhashes[0, 6:]
    assert get_candidate_pairs(spark, minhashes, [-1] * 100, 10) == set(
        combinations(range(100), 2)
    )


def test_max_hamming_distance_respects_threshold_and_false_negative_rate():
    distances = np.random.default_rng(2).binomial(
        SIGNATURE_LENGTH, 0.2 * 15 / 16, 1_000_000
    )
    radius = max_hamming_distance(0.8, 0.001)
    assert (distances > radius).mean() <= 0.001 < (distances >= radius).mean()
    assert (
        max_hamming_distance(1, FALSE_NEGATIVE_RATE) == 0
        and max_hamming_distance(0.8, 0) == SIGNATURE_LENGTH
    )
