"""Test union-find and LSH bucket verification on adversarial graphs and document groups."""

import random
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from stallbook.llm import candidates
from stallbook.llm.batches import slice_batch
from stallbook.llm.near_duplicates import mark_near_duplicates
from stallbook.llm.shingles import (
    JaccardTest,
    character_shingles,
    minhashes,
    word_shingles,
)
from stallbook.llm.union_find import local_roots, find_components
from stallbook.session import scratch_tables
from tests.llm.support import (
    jaccard,
    random_text,
    reference_connected_components,
    table,
)


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_roots_are_the_smallest_reachable_nodes(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(local_roots(30, src, dst))) == reference_connected_components(
        range(30), edges
    )


def test_finds_chain_and_star_components_across_many_tasks(spark):
    chain = random.Random(1).sample(range(-300, 300), 600)
    edges = [
        *pairwise(chain),
        *((leaf, 2**62) for leaf in range(1000, 1300)),
        (7000, 7001),
    ]
    with scratch_tables(spark) as store:
        actual = dict(
            find_components(
                store, table(spark, edges, "id long, root long"), 200
            ).collect()
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert reference_connected_components(actual, actual.items()) == expected
    assert len(set(actual.values())) == 3


@given(
    st.lists(st.none() | st.text("aB \t\né\xa0", max_size=20), min_size=1),
    st.integers(1, 7),
)
def test_word_shingle_hashes_match_iff_words_match(texts, width):
    shingles = word_shingles(pa.array(texts, pa.string()), width)
    pairs = set()
    for row, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        pairs |= {
            *zip(
                (tuple(words[n : n + width]) for n in starts),
                shingles[row],
                strict=True,
            )
        }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({shingle_hash for _, shingle_hash in pairs})
    )


@given(
    st.lists(st.text("ab🎁", min_size=1, max_size=12), min_size=2),
    st.sampled_from([0.5, 0.8]),
)
def test_jaccard_verification_is_exact(lines, threshold):
    sets = [{line[n : n + 3] for n in range(max(len(line) - 2, 1))} for line in lines]
    verifier = JaccardTest(character_shingles(pa.array(lines), 3), threshold)
    expected = [
        row for row in range(len(lines)) if jaccard(sets[0], sets[row]) >= threshold
    ]
    assert verifier(0, np.arange(len(lines))).tolist() == expected


@given(
    st.lists(st.text("abcdefgh", min_size=1), min_size=2),
    st.sampled_from([0.5, 0.6, 0.8]),
)
def test_spare_shingles_bounds_the_difference_of_similar_sets(lines, threshold):
    verifier = JaccardTest(character_shingles(pa.array(lines), 1), threshold)
    sets_with_bounds = zip(map(set, lines), *verifier.spare_shingles())
    for (left, bound, bound_if_smaller), (right, _, _) in permutations(
        sets_with_bounds, 2
    ):
        if jaccard(left, right) >= threshold:
            assert len(left - right) <= (
                bound_if_smaller if len(left) <= len(right) else bound
            )


def test_minhash_estimates_jaccard_similarity_for_long_texts():
    rng = random.Random(2)
    shared = random_text(rng, 80_000)
    texts = [
        f"{random_text(rng, 10_000)} {shared}",
        None,
        f"{shared} {random_text(rng, 10_000)}",
    ]
    left_signature, null_signature, right_signature = minhashes(
        word_shingles(pa.array(texts), 3), 1000
    )
    assert 0.76 < (left_signature == right_signature).mean() < 0.84
    assert not null_signature.any()


def test_slices_are_bounded_and_keep_every_row():
    texts = pa.array(["x" * size for size in (5, 900, 20, 20, 300, 1)])
    chunks = list(slice_batch(texts, most_bytes=100))
    assert pa.concat_arrays(chunks) == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 100 for chunk in chunks)


@pytest.mark.parametrize(("own_words", "groups"), [(2, 1), (12, 3000), (40, 3000)])
def test_large_template_group_is_spread_across_tasks_with_low_replication(
    spark, configure, monkeypatch, own_words, groups
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_tile_forests = candidates._tile_forests
    accumulators = [spark.sparkContext.accumulator(0) for _ in range(8)]

    def tile_forests_spy(tiles, similarity):
        accumulators[TaskContext.get().partitionId()].add(
            len(tiles["members"].flatten())
        )
        return original_tile_forests(tiles, similarity)

    monkeypatch.setattr(candidates, "_tile_forests", tile_forests_spy)
    rng = random.Random(3)
    template = random_text(rng, 80)
    docs = table(
        spark, [(n, f"{template} {random_text(rng, own_words)}") for n in range(3000)]
    )
    assert (
        mark_near_duplicates(docs, block_bytes=50 * 1024).filter("kept").count()
        == groups
    )
    partition_counts = [acc.value for acc in accumulators]
    # Each text is assigned to one or a few cells. Pairing all blocks would replicate it 60 times.
    assert sum(partition_counts) < 3 * 3000 and max(partition_counts) < 0.4 * sum(
        partition_counts
    )
