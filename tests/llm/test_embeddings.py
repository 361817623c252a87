"""Test multi-index traversal and embedding linking against brute-force search."""

import math
from collections import Counter

import numpy as np
import pytest

from stallbook.llm import embeddings
from stallbook.llm.embeddings import link_embeddings
from stallbook.llm.multi_index import MultiIndex, l2_normalise_rows
from tests.llm.support import (
    reference_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_neighbours(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalise_rows(vectors) @ l2_normalise_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


@pytest.mark.parametrize("dimension", [1, 7, 16])
def test_traversal_visits_every_cell_once_in_distance_order(dimension):
    sample = l2_normalise_rows(np.random.default_rng(1).normal(size=(200, dimension)))
    index = MultiIndex.fit(sample, 5, threshold=0.9, recall=0.9)
    centroids = np.array(
        [np.append(a, b) for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    for vector, cells in zip(sample, np.transpose(list(index.traverse(sample)))):
        assert sorted(cells) == list(range(25))
        assert np.diff(((centroids[cells] - vector) ** 2).sum(axis=1)).min() > -1e-12


def test_recalls_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base = l2_normalise_rows(rng.normal(size=(3000, 64)))
    near = make_vectors_at_cosine(base[:1000], 0.9001, rng)
    far = make_vectors_at_cosine(base[1000:2000], 0.8999, rng)
    vectors = np.vstack([base, near, far]) * rng.uniform(0.1, 10, (5000, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = link_embeddings(vectors_df, sample_vectors=1000, block_vectors=1000)
    actual_counts = np.array([row.n_links for row in sorted(result_df.collect())])

    expected_counts = brute_force_neighbours(vectors).sum(axis=1)
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.95 * expected_counts.sum() > 0


def test_link_counts_are_exact_for_tight_and_loose_clusters_across_blocks(spark):
    rng = np.random.default_rng(3)
    base = l2_normalise_rows(rng.normal(size=(400, 12)))
    centroids = np.repeat(
        [base[0], make_vectors_at_cosine(base[:1], 0.9, rng)[0]], 50, axis=0
    )
    clustered = np.vstack(
        [
            make_vectors_at_cosine(centroids, cosine, rng)
            for cosine in (0.99, 0.975, 0.95)
        ]
    )
    vectors = rng.permutation(np.vstack([base, clustered, clustered[:20], base[:5]]))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = link_embeddings(vectors_df, recall=1.0, block_vectors=16)

    adjacency = brute_force_neighbours(vectors)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert sorted(to_multiset(result_df)) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in roots
    ]


def test_links_tight_cluster_without_pairwise_comparisons(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_link_tile", None)
    cluster = make_vectors_at_cosine(
        np.full((3000, 16), 0.25), 0.99, np.random.default_rng(4)
    )
    result_df = link_embeddings(
        table(spark, enumerate(cluster.tolist()), VECTORS_SCHEMA)
    )
    assert to_multiset(result_df, "n_links", "component_id") == {(2999, 0): 3000}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
    ]
    rows += [
        (None, [1e-300, 0.0]),
        (22, [-1.0, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [9.0, 0.0, 1.0]),
    ]
    result_df = link_embeddings(
        add_conflicting_columns(
            table(spark, rows, VECTORS_SCHEMA), "id first copies kept"
        )
    )
    assert to_multiset(result_df) == Counter(
        [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22)]
        + [
            (20, 3, 20, True),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
        + [(23, 1, 23, True), (24, 1, 23, False)]
    )


def test_handles_empty_input(spark):
    assert link_embeddings(table(spark, [], VECTORS_SCHEMA)).collect() == []
