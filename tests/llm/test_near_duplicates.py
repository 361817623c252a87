"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random

import duckdb
import pytest

from stallbook.llm.near_duplicates import (
    NUM_PERMUTATIONS,
    HammingIndex,
    drop_near_duplicates,
    mark_near_duplicates,
)
from stallbook.llm.queries import near_duplicate_documents
from stallbook.llm.sql import NEAR_DUPLICATE_DOCUMENTS
from tests.llm.support import (
    brute_force_links,
    replace_random_words,
    jaccard,
    random_text,
    reference_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset


def shingle_set(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))}


def test_sample_clusters_match_reference_sql(spark, small_sample):
    connection = duckdb.connect()
    connection.execute(
        f"create view documents as from '{small_sample}/documents.parquet'"
    )
    result_df = near_duplicate_documents(spark, small_sample)
    assert_matches_sql(result_df, connection, NEAR_DUPLICATE_DOCUMENTS)


def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng = random.Random(5)
    original = random_text(rng, 120)
    passage = random_text(rng, 90)
    texts = [replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(150)]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(80)]
    texts.append(random_text(rng, 120))
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], rng.randint(2, 4)))
    # Prefixes with 17 and 16 of the full text's 20 shingles: exactly at the threshold, and just below.
    for prefix_length in (19, 18):
        full_text = random_text(rng, 22)
        texts += [full_text.upper(), "\t".join(full_text.split()[:prefix_length])]
    rng.shuffle(texts)

    shingle_sets = list(map(shingle_set, texts))
    edges = brute_force_links(
        shingle_sets, lambda left, right: jaccard(left, right) >= 0.85
    )
    expected = reference_connected_components(range(len(texts)), edges)
    marked_df = mark_near_duplicates(
        table(spark, enumerate(texts)), 3, 0.85, block_bytes=16 * 1024
    )
    assert sorted(
        to_multiset(marked_df, "doc_id", "n_shingles", "component_id", "kept")
    ) == [
        (n, len(shingle_sets[n]), expected[n], n == expected[n])
        for n in range(len(texts))
    ]
    assert 20 < len(set(expected.values())) < 200


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85])
def test_signatures_within_radius_share_a_key_regardless_of_mismatch_positions(
    spark, threshold
):
    index = HammingIndex.for_threshold(threshold)
    rng = random.Random(3)
    rows = [(0, bytes(NUM_PERMUTATIONS))]
    for closest_chunk in range(index.chunks):
        mismatches = {
            chunk * index.chunk_places + position
            for chunk in range(index.chunks)
            for position in rng.sample(
                range(index.chunk_places), 1 if chunk == closest_chunk else 2
            )
        }
        assert len(mismatches) == index.radius > (1 - threshold) * NUM_PERMUTATIONS
        rows.append(
            (
                closest_chunk + 1,
                bytes(position in mismatches for position in range(NUM_PERMUTATIONS)),
            )
        )
    entries = index.entries(table(spark, rows, "id long, signature binary")).collect()
    base_keys = {row.key for row in entries if row.id == 0}
    assert {row.id for row in entries if row.key in base_keys} == set(range(len(rows)))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(6)
    long_text = random_text(rng, 200_000)
    prefix = random_text(rng, 3_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "a b"),
        (5, "a b"),
        (5, "other"),
    ]
    rows += [
        (None, "A  B"),
        (None, "alone"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (9, f"{long_text} more"),
    ]
    rows += [
        (10, f"{prefix} {random_text(rng, 3_000)}"),
        (11, f"{prefix} {random_text(rng, 3_000)}"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows), "id document own found digest KEPT"
    )

    marked_df = mark_near_duplicates(docs_df)
    assert to_multiset(marked_df, "doc_id", "n_shingles", "component_id", "kept") == {
        **{(n, 0, n, True): 1 for n in (1, 2, 3, 4)},
        (5, 1, 5, True): 3,
        (None, 1, 5, False): 1,
        (None, 1, None, True): 1,
        **{(n, 1, n, True): 1 for n in (6, 7)},
        (8, 199_996, 8, True): 1,
        (9, 199_997, 8, False): 1,
        **{(n, 5_996, n, True): 1 for n in (10, 11)},
    }
    assert set(to_multiset(marked_df, "id", "document", "own", "found", "digest")) == {
        ("mine",) * 5
    }

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == {
        (n,): 1 + (n == 5) for n in (*range(1, 9), 10, 11, None)
    }


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(table(spark, [])).collect() == []
