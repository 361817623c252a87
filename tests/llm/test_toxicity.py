"""Tests for maximal segments against brute force, and for toxicity detection on held-out data."""

import random
from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallbook.llm.queries import document_toxicity
from stallbook.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.support import (
    replace_random_words,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, label int"

# Synthetic placeholders for abusive words, all sharing one stem.
TOXIC_WORDS = ["zzyzxa", "zzyzxel", "zzyzxing"]


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = combinations(range(start, end + 1), 2)
    candidates = ((sum(scores[a:b]), a - b, a, b) for a, b in spans)
    score, _, best_start, best_end = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    segment = (best_start, best_end - 1, score)
    return [
        *reference_maximal_segments(scores, start, best_start),
        segment,
        *reference_maximal_segments(scores, best_end, end),
    ]


def random_benign_text(rng: random.Random, num_words: int) -> str:
    return random_text(rng, num_words, "abc")


@pytest.fixture(scope="module")
def copied() -> str:
    return random_text(random.Random(0), 300, "stuv")


@pytest.fixture(scope="module")
def model(spark, copied):
    rng = random.Random(1)
    clean = [random_benign_text(rng, 80) for _ in range(300)]
    toxic = [
        f"{random_benign_text(rng, 40)} {' '.join(TOXIC_WORDS[:2])} {random_benign_text(rng, 40)}"
        for _ in range(60)
    ]
    toxic += [
        f"{replace_random_words(rng, copied, 1)} {TOXIC_WORDS[0]}" for _ in range(30)
    ]
    labels = [(n, int(n >= len(clean))) for n in range(len(clean + toxic))]
    labels += [(None, 1), (0, None), (300, 0), (300, 1), (9999, 1)]
    docs_df = add_conflicting_columns(
        table(spark, [*enumerate(clean + toxic), (1, None)]), "label count term"
    )
    return fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (n, prefix_sums[n], prefix_sums[n + 1])
        for n, score in enumerate(scores)
        if score > 0
    ]
    assert maximal_segments(positive_steps) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_classifies_held_out_documents(spark, large_sample):
    labels_df = spark.read.parquet(f"{large_sample}/labels.parquet")
    scored_df = (
        document_toxicity(spark, large_sample)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    confusion = to_multiset(scored_df, "toxic", "predicted")
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) > 50
    assert confusion[0, 1] <= 0.01 * confusion[0, 0]


def test_stays_accurate_with_small_training_sample(spark, large_sample):
    docs_df = spark.read.parquet(f"{large_sample}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_sample}/labels.parquet").selectExpr(
        "*", "toxic as label"
    )
    model = fit_toxicity(
        docs_df, labels_df.filter("doc_id % 2 = 0"), sample_documents=400
    )
    scored_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    confusion = to_multiset(scored_df.selectExpr("label", "rint(score)"))
    assert confusion[1, 1] >= 0.8 * (
        confusion[1, 1] + confusion[1, 0] + confusion[0, 1]
    )


def test_locates_toxic_passages_at_both_ends_of_long_text(spark, model):
    rng = random.Random(2)
    first_passage = "ZZYZXA, zzyzxel zzyzxa"
    last_passage = "zzyzxing abc zzyzxing zzyzxel"
    text = f"🎁 {random_benign_text(rng, 5)} {first_passage}! {random_benign_text(rng, 200_000)} {last_passage}."
    row = score_toxicity(table(spark, [(1, text)]), model).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first_passage,
        last_passage,
    ]
    assert row.score > 0.5 and all(
        0 < passage.p_value < 0.05 for passage in row.passages
    )


def test_benign_words_from_duplicated_toxic_documents_are_not_flagged(
    spark, model, copied
):
    assert score_toxicity(table(spark, [(1, copied)]), model).first().passages == []


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    toxic_text = " ".join(TOXIC_WORDS)
    rows = [(1, None), (2, ""), (3, "?!"), (None, toxic_text), (None, toxic_text)]
    scored_df = score_toxicity(
        add_conflicting_columns(table(spark, rows), "score passages label"), model
    )
    assert to_multiset(
        scored_df.selectExpr("doc_id", "rint(score)", "size(passages)", "label")
    ) == {
        **{(n, 0, 0, "mine"): 1 for n in (1, 2, 3)},
        (None, 1, 1, "mine"): 2,
    }
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_flags_nothing_without_labels_for_both_classes(spark, labels):
    docs_df = table(spark, [(1, TOXIC_WORDS[0]), (2, None)])
    rows = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert all(row.passages == [] and 0 < row.score < 0.5 for row in rows)
