"""Tests for the quality model's gradients, attention weights and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm import quality
from stallbook.llm.passages import PASSAGE_CHARACTERS, encode_passages
from stallbook.llm.quality import QualityModel, fit_quality, score_quality
from stallbook.llm.queries import document_quality
from stallbook.llm.text import RaggedArray
from tests.llm.support import random_text, table, add_conflicting_columns
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, label int"

# Synthetic low-quality text.
SPAM_TEXT = " BUY!!! $$$ ###" * 60


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 300)}{SPAM_TEXT * (n % 2)} {random_text(rng, 300)}"
        for n in range(120)
    ]
    labels = [(n, 1 - n % 2) for n in range(120)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 0),
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*enumerate(texts), (2, None)]), "label draw passages"
    )
    return fit_quality(docs_df, table(spark, labels, LABELS_SCHEMA), steps=300)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = RaggedArray(rng.normal(size=(9, 4)), np.array([0, 1, 4, 9]))
    labels = np.array([1.0, 0.0, 1.0])
    model = QualityModel.untrained(np.zeros(4), rng)
    model.layers["score"] += rng.normal(size=model.layers["score"].shape)

    def compute_loss() -> float:
        return -np.log(abs(1 - labels - model.forward(bags).score[:, 0])).mean()

    for name, gradient in model.gradients(bags, labels).items():
        loss_before = compute_loss()
        step = 1e-8 * rng.normal(size=gradient.shape)
        model.layers[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


def test_encoding_is_independent_of_other_texts_in_batch():
    texts = ["Two two, two.", None, "x" * 1000, "É 12\n", "", "two"]
    encoded_batch = encode_passages(pa.array(texts))
    assert encoded_batch.lengths.tolist() == [1, 1, 3, 1, 1, 1]
    for i, text in enumerate(texts):
        assert np.array_equal(
            encoded_batch[i], encode_passages(pa.array([text], pa.string())).values
        )


def test_classifies_held_out_documents(spark, large_sample):
    labels_df = spark.read.parquet(f"{large_sample}/labels.parquet")
    scored_df = (
        document_quality(spark, large_sample)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    confusion = to_multiset(scored_df, "quality", "predicted")
    assert confusion[0, 0] >= 0.95 * (confusion[0, 0] + confusion[0, 1]) > 50
    assert confusion[1, 0] <= 0.01 * confusion[1, 1]


def test_attention_locates_trailing_spam_in_text_longer_than_training_examples(
    spark, model
):
    clean_text = random_text(random.Random(2), 2_000)
    docs_df = table(spark, [(1, clean_text), (2, clean_text + SPAM_TEXT)])
    clean_row, spam_row = sorted(score_quality(docs_df, model).collect())
    assert spam_row.score < 0.3 and clean_row.score > 0.7
    assert (
        sum(spam_row.attention) == pytest.approx(1)
        and sum(spam_row.attention[-3:]) > 0.5
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = random_text(random.Random(3), 200_000)
    rows = [(1, None), (2, ""), (None, SPAM_TEXT), (None, SPAM_TEXT), (3, long_text)]
    docs_df = add_conflicting_columns(table(spark, rows), "score attention label")
    scored_rows = score_quality(docs_df, model).collect()
    assert [row.doc_id for row in scored_rows] == [1, 2, None, None, 3]
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored_rows)
    assert scored_rows[0].score == pytest.approx(scored_rows[1].score)
    assert scored_rows[2].score == pytest.approx(scored_rows[3].score)
    assert len(scored_rows[4].attention) == len(long_text) // PASSAGE_CHARACTERS + 1
    assert score_quality(table(spark, []), model).collect() == []


def test_score_is_one_half_without_labels(spark):
    docs_df = table(spark, [(1, "word")])
    assert (
        score_quality(docs_df, fit_quality(docs_df, table(spark, [], LABELS_SCHEMA)))
        .first()
        .score
        == 0.5
    )


@pytest.mark.parametrize(("documents", "passages", "bags"), [(7, 1000, 7), (40, 20, 6)])
def test_training_sample_respects_size_limits(
    spark, monkeypatch, documents, passages, bags
):
    monkeypatch.setattr(
        quality, "train", lambda bags, labels, steps: [len(bag) for bag in bags]
    )
    docs_df = table(spark, [(n, "x" * 1000) for n in range(40)])
    labels_df = table(spark, [(n, 1) for n in range(40)], LABELS_SCHEMA)
    assert fit_quality(docs_df, labels_df, documents, passages) == [3] * bags
