"""Test cross-parsing against a naive longest-match search and on held-out documents."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallbook.llm import language
from stallbook.llm.language import SuffixAutomaton, fit_languages, identify_languages
from stallbook.llm.queries import document_languages
from tests.llm.support import random_text, table, add_conflicting_columns
from tests.support import to_multiset

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Three synthetic languages, two of which have overlapping alphabets.
ALPHABETS = {"aa": "aeiklmn", "bb": "aeorstu", "cc": "абвгдеж"}


def labelled(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 200, ALPHABETS[lang]), lang) for lang in list(ALPHABETS) * 10
    ]
    rows += [(None, "dd"), ("12 34", "dd"), (random_text(rng, 200, "xyz"), None)]
    return table(spark, [(n, *row) for n, row in enumerate(rows)], LABELLED_SCHEMA)


@given(st.text("abc", max_size=60), st.text("abcd", min_size=1, max_size=60))
def test_automaton_phrase_breaks_match_naive_search(reference_text, text):
    phrase, num_breaks = "", 0
    for character in text:
        phrase += character
        if phrase not in reference_text:
            phrase, num_breaks = "", num_breaks + 1
    text_bytes = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert SuffixAutomaton.of(reference_text.encode()).breaks(text_bytes).tolist() == [
        num_breaks
    ]


def test_identifies_language_of_held_out_documents(spark, large_sample):
    labels_df = spark.read.parquet(f"{large_sample}/documents.parquet")
    predictions_df = (
        document_languages(spark, large_sample)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    counts = to_multiset(
        predictions_df.selectExpr("lang = lang_pred and score between 0.5 and 1")
    )
    assert counts[True,] >= 0.995 * counts.total() > 2000


def test_learns_language_from_body_despite_varying_headers(spark):
    rng = random.Random(3)
    # Synthetic pages: each starts with a navigation menu in the other language.
    pages = [
        (
            f"{random_text(rng, 30, ALPHABETS[header_lang])}\n{random_text(rng, 400, ALPHABETS[lang])}",
            lang,
        )
        for lang, header_lang in [("aa", "bb"), ("bb", "aa")] * 300
    ]
    model = fit_languages(
        table(spark, [(n, *page) for n, page in enumerate(pages)], LABELLED_SCHEMA)
    )
    bodies = [
        (None, random_text(rng, 50, ALPHABETS[lang]), lang)
        for lang in ["aa", "bb"] * 20
    ]
    predictions_df = identify_languages(table(spark, bodies, LABELLED_SCHEMA), model)
    assert to_multiset(predictions_df, "lang", "lang_pred") == {
        ("aa", "aa"): 20,
        ("bb", "bb"): 20,
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(2)
    mostly_bb = random_text(rng, 20_000, ALPHABETS["aa"]) + random_text(
        rng, 200_000, ALPHABETS["bb"]
    )
    short_text = random_text(rng, 6, ALPHABETS["cc"]).upper()
    unknown_text = random_text(rng, 50, "αβγδ")
    rows = [
        (1, None),
        (2, ""),
        (3, "12, 34 \u0301"),
        (4, mostly_bb),
        (None, short_text),
        (None, short_text),
    ]
    docs = add_conflicting_columns(
        table(spark, [*rows, (5, unknown_text)]), "score turn draw lang"
    )
    model = fit_languages(add_conflicting_columns(labelled(spark), "turn draw texts"))
    predictions_df = identify_languages(docs, model)

    assert model.languages == ["aa", "bb", "cc"]
    unknown_row = predictions_df.filter("doc_id <=> 5").first()
    remaining_df = predictions_df.filter("not doc_id <=> 5")
    assert unknown_row.score < 0.01 and unknown_row.lang == "mine"
    assert to_multiset(
        remaining_df.selectExpr("doc_id", "lang_pred", "rint(score)")
    ) == {
        **{(n, "und", 0): 1 for n in (1, 2, 3)},
        (4, "bb", 1): 1,
        (None, "cc", 1): 2,
    }


def test_tie_resolves_to_first_language_with_half_the_score(spark):
    identical_docs = table(
        spark,
        [(1, "same old words", "zz"), (2, "same old words", "yy")],
        LABELLED_SCHEMA,
    )
    prediction = identify_languages(
        identical_docs, fit_languages(identical_docs)
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("yy", pytest.approx(0.5))


def test_handles_empty_input(spark):
    model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(table(spark, []), model).collect() == []
    assert identify_languages(table(spark, [(1, "word")]), model).first()[2:] == (
        "und",
        0,
        None,
    )


def test_rejects_label_column_with_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(labelled(spark))
