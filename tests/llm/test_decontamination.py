"""Test spaced-seed decontamination against a brute-force sliding-window search."""

import random
from itertools import combinations

import pytest

from stallbook.llm import decontamination
from stallbook.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    mark_contamination,
)
from stallbook.operators import joins
from tests.llm.support import (
    replace_random_words,
    random_text,
    table,
    add_conflicting_columns,
    random_words,
)
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"

parametrize_seed_families = pytest.mark.parametrize(
    "seeds", [SeedFamily(), SeedFamily(few_places=0)], ids=["plain", "crowded"]
)


def overlaps_anywhere(document: list[str], item: list[str]) -> bool:
    for shift in range(-len(item), len(document)):
        matches = [
            n + shift >= 0 and document[n + shift :][:1] == [w]
            for n, w in enumerate(item)
        ]
        if any(sum(matches[start : start + 15]) >= 12 for start in range(len(item))):
            return True
    return False


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_overlaps_match_brute_force_search(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    items = [random_text(rng, rng.randint(16, 30)) for _ in range(5)]
    texts = []
    for _ in range(150):
        edited_words = replace_random_words(
            rng, rng.choice(items), rng.randint(0, 8)
        ).split()
        padding = [random_words(rng, rng.choice([0, 9])) for _ in range(2)]
        texts.append(
            " ".join(padding[0] + edited_words[rng.randint(0, 8) :] + padding[1])
        )

    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    rows = mark_contamination(table(spark, enumerate(texts)), benchmark).collect()
    for row in rows:
        words = row.text.split()
        expected_ids = [
            n for n, item in enumerate(items) if overlaps_anywhere(words, item.split())
        ]
        assert [overlap.item_id for overlap in row.overlaps] == expected_ids
        assert row.contaminated == bool(expected_ids)
    assert 30 < sum(row.contaminated for row in rows) < 120


@parametrize_seed_families
def test_fifteen_word_window_tolerates_three_substitutions_but_not_four(spark, seeds):
    item = random_words(random.Random(5), 15)
    changes = [*combinations(range(15), 3), *combinations(range(15), 4)]
    rows = [
        (len(c), " ".join("x" if n in c else w for n, w in enumerate(item)))
        for c in changes
    ]
    benchmark = table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    marked_df = mark_contamination(table(spark, rows), benchmark, seeds)
    assert to_multiset(marked_df, "doc_id", "contaminated") == {
        (3, True): 455,
        (4, False): 1365,
    }


def test_common_phrase_does_not_cross_join_items_and_documents(spark, monkeypatch):
    rng = random.Random(8)
    phrase = random_words(rng, 11)

    def make_text_with_phrase() -> str:
        prefix = random_words(rng, rng.choice([0, 2, 9]))
        suffix = random_words(rng, rng.randint(1, 9))
        return " ".join(prefix + phrase + suffix)

    items = [make_text_with_phrase() for _ in range(60)]
    texts = [replace_random_words(rng, item, rng.randint(0, 5)) for item in items]
    texts += [make_text_with_phrase() for _ in range(60)]
    original_verify = decontamination._verified
    candidate_counts = []

    def verify_spy(candidates_df, seed_family):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, seed_family)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    rows = mark_contamination(table(spark, enumerate(texts)), benchmark).collect()
    for row in rows:
        words = row.text.split()
        expected_ids = [
            n for n, item in enumerate(items) if overlaps_anywhere(words, item.split())
        ]
        assert [overlap.item_id for overlap in row.overlaps] == expected_ids
    assert (
        30
        < sum(row.contaminated for row in rows)
        <= sum(candidate_counts)
        <= len(items)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        SeedFamily(masks=["111111"])


@parametrize_seed_families
def test_handles_edge_case_rows_and_conflicting_columns(spark, seeds):
    rng = random.Random(6)
    item = random_text(rng, 20)
    short = random_text(rng, 9)
    tiny = random_text(rng, 7)
    items = [(1, item), (1, item), (None, short), (3, tiny), (4, None), (5, "")]
    reformatted = item.upper().replace(" ", ",\n")
    rows = [
        (1, None),
        (2, ""),
        (3, tiny),
        (4, replace_random_words(rng, short, 1)),
        (None, f"so {short}"),
    ]
    rows += [
        (5, reformatted),
        (5, reformatted),
        (5, "clean"),
        (6, f"{random_text(rng, 200_000)} {item}"),
    ]
    docs = add_conflicting_columns(
        table(spark, rows), "words item_id seed own overlaps"
    )
    benchmark = add_conflicting_columns(
        table(spark, items, ITEMS_SCHEMA), "words item document"
    )

    marked_df = mark_contamination(docs, benchmark, seeds)
    assert to_multiset(
        marked_df.filter("contaminated").selectExpr("doc_id", "inline(overlaps)")
    ) == {
        (None, 1, 9, None, 9, 9): 1,
        (5, 0, 19, 1, 20, 20): 2,
        (6, 200_000, 200_019, 1, 20, 20): 1,
    }
    assert to_multiset(marked_df, "words", "item_id", "seed", "own") == {
        ("mine",) * 4: len(rows)
    }
    clean_df = drop_contaminated(docs, benchmark, seeds)
    assert (clean_df.columns, to_multiset(clean_df, "doc_id")) == (
        docs.columns,
        {(n,): 1 for n in range(1, 6)},
    )


def test_handles_empty_input(spark):
    text = random_text(random.Random(7), 20)
    assert (
        mark_contamination(
            table(spark, []), table(spark, [(1, text)], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    clean_row = mark_contamination(
        table(spark, [(1, text)]), table(spark, [], ITEMS_SCHEMA)
    ).first()
    assert (clean_row.contaminated, clean_row.overlaps) == (False, [])
