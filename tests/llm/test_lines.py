"""Test line deduplication against a brute-force comparison of all pairs of lines."""

import random

import pytest

from stallbook.llm import candidates
from stallbook.llm.lines import LineMatchConfig, deduplicate_lines
from tests.llm.support import (
    brute_force_links,
    replace_random_words,
    jaccard,
    random_small_vocabulary_lines,
    random_text,
    reference_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset


def shingle_set(line: str, width: int) -> set:
    line = " ".join(line.lower().split())
    return {line[n : n + width] for n in range(max(len(line) - width + 1, bool(line)))}


@pytest.mark.parametrize("width", [5, 8])
def test_keeps_first_line_of_each_component(spark, width):
    rng = random.Random(8)
    notice = random_text(rng, 30)
    lines = [replace_random_words(rng, notice, rng.randint(0, 3)) for _ in range(160)]
    lines += [random_text(rng, rng.randint(1, 20)) for _ in range(60)] + [
        random_text(rng, 30)
    ]
    for _ in range(39):
        lines.append(replace_random_words(rng, lines[-1], 1))
    lines += ["", "  ", "Menu", " MENU\r", "top  of\xa0page", "Top of page"] * 5
    rng.shuffle(lines)

    shingle_sets = [shingle_set(line, width) for line in lines]
    edges = brute_force_links(shingle_sets, lambda a, b: jaccard(a, b) >= 0.8)
    roots = reference_connected_components(range(len(lines)), edges)
    starts = range(0, len(lines), 10)
    docs = table(
        spark, [(start, "\n".join(lines[start : start + 10])) for start in starts]
    )
    config = LineMatchConfig(width, recall=0.999_999)
    rows = deduplicate_lines(docs, config, block_bytes=16 * 1024).collect()

    assert len(rows) == len(starts)
    for row in rows:
        line_ids = range(row.doc_id, row.doc_id + 10)
        assert row.text == "\n".join(lines[n] for n in line_ids if roots[n] == n)
        assert row.removed_lines == [n - row.doc_id for n in line_ids if roots[n] != n]
        assert (row.n_lines, row.n_removed) == (10, len(row.removed_lines))


@pytest.mark.parametrize("width", [5, 8])
def test_default_lsh_bands_find_pairs_at_threshold(spark, width):
    rng = random.Random(9)
    # Each line has 100 shingles; dropping its last 20 characters leaves 80 of them.
    lines = [
        "".join(rng.choices("abcdefghijklmnop", k=99 + width)) for _ in range(1000)
    ]
    docs = table(
        spark, [(n, f"{line}\n{line[: -20 - n % 2]}") for n, line in enumerate(lines)]
    )
    result_df = deduplicate_lines(docs, LineMatchConfig(width))
    removal_counts = to_multiset(result_df.selectExpr("doc_id % 2 = 0", "n_removed"))
    assert removal_counts[True, 1] >= 493 and removal_counts[False, 0] == 500


def test_short_notice_with_different_year_is_a_duplicate(spark):
    # The copyright notice is synthetic.
    notice = "Copyright {} Example Corporation. All rights reserved."
    docs = table(spark, [(year, notice.format(year)) for year in (2023, 2024)])
    assert to_multiset(deduplicate_lines(docs), "doc_id", "n_removed") == {
        (2023, 0): 1,
        (2024, 1): 1,
    }


def test_skips_verification_for_lines_sharing_only_common_words(spark, monkeypatch):
    original_tile_forests = candidates._tile_forests
    verified_count = spark.sparkContext.accumulator(0)

    def tile_forests_spy(tiles, similarity):
        verified_count.add(len(tiles["members"].flatten()))
        return original_tile_forests(tiles, similarity)

    monkeypatch.setattr(candidates, "_tile_forests", tile_forests_spy)
    lines = random_small_vocabulary_lines(random.Random(4), 3000)
    docs = table(spark, list(enumerate([*lines, *(f"{line}!" for line in lines[:20])])))
    duplicates_df = deduplicate_lines(docs).filter("n_removed > 0")
    assert to_multiset(duplicates_df, "doc_id") == {(n,): 1 for n in range(3000, 3020)}
    assert verified_count.value < 100


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.995), (0.6, 0.9), (0.95, 0.9999)]
)
def test_uses_fewest_bands_that_meet_target_recall(threshold, recall):
    num_bands = len(LineMatchConfig(8, threshold, recall, band_minima=5).bands)
    miss_probability = 1 - threshold**5
    assert (
        miss_probability**num_bands <= 1 - recall < miss_probability ** (num_bands - 1)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = random_text(random.Random(1), 200_000)
    rows = [(1, None), (2, ""), (3, "a\n\na"), (3, "a\n\na"), (None, "a\nb"), (4, "a")]
    rows += [(5, f"{long_text}\n{long_text}!"), (6, "\n".join(["again"] * 30_000))]
    result_df = deduplicate_lines(
        add_conflicting_columns(table(spark, rows), "id line lines own n_lines")
    )
    assert to_multiset(result_df, "doc_id", "text", "n_lines", "n_removed") == {
        (1, None, 0, 0): 1,
        (2, "", 1, 0): 1,
        (3, "a\n", 3, 1): 2,
        (None, "b", 2, 1): 1,
        (4, "", 1, 1): 1,
        (5, long_text, 2, 1): 1,
        (6, "again", 30_000, 29_999): 1,
    }
    assert set(to_multiset(result_df, "id", "line", "lines", "own")) == {("mine",) * 4}


def test_handles_empty_input(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []
