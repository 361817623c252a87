"""Test licence detection against brute-force Dice coefficients for all text-template pairs."""

import random
import textwrap
from itertools import combinations, pairwise

from stallbook.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from stallbook.llm.licences import scan_licences
from tests.llm.support import (
    replace_random_words,
    random_text,
    table,
    add_conflicting_columns,
    random_words,
)
from tests.support import to_multiset

TEMPLATES_SCHEMA = "licence string, text string"


def dice(left: str, right: str) -> float:
    a = set(pairwise(left.split()))
    b = set(pairwise(right.split()))
    return 2 * len(a & b) / (len(a) + len(b))


def test_size_filter_does_not_drop_matches(spark):
    rng = random.Random(3)
    words = random_words(rng, 61)
    templates = {f"L{size}": " ".join(words[:size]) for size in (5, 13, 31)}
    texts = [" ".join(words[:size]) for size in range(1, 62)]
    texts += [
        replace_random_words(rng, templates["L31"], num_edits) for num_edits in range(8)
    ]
    docs = table(spark, enumerate(texts))

    rows = scan_licences(
        docs, table(spark, templates.items(), TEMPLATES_SCHEMA)
    ).collect()
    for row in rows:
        best_score, _, name = max(
            (dice(row.text, text), len(text), n) for n, text in templates.items()
        )
        assert (row.licence, row.dice) == (
            (name, best_score) if best_score >= 0.8 else (None, None)
        )
    assert len(rows) == len(texts) and sum(row.dice == 0.8 for row in rows) >= 4


def test_detects_every_standard_template_in_a_block_comment(spark):
    def format_as_comment(text: str) -> str:
        paragraphs = (textwrap.fill(part, 50) for part in text.split("\n\n"))
        return textwrap.indent("\n\n".join(paragraphs), " * ", lambda line: True)

    rows = [
        (n, format_as_comment(text), name)
        for n, (name, text) in enumerate(standard_templates())
    ]
    result_df = scan_licences(
        table(spark, rows, "doc_id long, text string, wanted string")
    )
    assert to_multiset(result_df.selectExpr("licence = wanted", "dice")) == {
        (True, 1.0): len(rows)
    }


def get_licence_text(licence: str) -> str:
    return next(text for name, text in standard_templates() if name == licence)


def test_wrapped_templates_in_long_documents_match_only_their_own_licence(spark):
    rng = random.Random(5)
    prefix, suffix = (textwrap.fill(random_text(rng, 400), 70) for _ in range(2))
    rows = []
    for name, text in standard_templates():
        header = textwrap.indent(text, "# ", lambda line: True)
        wrapped = textwrap.fill(f"{prefix}. {text}. {suffix}", 40)
        rows += [(None, f"{prefix}\n{header}\n{suffix}", name), (None, wrapped, name)]
    result_df = scan_licences(
        table(spark, rows, "doc_id long, text string, wanted string")
    )
    assert to_multiset(result_df.selectExpr("licences = array(wanted)", "dice")) == {
        (True, 1.0): len(rows)
    }


def test_finds_highest_scoring_line_span(spark):
    rng = random.Random(6)
    templates = {name: " ".join(rng.choices("abcd", k=9)) for name in "ABC"}
    doc_lines = [
        [
            " ".join(rng.choices("abcde"[: 3 + n % 3], k=rng.randint(0, 4)))
            for _ in range(25)
        ]
        for n in range(300)
    ]
    docs = table(spark, enumerate(map("\n".join, doc_lines)))
    rows = scan_licences(
        docs, table(spark, templates.items(), TEMPLATES_SCHEMA)
    ).collect()
    for row in rows:
        spans = [
            " ".join(doc_lines[row.doc_id][a:b]) for a, b in combinations(range(26), 2)
        ]
        best_score = max(
            dice(span, text) for span in spans for text in templates.values()
        )
        assert row.dice == (best_score if best_score >= 0.8 else None)
    assert 30 < sum(row.dice is None for row in rows) < 270


def test_handles_adjacent_licences_and_repeated_lines(spark):
    # These documents and the edits to the licence texts are synthetic.
    bsd_2 = get_licence_text("BSD-2-Clause")
    bsd_3 = get_licence_text("BSD-3-Clause")
    renamed = bsd_2.replace("THE COPYRIGHT HOLDERS", "ANN")
    cases = [
        (f"{bsd_3}\n{bsd_3}", ["BSD-3-Clause"]),
        (
            f"{renamed}\n{bsd_3}\n{get_licence_text('MIT')}",
            ["BSD-2-Clause", "BSD-3-Clause", "MIT"],
        ),
        (
            bsd_2.replace("2. ", "All rights reserved. "),
            ["BSD-2-Clause", ALL_RIGHTS_RESERVED],
        ),
        (bsd_2.replace("\n\n", "\nfiller" * 1000 + "\n"), ["BSD-2-Clause"]),
        ("All rights reserved.\n" * 30_000, [ALL_RIGHTS_RESERVED]),
    ]
    result_df = scan_licences(table(spark, enumerate(text for text, _ in cases))).drop(
        "text"
    )
    assert [row.licences for row in sorted(result_df.collect())] == [
        names for _, names in cases
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = random_text(random.Random(4), 200_000)
    two_notices = "Made up by Ann. RELEASED under the MIT licence! More words.\nAll rights reserved."
    wrapped = (
        f"{long_text}\n\n# Licensed under the Apache\n# License, Version 2.0\n\nThe end"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "The MIT has a driving license."),
        (None, two_notices),
        (None, two_notices),
    ]
    docs = add_conflicting_columns(
        table(spark, [*rows, (4, wrapped)]), "dice segment size units document"
    )
    result_df = scan_licences(docs).selectExpr("*", "array_join(licences, ' ') as all")
    assert to_multiset(result_df, "doc_id", "licence", "dice", "all", "size") == {
        **{(n, None, None, "", "mine"): 1 for n in (1, 2, 3)},
        (None, "MIT", 1.0, f"{ALL_RIGHTS_RESERVED} MIT", "mine"): 2,
        (4, "Apache-2.0", 1.0, "Apache-2.0", "mine"): 1,
    }


def test_handles_ties_and_edge_case_templates(spark):
    rows = [("B", "free for all"), *[("A", "free for all")] * 2, (None, "free for all")]
    templates = table(spark, [*rows, ("C", None), ("D", "free")], TEMPLATES_SCHEMA)
    result_df = scan_licences(
        table(spark, [(1, "Free for all"), (2, "free")]), templates
    )
    assert sorted(result_df.drop("text").collect()) == [
        (1, "A", 1.0, ["A"]),
        (2, None, None, []),
    ]


def test_handles_empty_input(spark):
    assert scan_licences(table(spark, [])).collect() == []
    result_df = scan_licences(
        table(spark, [(1, "a b")]), table(spark, [], TEMPLATES_SCHEMA)
    )
    assert result_df.first().licences == []
