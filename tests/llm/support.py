"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string"


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(random_words(rng, num_words, alphabet))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[index] = word
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns set to "mine" whose names collide with ones that an operator uses or adds."""
    return df.selectExpr("*", *(f"'mine' as {name}" for name in column_names.split()))


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left and right else 0


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_links(items: Sequence, is_match: Callable) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(items)), 2)
        if is_match(items[a], items[b])
    ]


def random_small_vocabulary_lines(rng: random.Random, count: int) -> list[str]:
    """Generate unrelated lines from a vocabulary so small that any two share some shingles."""
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(80)]
    return [" ".join(rng.sample(vocabulary, 20)) for _ in range(count)]
