"""Detect benchmark items in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A mask selects some words of a short span to hash, so the resulting seed tolerates substitutions of
the others. Matching seeds give a candidate alignment of an item and a document, which is verified
word by word. A seed shared by many items, as in a boilerplate instruction, aligns only the items
that also share a nearby rare word with the document. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    join_document_results,
    document_key,
    unused_column_name,
    word_hashes,
)
from stallbook.operators.joins import broadcast_if_small, lookup_join, sieve
from stallbook.session import materialise, scratch_tables


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed settings. An overlap needs ``matches`` equal words in ``window`` aligned words.

    The ``masks``, in which 0 ignores a word, must hit every overlap wherever its substitutions are.
    A seed with more than ``few_places`` occurrences in the benchmark is flagged as frequent
    (``crowded``), which does not affect results.
    """

    masks: Sequence[str] = ("11010111", "1110010011", "1110100011")
    window: int = 15
    matches: int = 12
    few_places: int = 8

    def __post_init__(self) -> None:
        seed_positions = [
            {start + position for position in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substitutions in combinations(
            range(self.window), self.window - self.matches
        ):
            if not any(seed.isdisjoint(substitutions) for seed in seed_positions):
                raise ValueError(
                    f"No mask survives substitutions at the words {substitutions}."
                )

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily = SeedFamily()
) -> DataFrame:
    """Add a ``contaminated`` flag and an ``overlaps`` array to every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits; case,
    punctuation and line breaks are ignored. Each overlap holds the ``item_id``, the zero-based
    ``first_word`` and ``last_word`` in the document, the number of ``matched_words`` in that range
    and the item's length, ``item_words``. An item with fewer words than an overlap requires must
    match in full. Items shorter than every mask, eight words by default, are too short to indicate
    contamination and never match.

    Null and empty texts have no overlaps, and long texts are not truncated. Ids may be null or
    duplicated on either side; duplicate items count once, and duplicate documents get the same
    result. An empty benchmark flags no documents, and empty input gives empty output. Existing
    columns are preserved unless an output column has the same name.
    """
    overlap = F.struct(
        "first_word", "last_word", "item_id", "matched_words", "item_words"
    )
    overlaps_agg = F.sort_array(F.collect_list(overlap)).alias("overlaps")
    marked = join_document_results(
        docs,
        _find_overlaps(docs, benchmark, seeds).groupBy("document").agg(overlaps_agg),
    )
    marked = marked.withColumn("contaminated", F.col("overlaps").isNotNull())
    return marked.withColumn("overlaps", F.coalesce("overlaps", F.array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    key_col = unused_column_name(docs, "own")
    flagged_keys = _find_overlaps(docs, benchmark, seeds).select(
        F.col("document").alias(key_col)
    )
    flagged_keys = broadcast_if_small(flagged_keys, flagged_keys.count())
    return (
        docs.withColumn(key_col, document_key())
        .join(flagged_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    texts = docs.select(document_key(), "text")
    words = word_hashes(F.lower("text")).alias("words")
    with scratch_tables(docs.sparkSession) as store:
        items = benchmark.select("item_id", words).distinct()
        items = store(items.withColumn("item", F.monotonically_increasing_id()))
        item_seeds = _with_seeds(items, family).filter("fits").groupBy("seed")
        item_seeds = store(
            item_seeds.agg((F.count("*") > family.few_places).alias("crowded"))
        )
        item_seeds = broadcast_if_small(item_seeds, item_seeds.count())
        index = store(
            _build_seed_index(
                items.join(_find_seed_hits(items, "item", item_seeds, family), "item"),
                family,
            )
        )
        hits = store(
            _find_seed_hits(
                texts.select("document", words), "document", item_seeds, family
            )
        )

        candidates = sieve(texts, hits, ["document"], hits.count()).dropDuplicates(
            ["document"]
        )
        candidates = store(candidates.join(hits, "document"))
        alignments = _find_alignments(
            candidates.select("document", words, "hits"), index, family
        )
        candidates = candidates.join(alignments, "document").select(
            "document", words, "alignments"
        )
        return materialise(
            _verified(_extract_aligned_words(candidates).join(items, "item"), family)
        )


def _with_seeds(rows: DataFrame, family: SeedFamily) -> DataFrame:
    """Explode ``words`` into a ``seed`` per mask and position; ``fits`` marks in-bounds seeds."""
    position = F.col("place")

    def hash_seed(mask_id: int, mask: str) -> Column:
        return F.xxhash64(
            F.lit(mask_id),
            *(F.get("words", position + n) for n in _mask_positions(mask)),
        )

    seeds = F.array(
        *(hash_seed(mask_id, mask) for mask_id, mask in enumerate(family.masks))
    )
    mask_lengths = F.lit([len(mask) for mask in family.masks])
    # A non-outer explode would make Spark tokenise each text again just to check for empty arrays.
    rows = rows.select("*", F.posexplode_outer("words").alias("place", "word"))
    rows = rows.select("*", F.posexplode(seeds).alias("mask", "seed"))
    return rows.withColumn(
        "fits", position + F.get(mask_lengths, "mask") <= F.size("words")
    )


def _find_seed_hits(
    rows: DataFrame, id_col: str, item_seeds: DataFrame, family: SeedFamily
) -> DataFrame:
    """Collect ``hits`` on ``item_seeds`` by ``id_col``, at most one per mask and word position."""
    hits_agg = F.collect_set(F.struct("place", "seed", "crowded")).alias("hits")
    return (
        _with_seeds(rows, family).join(item_seeds, "seed").groupBy(id_col).agg(hits_agg)
    )


def _keys(rows: DataFrame, id_col: str, family: SeedFamily) -> DataFrame:
    """Build a join ``key`` per hit. Frequent seeds get one per nearby word, at position ``at``."""
    offsets = F.when(F.col("crowded"), F.lit(list(range(-family.reach, family.window))))
    hits = rows.select(id_col, "words", F.inline("hits"))
    hits = hits.select("*", F.explode_outer(offsets).alias("offset"))
    context_pos = F.col("place") + F.col("offset")
    size = F.size("words")
    key = F.xxhash64("seed", "offset", F.get("words", context_pos)).alias("key")
    hits = hits.filter(context_pos.isNull() | context_pos.between(0, size - 1))
    return hits.select(
        id_col, "place", "seed", key, context_pos.alias("at"), size.alias("size")
    )


def _build_seed_index(items: DataFrame, family: SeedFamily) -> DataFrame:
    """Build an inverted index from ``key`` to ``item``, ``item_place`` and ``item_words``.

    If an overlap allows three mismatches per window, at least one of any four words must match. A
    frequent seed therefore needs keys only for the four words per window that co-occur with it in
    the fewest items.
    """
    keys = _keys(items, "item", family)
    position = F.col("place")
    size = F.col("size")
    context_keys = keys.filter(F.col("at").isNotNull())
    context_keys = lookup_join(
        context_keys, context_keys.groupBy("key").count(), ["key"]
    )
    min_start = F.greatest(position - family.reach, F.lit(0))
    max_start = F.least(position, F.greatest(size - family.window, F.lit(0)))
    windows = context_keys.select(
        "*", F.explode(F.sequence(min_start, max_start)).alias("start")
    )
    windows = windows.filter(
        (F.col("at") - F.col("start")).between(0, family.window - 1)
    )
    by_rarity = Window.partitionBy("item", "place", "seed", "start").orderBy(
        "count", "at"
    )
    max_mismatches = F.least(size, F.lit(family.window)) - F.least(
        size, F.lit(family.matches)
    )
    ranked = windows.withColumn("rank", F.row_number().over(by_rarity))

    index_cols = "key", "item", position.alias("item_place"), size.alias("item_words")
    rarest_keys = (
        ranked.filter(F.col("rank") <= max_mismatches + 1)
        .select(*index_cols)
        .distinct()
    )
    return keys.filter(F.col("at").isNull()).select(*index_cols).union(rarest_keys)


def _find_alignments(
    candidates: DataFrame, index: DataFrame, family: SeedFamily
) -> DataFrame:
    """Collect ``alignments`` per ``document``: each item that shares a key, with its ``shift``."""
    matched = _keys(candidates, "document", family).join(
        broadcast_if_small(index, index.count()), "key"
    )
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    alignments_agg = F.collect_set(F.struct("item", "item_words", shift)).alias(
        "alignments"
    )
    return matched.groupBy("document").agg(alignments_agg)


def _extract_aligned_words(candidates: DataFrame) -> DataFrame:
    """Slice each alignment's document words into ``around``, starting at position ``origin``."""
    aligned = candidates.select("document", "words", F.inline("alignments"))
    start = F.greatest("shift", F.lit(0))
    span = F.slice("words", start + 1, F.col("item_words")).alias("around")
    return aligned.select(
        "document", "item", "item_words", "shift", start.alias("origin"), span
    )


def _verified(aligned: DataFrame, family: SeedFamily) -> DataFrame:
    """Verify alignments. An overlap starts at a matching word if enough follow in the window."""
    positions = F.sequence("origin", F.col("origin") + F.size("around") - 1)
    match_positions = F.filter(
        positions,
        lambda pos: F.get("around", pos - F.col("origin"))
        == F.get("words", pos - F.col("shift")),
    )
    # A generator makes Spark evaluate the array once instead of once per element.
    aligned = aligned.select("*", F.explode(F.array(match_positions)).alias("equal"))
    remaining_matches = F.least("item_words", F.lit(family.matches)) - 1
    start_indices = F.transform(
        "equal",
        lambda pos, i: F.when(
            F.get("equal", i + remaining_matches) - pos < family.window, i
        ),
    )
    first = F.array_min(start_indices)
    last = F.array_max(start_indices) + remaining_matches
    return aligned.filter(first.isNotNull()).select(
        "document",
        "item_id",
        F.get("equal", first).alias("first_word"),
        F.get("equal", last).alias("last_word"),
        (last - first + 1).alias("matched_words"),
        "item_words",
    )
