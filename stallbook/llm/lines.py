"""Corpus-wide removal of exact and near-duplicate lines.

Each distinct line gets a MinHash signature of its character shingles, split into LSH bands. Lines
that share a band and enough of their other MinHash values are verified on their full shingle sets.
Union-find then groups similar lines into connected components.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stallbook.llm.batches import ColumnBatch, map_slices
from stallbook.llm.candidates import BLOCK_BYTES, find_verified_links
from stallbook.llm.corpus import join_document_results, document_key, unused_column_name
from stallbook.llm.screening import (
    FALSE_NEGATIVE_RATE,
    SIGNATURE_LENGTH,
    SIGNATURE_COLUMNS,
    prefilter_entries,
    pack_signatures,
)
from stallbook.llm.shingles import JaccardTest, character_shingles, minhashes
from stallbook.llm.text import lengths_to_offsets, lengths_to_row_indices, splitmix64
from stallbook.llm.union_find import find_components
from stallbook.operators.joins import broadcast_if_small
from stallbook.session import Materialise, materialise, scratch_tables

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching lines by the Jaccard similarity of their character shingles.

    ``characters`` is the shingle width and ``threshold`` the minimum similarity. A pair exactly at
    the threshold is found with probability ``recall``, more similar pairs with higher probability,
    and identical lines always. Raising ``band_minima`` (MinHash values per band) requires more
    bands but yields fewer false-positive candidates.

    Changing one character alters ``characters`` shingles. With the defaults, lines that differ in
    one interior character match at a length of 49 or more, provided their shingles are distinct.
    """

    characters: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    band_minima: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )

    @property
    def bands(self) -> list[str]:
        """Column names for the minimum number of bands that achieves the target recall."""
        band_miss_rate = 1 - self.threshold**self.band_minima
        num_bands = (
            math.ceil(math.log(1 - self.recall, band_miss_rate))
            if band_miss_rate
            else 1
        )
        return [f"band_{band}" for band in range(num_bands)]

    @property
    def spare_recall(self) -> float:
        """The margin above ``recall`` gained by rounding up the number of bands."""
        return (
            1 - self.recall - (1 - self.threshold**self.band_minima) ** len(self.bands)
        )

    def test(self, lines: pa.Array) -> JaccardTest:
        return JaccardTest(
            character_shingles(_normalise_lines(lines), self.characters), self.threshold
        )


def deduplicate_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate lines from ``text``; add ``n_lines``, ``n_removed`` and ``removed_lines``.

    Text is split on line feeds, and lines are compared lowercased with whitespace collapsed. Each
    connected component of matching lines, within or across documents, keeps only its first line in
    the document with the smallest id. ``removed_lines`` holds the zero-based indices of the others,
    and ``n_lines`` is the line count before removal.

    Blank lines are always kept. Null text stays null and has no lines; text that loses every line
    becomes empty. Lines and texts are never truncated. Null ids sort last. Rows with the same id
    but different text are separate documents, ordered by text hash, and duplicate rows get the same
    result. Empty input gives empty output. Other columns are preserved unless an output column has
    the same name.
    """
    texts = docs.select(document_key(), "text")
    with scratch_tables(docs.sparkSession) as store:
        duplicates = _find_duplicate_lines(store, texts, match, block_bytes)
        first_lines = duplicates.groupBy("component").agg(
            F.min(F.struct("document", "line")).alias("first")
        )
        removed = duplicates.join(
            first_lines.select("first.*"), ["document", "line"], "left_anti"
        )
        line_indices = F.sort_array(F.collect_set("line")).alias("removed_lines")
        removed = materialise(removed.groupBy("document").agg(line_indices))
    return _drop_marked_lines(join_document_results(docs, removed))


def _find_duplicate_lines(
    store: Materialise, texts: DataFrame, match: LineMatchConfig, block_bytes: int
) -> DataFrame:
    """Return ``document``, ``line`` and ``component`` for lines with an exact or near duplicate."""
    hash_fields = ", ".join(
        f"{name} long" for name in [*_DIGEST_COLUMNS, *match.bands, *SIGNATURE_COLUMNS]
    )
    schema = f"document {texts.dtypes[0][1]}, line int, {hash_fields}"
    lines = map_slices(texts, partial(_sketch_lines, match=match), schema)
    lines = store(lines.withColumn("id", F.monotonically_increasing_id()))
    min_aggs = [
        F.min(name).alias(name) for name in ["id", *match.bands, *SIGNATURE_COLUMNS]
    ]
    distinct_lines = store(
        lines.groupBy(*_DIGEST_COLUMNS).agg(F.count("*").alias("copies"), *min_aggs)
    )

    def fetch_texts(ids: DataFrame) -> DataFrame:
        line_refs = F.collect_list(F.struct("id", "line")).alias("wanted")
        requested = store(lines.join(ids, "id").groupBy("document").agg(line_refs))
        # Size the broadcast by id count, since the per-document lists total one entry per id.
        matched = texts.join(broadcast_if_small(requested, ids.count()), "document")
        matched = matched.withColumn("lines", F.split("text", "\n")).select(
            "lines", F.inline("wanted")
        )
        return matched.select("id", F.get("lines", "line").alias("text")).distinct()

    entries = distinct_lines.select("id", F.explode(F.array(*match.bands)).alias("key"))
    max_miss_rate = min(FALSE_NEGATIVE_RATE, match.spare_recall)
    entries = prefilter_entries(
        store, entries, distinct_lines, match.threshold, max_miss_rate
    )
    links = find_verified_links(store, entries, fetch_texts, match.test, block_bytes)
    components = distinct_lines.join(find_components(store, links), "id", "left")
    components = components.filter(
        (F.col("copies") > 1) | F.col("component").isNotNull()
    )
    components = components.select(
        *_DIGEST_COLUMNS, F.coalesce("component", "id").alias("component")
    )
    return store(
        lines.join(components, _DIGEST_COLUMNS).select("document", "line", "component")
    )


def _drop_marked_lines(docs: DataFrame) -> DataFrame:
    lines_col = unused_column_name(docs, "lines")
    lines = F.col(lines_col)
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    retained = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    deduplicated_text = F.array_join(
        F.transform(retained, lambda i: F.get(lines, i)), "\n"
    )
    output_columns = {
        "text": F.when(F.size(removed) > 0, deduplicated_text).otherwise(F.col("text")),
        "removed_lines": removed,
        "n_lines": F.zeroifnull(F.array_size(lines)),
        "n_removed": F.size(removed),
    }
    return (
        docs.withColumn(lines_col, F.split("text", "\n"))
        .withColumns(output_columns)
        .drop(lines_col)
    )


def _normalise_lines(lines: pa.Array) -> pa.Array:
    """Lowercase, trim and collapse whitespace, splitting only the few lines that need it."""
    lines = pc.utf8_trim_whitespace(pc.utf8_lower(lines))
    needs_collapse = pc.match_substring_regex(lines, r"  |[^ \PZ]|\p{Cc}")
    words = pc.utf8_split_whitespace(lines.filter(needs_collapse))
    return pc.replace_with_mask(
        lines, needs_collapse, pc.binary_join(words, pa.scalar(" ", lines.type))
    )


def _sketch_lines(batch: pa.RecordBatch, match: LineMatchConfig) -> ColumnBatch:
    lines_by_doc = pc.split_pattern(batch["text"].fill_null(""), "\n")
    line_counts = lines_by_doc.value_lengths().to_numpy()
    lines = _normalise_lines(lines_by_doc.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(lines))
    lines = lines.take(non_blank_indices)
    row_indices = lengths_to_row_indices(line_counts)[non_blank_indices]

    digests = b"".join(map(xxh3_128_digest, lines.cast(pa.binary()).to_pylist()))
    band_hashes = splitmix64(np.arange(len(match.bands), dtype=np.uint64))
    num_band_values = len(band_hashes) * match.band_minima
    signatures = minhashes(
        character_shingles(lines, match.characters),
        max(num_band_values, SIGNATURE_LENGTH),
    )
    for band_values in np.split(
        signatures[:, :num_band_values], match.band_minima, axis=1
    ):
        band_hashes = splitmix64(band_hashes + band_values)
    return {
        "document": batch["document"].take(row_indices),
        "line": non_blank_indices - lengths_to_offsets(line_counts)[row_indices],
        **dict(zip(_DIGEST_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T)),
        **dict(zip(match.bands, band_hashes.view(np.int64).T)),
        **pack_signatures(signatures),
    }
