"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

A signature is 128 MinHash values reduced to 8 bits each (Li and König, 2010), and the Hamming
distance is the number of positions at which two signatures differ. Signatures are split into
chunks. By the pigeonhole principle, a pair whose distance is less than twice the chunk count has a
chunk with at most one mismatch (Norouzi, Punjani and Fleet, 2012). Each chunk is indexed once per
position with that position masked out, so all pairs within that radius share a join key.

Most pairs beyond the radius also share a key and remain candidates. Chunks are as long as possible
while keeping the false-negative rate for a pair exactly at the threshold below one in a million.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stallbook.llm.batches import ColumnBatch, map_slices
from stallbook.llm.candidates import BLOCK_BYTES, find_verified_links
from stallbook.llm.corpus import join_document_results, document_key, unused_column_name
from stallbook.llm.shingles import JaccardTest, minhashes, word_shingles
from stallbook.llm.text import RaggedArray, splitmix64
from stallbook.llm.union_find import find_components
from stallbook.operators.joins import broadcast_if_small, lookup_join, sieve
from stallbook.session import materialise, scratch_tables, get_shuffle_partitions

NUM_PERMUTATIONS = 128
FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class HammingIndex:
    """The index's chunk length and the maximum Hamming distance at which pairs are verified."""

    chunk_places: int
    farthest: int

    @classmethod
    def for_threshold(cls, threshold: float) -> "HammingIndex":
        if not 0.3 <= threshold <= 1:
            raise ValueError("The threshold must be between 0.3 and 1.")

        def binomial_tail(length: int, max_mismatches: int) -> float:
            return sum(
                math.comb(length, n) * (1 - threshold) ** n * threshold ** (length - n)
                for n in range(max_mismatches + 1, length + 1)
            )

        chunk_lengths = [
            n
            for n in range(2, 17)
            if binomial_tail(n, 1) ** (NUM_PERMUTATIONS // n) <= FALSE_NEGATIVE_RATE / 2
        ]
        max_distance = next(
            n
            for n in range(NUM_PERMUTATIONS + 1)
            if binomial_tail(NUM_PERMUTATIONS, n) <= FALSE_NEGATIVE_RATE / 2
        )
        return cls(max(chunk_lengths), max_distance)

    @property
    def chunks(self) -> int:
        return NUM_PERMUTATIONS // self.chunk_places

    @property
    def radius(self) -> int:
        """The Hamming distance within which two signatures are guaranteed to share a key."""
        return 2 * self.chunks - 1

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``signature`` into (``id``, ``key``) rows, one per masked chunk position."""
        positions = F.sequence(F.lit(0), F.lit(self.chunks * self.chunk_places - 1))
        # Set the partition count explicitly: the input is small, but the exploded output is large.
        repartitioned = signatures.repartition(
            get_shuffle_partitions(signatures.sparkSession), "id"
        )
        ordered = repartitioned.sortWithinPartitions("id")
        exploded = ordered.select(
            "id", "signature", F.explode(positions).alias("place")
        )
        position = F.col("place")
        offset_in_chunk = position % self.chunk_places
        prefix = F.substring(
            "signature", position - offset_in_chunk + 1, offset_in_chunk
        )
        suffix = F.substring(
            "signature", position + 2, self.chunk_places - offset_in_chunk - 1
        )
        return exploded.select("id", F.xxhash64(position, prefix, suffix).alias("key"))


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row of ``docs``.

    Documents are linked if their full word shingle sets have a Jaccard similarity of at least
    ``threshold``. In each connected component, the document with the smallest id is kept, and its
    id becomes the ``component_id``.

    Text that is null or has no words has no shingles and is never linked. Texts are never
    truncated. Null ids sort last. Rows with the same id but different text are separate documents,
    ordered by text hash, and duplicate rows get the same result. Empty input gives empty output.
    Existing columns are preserved unless an output column has the same name.
    """
    return join_document_results(
        docs,
        _find_duplicate_components(docs, shingle_words, threshold, block_bytes).drop(
            "n_rows"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one unmodified row for each document that ``mark_near_duplicates`` marks as kept.

    Only duplicated rows are aggregated. The rest need just an anti join against the excluded keys.
    """
    key_col = unused_column_name(docs, "own")
    keyed = docs.withColumn(key_col, document_key())
    components = _find_duplicate_components(docs, shingle_words, threshold, block_bytes)

    def select_keys(condition: Column) -> DataFrame:
        keys = components.filter(condition).select(F.col("document").alias(key_col))
        return broadcast_if_small(keys, keys.count())

    is_kept = F.col("kept")
    is_duplicated = F.col("n_rows") > 1
    unique_rows = keyed.join(
        select_keys(~is_kept | is_duplicated), key_col, "left_anti"
    )
    deduplicated_rows = keyed.join(
        select_keys(is_kept & is_duplicated), key_col, "left_semi"
    ).dropDuplicates([key_col])
    return unique_rows.union(deduplicated_rows).drop(key_col)


def compute_signatures(shingles: RaggedArray) -> np.ndarray:
    """Return a b-bit MinHash signature of ``NUM_PERMUTATIONS`` bytes for each text."""
    return splitmix64(minhashes(shingles, NUM_PERMUTATIONS).astype(np.uint64)).astype(
        np.uint8
    )


def _find_duplicate_components(
    docs: DataFrame, width: int, threshold: float, block_bytes: int
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Identical shingle sets are deduplicated first, so exact copies are indexed only once.
    """
    index = HammingIndex.for_threshold(threshold)
    texts = docs.select(document_key(), "text")
    schema = f"document {texts.dtypes[0][1]}, n_shingles long, digest binary, signature binary"
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(
            map_slices(texts, partial(_sketch_documents, width=width), schema)
        )
        distinct_sets = sketches.filter(F.col("n_shingles") > 0).groupBy(
            "digest", "signature"
        )
        distinct_sets = distinct_sets.agg(F.min("document").alias("document"))
        distinct_sets = store(
            distinct_sets.withColumn("id", F.monotonically_increasing_id())
        )

        def fetch_texts(ids: DataFrame) -> DataFrame:
            requested = store(distinct_sets.join(ids, "id").select("id", "document"))
            matched = sieve(
                texts, requested, ["document"], requested.count()
            ).dropDuplicates(["document"])
            return matched.join(requested, "document").select("id", "text")

        similarity_test = partial(
            _PrefilteredJaccardTest, width=width, threshold=threshold, index=index
        )
        links = find_verified_links(
            store,
            index.entries(distinct_sets),
            fetch_texts,
            similarity_test,
            block_bytes,
        )
        components = distinct_sets.join(find_components(store, links), "id", "left")
        component = F.coalesce("component", "id").alias("component")
        components = store(components.select("digest", "document", component))
        canonical_docs = components.groupBy("component").agg(
            F.min("document").alias("keeper")
        )
        canonical_docs = lookup_join(components, canonical_docs, ["component"]).select(
            "digest", "keeper"
        )

        canonical_key = F.coalesce("keeper", "document")
        results = sketches.groupBy("document", "n_shingles", "digest")
        results = results.agg(F.count("*").alias("n_rows")).join(
            canonical_docs, "digest", "left"
        )
        return materialise(
            results.select(
                "document",
                "n_rows",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == F.col("document")).alias("kept"),
            )
        )


def _sketch_documents(batch: pa.RecordBatch, width: int) -> ColumnBatch:
    shingles = word_shingles(batch["text"], width)
    sorted_shingles = [np.sort(shingles[row]) for row in range(len(shingles))]
    shingle_sets = [
        np.append(row[:1], row[1:][row[1:] != row[:-1]]) for row in sorted_shingles
    ]
    return {
        "document": batch["document"],
        "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
        "digest": [
            xxh3_128_digest(shingle_set.tobytes()) for shingle_set in shingle_sets
        ],
        "signature": [row.tobytes() for row in compute_signatures(shingles)],
    }


class _PrefilteredJaccardTest(JaccardTest):
    """Exact Jaccard test that first filters candidates by signature Hamming distance."""

    def __init__(
        self, texts: pa.Array, width: int, threshold: float, index: HammingIndex
    ) -> None:
        shingles = word_shingles(texts, width)
        super().__init__(shingles, threshold)
        self._signatures = compute_signatures(shingles)
        self._farthest = index.farthest

    def __call__(self, query: int, candidates: np.ndarray) -> np.ndarray:
        distances = (self._signatures[candidates] != self._signatures[query]).sum(
            axis=1, dtype=np.uint8
        )
        return super().__call__(query, candidates[distances <= self._farthest])
