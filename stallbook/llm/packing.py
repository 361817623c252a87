"""Sequence packing: concatenate document tokens and split them into fixed-length sequences.

The first pass tokenises each partition and records each document's offset within it. A prefix sum
of the partition totals then gives global offsets without sorting or shuffling any tokens.
"""

import os
import re
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stallbook.llm.batches import ColumnBatch, map_partitions
from stallbook.session import materialise

ID_BYTES = 4

# A full token id cache takes about 70 MB per Python worker.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32
# Capitalised or punctuated variants are only frequent enough to cache for short words.
_MAX_CACHED_VARIANT_LENGTH = 7
_PUNCTUATION = b"!#$%&*,.:;?"

# Synthetic text to detect if a tokenizer is sensitive to whitespace, case or trailing punctuation.
_PROBE_TEXT = " A  word's\tEnd,\n\nthen 12 MORE?! . \r\né. \x0b\x0cof; the#$%&*: ?! "


class Encoder(dict):
    """Encodes text as little-endian uint32 token ids, caching by word where possible.

    A tokenizer that ignores whitespace and case and splits off punctuation gives a word the same
    ids in any context. In that case each word is tokenised once and cached, which is several times
    faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT.encode()
        only_tags = all(re.fullmatch(r"<\S+>", token.content) for token in added_tokens)
        self.by_word = only_tags and self._from_words(probe) == self._tokenise(probe)

    def encode(self, text: bytes) -> bytes:
        return self._from_words(text) if self.by_word else self._tokenise(text)

    def __missing__(self, word: bytes) -> bytes:
        normalised = word.rstrip(_PUNCTUATION).lower()
        max_length = _MAX_CACHED_WORD_LENGTH
        if normalised != word and normalised.decode().isalpha():
            ids = self[normalised] + self[word[len(normalised) :]]
            max_length = _MAX_CACHED_VARIANT_LENGTH
        elif word.isalpha():
            # Lowercase ASCII words need no normalisation or pre-tokenisation.
            ids = _pack_token_ids(
                [token.id for token in self._tokenizer.model.tokenize(word.decode())]
            )
        else:
            ids = self._tokenise(word)
        if len(word) <= max_length and len(self) < _MAX_CACHED_WORDS:
            self[word] = ids
        return ids

    def _from_words(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _tokenise(self, text: bytes) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )


def resolve_tokenizer_path(filename: str) -> str:
    """Resolve ``filename`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Pack documents into training sequences, returning one row per document chunk.

    Each document is tokenised using a ``tokenizers`` JSON file, needed only on the driver, and
    terminated with ``eos_id``. A chunk has a ``doc_id``, its ``start`` in the document, its
    ``length``, the document's total ``doc_tokens``, a zero-based ``sequence_id``, its ``offset`` in
    the sequence, and its token ``ids`` as little-endian uint32 values. Documents are concatenated
    in the partition order of ``docs``, and every sequence except the last is full.

    Null or empty text yields only ``eos_id``. Long texts span as many sequences as needed. Every
    row is packed, including duplicates and rows with a null id. Empty input gives empty output.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text("utf-8"))
    )
    eos_bytes = _pack_token_ids([eos_id])

    def tokenise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        batch_offset = 0
        for batch in batches:
            texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
            ids = [encoder.value.encode(text) + eos_bytes for text in texts]
            token_counts = np.fromiter(map(len, ids), np.int64) // ID_BYTES
            yield {
                "doc_id": batch["doc_id"],
                "part": np.full(len(ids), TaskContext.get().partitionId()),
                "before": batch_offset + token_counts.cumsum() - token_counts,
                "doc_tokens": token_counts,
                "ids": ids,
            }
            batch_offset += token_counts.sum()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, part int, before long, doc_tokens long, ids binary"
    tokens = materialise(map_partitions(texts, tokenise_partition, schema))
    return _split_at_sequence_boundaries(_with_global_offsets(tokens), sequence_tokens)


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and chunk ``boundaries``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_tokens
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids,
            (padded_length * ID_BYTES).cast("int"),
            F.lit(_pack_token_ids([pad_id])),
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _with_global_offsets(tokens: DataFrame) -> DataFrame:
    """Add ``first``, each document's global token offset. Collects only one total per partition."""
    totals = dict(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets_csv = ",".join(map(str, accumulate(ordered_totals, initial=0)))
    partition_offsets = F.split(F.lit(offsets_csv), ",").cast("array<long>")
    return tokens.withColumn(
        "first", F.get(partition_offsets, "part") + F.col("before")
    )


def _split_at_sequence_boundaries(tokens: DataFrame, seq_len: int) -> DataFrame:
    sequence_ids = F.expr(
        f"sequence(first div {seq_len:d}, (first + doc_tokens - 1) div {seq_len:d})"
    )
    chunks = tokens.select("*", F.explode(sequence_ids).alias("sequence_id"))
    seq_start = F.col("sequence_id") * seq_len
    doc_start = F.col("first")
    chunk_start = F.greatest(doc_start, seq_start)
    offset_in_doc = chunk_start - doc_start
    length = F.least(doc_start + F.col("doc_tokens"), seq_start + seq_len) - chunk_start
    ids = F.substring(
        "ids",
        (offset_in_doc * ID_BYTES + 1).cast("int"),
        (length * ID_BYTES).cast("int"),
    )
    return chunks.select(
        "doc_id",
        offset_in_doc.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - seq_start).alias("offset"),
        ids.alias("ids"),
    )
