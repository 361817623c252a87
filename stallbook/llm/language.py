"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from a reference text (``specimen``). A document is split
into phrases, each the longest match in the reference text plus the first mismatching byte. Encoding
a phrase costs log2 of the reference length in bits, so phrases per byte estimate the cross-entropy
with the language.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import ColumnBatch, map_slices, with_text_columns
from stallbook.llm.corpus import oversampling_fraction, is_sampled
from stallbook.llm.text import tokenise_words, lengths_to_offsets
from stallbook.operators.ordered import top_k

UNDETERMINED = "und"

# An automaton has fewer than two states per byte, so up to this length a state id fits in 16 bits.
REFERENCE_TEXT_BYTES = 32_768
MOST_LANGUAGES = 256

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 4096
_INTERLEAVE_CHUNK_BYTES = 128

# Parsing is vectorised over segments of this length, so long texts need no extra iterations.
_SEGMENT_BYTES = 256
# Pads the last segment of a text. This byte never occurs in UTF-8.
_PADDING_BYTE = b"\xff"
# Upper bound on the entropy per byte of letters within one script, for any language.
_BASELINE_BITS_PER_BYTE = 6.0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts the substrings of a reference text. A missing transition resets to state 0."""

    columns: np.ndarray
    transitions: np.ndarray
    specimen_bytes: int

    @classmethod
    def of(cls, specimen: bytes) -> "SuffixAutomaton":
        """Build the automaton one byte at a time, in linear time (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for byte in specimen:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]

        alphabet = list(transitions[0])
        columns = np.full(256, len(alphabet), np.uint8)
        columns[alphabet] = range(len(alphabet))
        table = np.zeros(
            (len(transitions), len(alphabet) + 1), np.min_scalar_type(len(transitions))
        )
        sources = np.repeat(
            np.arange(len(transitions)), [len(edges) for edges in transitions]
        )
        targets = list(chain.from_iterable(edges.values() for edges in transitions))
        table[sources, columns[list(chain.from_iterable(transitions))]] = targets
        return cls(columns, table, len(specimen))

    def breaks(self, steps: np.ndarray) -> np.ndarray:
        """Count the phrase boundaries, where a longest match ends, in each column of bytes."""
        table = self.transitions.ravel()
        width = np.int64(self.transitions.shape[1])
        states = np.zeros((len(steps) + 1, steps.shape[1]), table.dtype)
        for step, symbols in enumerate(self.columns.take(steps)):
            states[step + 1] = table.take(states[step] * width + symbols)
        return (states[1:] == 0).sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """The fitted languages in alphabetical order, each with its automaton."""

    languages: Sequence[str]
    automata: Sequence[SuffixAutomaton]

    def predict(self, texts: pa.Array) -> ColumnBatch:
        has_letters = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        is_scorable = has_letters.to_numpy(zero_copy_only=False) & bool(self.languages)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores, entropies = np.zeros((2, len(texts)))
        if is_scorable.any():
            normalised = _normalise_texts(texts.filter(is_scorable))
            bits = self.bits_per_byte(normalised)
            languages[is_scorable] = np.array(self.languages, object)[
                bits.argmin(axis=0)
            ]
            entropies[is_scorable] = bits.min(axis=0)
            scores[is_scorable] = _confidence(
                bits, np.fromiter(map(len, normalised), np.int64)
            )
        entropies = pa.array(entropies, mask=~is_scorable)
        return {"lang_pred": languages, "score": scores, "bits_per_byte": entropies}

    def bits_per_byte(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's cross-entropy, one row per language. A segment adds half a phrase."""
        sizes = np.fromiter(map(len, texts), np.int64)
        n_segments = -(-sizes // _SEGMENT_BYTES)
        padded = b"".join(
            t.ljust(n * _SEGMENT_BYTES, _PADDING_BYTE)
            for t, n in zip(texts, n_segments)
        )
        steps = np.frombuffer(padded, np.uint8).reshape(-1, _SEGMENT_BYTES).T.copy()
        offsets = lengths_to_offsets(n_segments)[:-1]
        pad_lengths = n_segments * _SEGMENT_BYTES - sizes
        breaks = np.array(
            [np.add.reduceat(a.breaks(steps), offsets) for a in self.automata]
        )
        phrase_bits = np.log2(
            [[256 + automaton.specimen_bytes] for automaton in self.automata]
        )
        return (breaks - pad_lengths + n_segments / 2) * phrase_bits / sizes


def fit_languages(
    docs: DataFrame,
    sample_documents: int = 256,
    specimen_bytes: int = REFERENCE_TEXT_BYTES,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from at most ``sample_documents`` rows per language.

    Each row contributes an excerpt of up to 4,096 characters, starting at a hash-derived offset
    anywhere in its text. Excerpts are interleaved in 128-byte chunks into a reference text of up to
    ``specimen_bytes``, so by default each document in a full sample contributes about one chunk.
    Rows with a null language or no letters are ignored; if none remain, the model has no languages.
    """
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    sample_hash = F.xxhash64("doc_id", "text")
    valid_docs = valid_docs.filter(
        is_sampled(
            sample_hash,
            _sampling_fractions(valid_docs, sample_documents)[F.col("lang")],
        )
    )
    excerpts = valid_docs.select(
        "lang", sample_hash.alias("draw"), _sample_excerpt().alias("text")
    )
    excerpts = top_k(excerpts, ["lang"], ["draw"], sample_documents, "turn")
    ordered_texts = F.sort_array(F.collect_list(F.struct("turn", "text")))["text"]
    excerpts = excerpts.groupBy("lang").agg(
        F.array_distinct(ordered_texts).alias("texts")
    )

    def build_references(batch: pa.RecordBatch) -> ColumnBatch:
        references = [
            _build_reference_text(texts.values)[:specimen_bytes]
            for texts in batch["texts"]
        ]
        return {"lang": batch["lang"], "specimen": references}

    reference_rows = sorted(
        map_slices(excerpts, build_references, "lang string, specimen binary").collect()
    )
    automata = [SuffixAutomaton.of(row.specimen) for row in reference_rows]
    return LanguageModel([row.lang for row in reference_rows], automata)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1 and ``bits_per_byte`` to every row.

    Predicts the language with the lowest cross-entropy over the letters of the whole text, breaking
    ties alphabetically. The score is near 0 for a script that none of the fitted languages uses.

    A text that is null or has no letters gets ``und``, score 0 and null ``bits_per_byte``, as does
    every text if the model has no languages. Predictions depend only on the text, so ids may be
    null or duplicated. Empty input gives empty output. Existing columns are preserved unless an
    output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_text_columns(
        docs, lambda texts: broadcast_model.value.predict(texts), schema
    )


def _sampling_fractions(docs: DataFrame, sample_size: int) -> Column:
    """Map each language to the oversampling fraction for ``sample_size`` of its documents."""
    counts = docs.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"There are more than {MOST_LANGUAGES} values of lang.")
    entries = (
        F.lit(value)
        for lang, n in counts
        for value in (lang, oversampling_fraction(sample_size, n))
    )
    return F.create_map(*entries).cast("map<string, double>")


def _sample_excerpt() -> Column:
    """Extract an excerpt from a hash-derived offset in ``text``, wrapping around at the end.

    Identical texts give identical excerpts. A text that fits in one interleave chunk is kept whole.
    """
    hash_offset = F.pmod(F.xxhash64("text", F.lit("excerpt")), F.length("text")).cast(
        "int"
    )
    offset = F.when(
        F.octet_length("text") > _INTERLEAVE_CHUNK_BYTES, hash_offset
    ).otherwise(0)
    excerpt = F.substring("text", offset + 1, _EXCERPT_CHARACTERS)
    wraparound = F.left(
        "text", F.least(offset, _EXCERPT_CHARACTERS - F.length(excerpt))
    )
    return F.concat_ws(" ", excerpt, wraparound)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Join each text's words with single spaces, and add a leading and a trailing space."""
    words = tokenise_words(texts)
    joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, words.flat), " ")
    return [b" %b " % text for text in joined.cast(pa.binary()).to_pylist()]


def _build_reference_text(excerpts: pa.Array) -> bytes:
    chunks = [
        [
            text[start : start + _INTERLEAVE_CHUNK_BYTES]
            for start in range(0, len(text), _INTERLEAVE_CHUNK_BYTES)
        ]
        for text in _normalise_texts(excerpts)
    ]
    return b"".join(
        dict.fromkeys(chain.from_iterable(zip_longest(*chunks, fillvalue=b"")))
    )


def _confidence(bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the top language's softmax weight over all languages and a no-language baseline.

    The error of an entropy estimate decreases with the square root of the text length.
    """
    candidate_bits = np.vstack([bits, np.full(len(sizes), _BASELINE_BITS_PER_BYTE)])
    logits = (bits.min(axis=0) - candidate_bits) * np.sqrt(sizes)
    return np.exp2(-np.logaddexp2.reduce(logits, axis=0))
