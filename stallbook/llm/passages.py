"""Split texts into passages and encode each as a fixed-length vector of frequency features."""

import unicodedata

import numpy as np
import pyarrow as pa

from stallbook.llm.text import (
    RaggedArray,
    code_points,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_true_runs,
    splitmix64,
    map_code_points,
)

PASSAGE_CHARACTERS = 400

_SPACE, _LINE_END, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(8)
_KINDS, _WORD_LENGTHS, _WORD_BUCKETS = 8, 13, 48

NUM_FEATURES = _KINDS**2 + _WORD_LENGTHS + _WORD_BUCKETS + 3


def encode_passages(texts: pa.Array) -> RaggedArray:
    """Return a vector of ``NUM_FEATURES`` values in [0, 1] for each passage of each text.

    Each text is split evenly into passages that cover it; an empty text has one passage. Features
    are the square roots of the relative frequencies of character class bigrams, word lengths, word
    hash buckets, consecutive word repeats and word repeats within the passage, and of the passage
    length as a fraction of ``PASSAGE_CHARACTERS``.
    """
    chars = code_points(texts)
    passage_counts = -(-chars.lengths // PASSAGE_CHARACTERS)
    offsets = lengths_to_offsets(passage_counts)
    text_ids = lengths_to_row_indices(passage_counts)
    index_in_text = np.arange(len(text_ids)) - offsets[text_ids]
    passage_lengths = (chars.lengths[text_ids] + index_in_text) // passage_counts[
        text_ids
    ]
    char_passage_ids = lengths_to_row_indices(passage_lengths)

    def histogram(
        passage_ids: np.ndarray, values: np.ndarray | int, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + values, minlength=len(passage_lengths) * num_bins
        )
        return counts.reshape(-1, num_bins)

    char_classes = map_code_points(chars.values, _classify_character, np.uint8)
    bigram_counts = histogram(
        char_passage_ids, np.roll(char_classes, 1) * _KINDS + char_classes, _KINDS**2
    )

    starts, ends = find_true_runs(char_classes > _LINE_END)
    word_hashes = _word_hashes(chars.values, starts, ends)
    word_passage_ids = char_passage_ids[starts]
    word_keys = word_passage_ids << 32 | word_hashes
    sorted_keys = np.sort(word_keys)
    word_histograms = [
        histogram(
            word_passage_ids,
            np.minimum(ends - starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        histogram(word_passage_ids, word_hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        histogram(word_passage_ids[1:][word_keys[1:] == word_keys[:-1]], 0, 1),
        histogram(word_passage_ids[1:][sorted_keys[1:] == sorted_keys[:-1]], 0, 1),
    ]
    features = [
        bigram_counts / passage_lengths[:, None],
        np.hstack(word_histograms) / np.maximum(histogram(word_passage_ids, 0, 1), 1),
        passage_lengths[:, None] / PASSAGE_CHARACTERS,
    ]
    return RaggedArray(np.sqrt(np.hstack(features), dtype=np.float32), offsets)


def _word_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash of each word from its first character and its character bigrams."""
    char_hashes = chars * np.uint32(0x9E3779B1)
    char_hashes ^= char_hashes >> 15
    prefix_sums = np.cumsum(
        char_hashes * (np.roll(char_hashes, 1) >> 3 | 1), dtype=np.uint32
    )
    word_sums = prefix_sums[ends - 1] - prefix_sums[starts] + char_hashes[starts]
    return (splitmix64(word_sums.astype(np.uint64)) >> 32).astype(np.int64)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character in ".?。":
        return _STOP
    return _PAUSE if character in ",;:'\"-()、，" else _SYMBOL
