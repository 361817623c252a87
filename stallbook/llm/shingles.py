"""64-bit shingle hashing, MinHash signatures and exact Jaccard similarity checks."""

from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stallbook.llm.text import (
    RaggedArray,
    code_points,
    lengths_to_offsets,
    lengths_to_row_indices,
    splitmix64,
)

# Odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Number of hashes per chunk, small enough to stay in the CPU cache across successive operations.
_CACHED_HASHES = 1 << 16


def word_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each window of ``width`` words, splitting on ASCII whitespace and lowercasing A-Z.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    tokenised = [
        text.lower().split()
        for text in texts.fill_null("").cast(pa.binary()).to_pylist()
    ]
    for words in filter(None, tokenised):
        words.extend([b""] * (width - len(words)))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(tokenised)), np.uint64
    )
    return _hash_windows(
        hashes, np.fromiter(map(len, tokenised), np.int64), width, gap=0
    )


def character_shingles(lines: pa.Array, width: int) -> RaggedArray:
    """Hash each window of ``width`` characters. A shorter line produces one shingle."""
    chars = code_points(pc.utf8_rpad(lines, width, "\n"))
    return _hash_windows(chars.values, chars.lengths, width, gap=1)


def minhashes(shingles: RaggedArray, num_permutations: int) -> np.ndarray:
    """Compute one 32-bit MinHash per text and permutation. Texts without shingles get zeros."""
    multipliers = (
        splitmix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    hashes = shingles.values.astype(np.uint32) | 1
    offsets = shingles.offsets
    nonempty_rows = np.flatnonzero(shingles.lengths)
    minima = np.zeros((len(shingles), num_permutations), np.uint32)
    split_points = np.flatnonzero(np.diff(offsets[nonempty_rows] // _CACHED_HASHES)) + 1
    for rows in filter(len, np.split(nonempty_rows, split_points)):
        chunk_start = offsets[rows[0]]
        chunk, starts = (
            hashes[chunk_start : offsets[rows[-1] + 1]],
            offsets[rows] - chunk_start,
        )
        minima[rows] = np.transpose(
            [np.minimum.reduceat(chunk * m, starts) for m in multipliers]
        )
    return minima


class JaccardTest:
    """Exact check that full shingle sets meet a Jaccard ``threshold``, using integer arithmetic."""

    def __init__(self, shingles: RaggedArray, threshold: float) -> None:
        encoded = pa.array(shingles.values).dictionary_encode()
        entries = np.sort(
            lengths_to_row_indices(shingles.lengths) << 32 | encoded.indices.to_numpy()
        )
        entries = entries[np.diff(entries, prepend=-1) != 0]
        self._sizes = np.bincount(entries >> 32, minlength=len(shingles))
        sets = RaggedArray(entries & 0xFFFFFFFF, lengths_to_offsets(self._sizes))
        self._sets = [sets[row] for row in range(len(sets))]
        self._hashes = encoded.dictionary.to_numpy().view(np.int64)
        self._marked = np.zeros(len(self._hashes), bool)
        is_shared = np.bincount(sets.values)[sets.values] > 1
        self._sharable = np.bincount(entries[is_shared] >> 32, minlength=len(shingles))
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that are similar to ``row``. All sets must be non-empty."""
        if len(candidates) > 1:
            max_overlap = np.minimum(self._sharable[row], self._sharable[candidates])
            max_overlap[candidates == row] = self._sizes[row]
            candidates = self._reaching(row, candidates, max_overlap)
        if not len(candidates):
            return candidates
        sizes = self._sizes[candidates]
        self._marked[self._sets[row]] = True
        is_shared = self._marked[
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        ]
        self._marked[self._sets[row]] = False
        overlap = np.add.reduceat(is_shared, sizes.cumsum() - sizes, dtype=np.int64)
        return self._reaching(row, candidates, overlap)

    def _reaching(
        self, row: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[row] + self._sizes[candidates] - overlap
        return candidates[self._whole * overlap >= self._part * union_sizes]

    def spare_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return upper bounds on how many of each set's shingles a similar set can be missing.

        The first bound holds for any similar set, the second for one of equal or greater size.
        """
        slack = self._sizes * (self._whole - self._part)
        return slack // self._whole, slack // (self._whole + self._part)

    def uncommon_shingles(
        self, sample_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and hash of each shingle found in fewer than two ``sample_mask`` rows."""
        rows = lengths_to_row_indices(self._sizes)
        shingles = np.concatenate(self._sets)
        is_rare = (
            np.bincount(shingles[sample_mask[rows]], minlength=len(self._hashes))[
                shingles
            ]
            < 2
        )
        return rows[is_rare], self._hashes[shingles[is_rare]]


def _hash_windows(
    symbols: np.ndarray, lengths: np.ndarray, width: int, gap: int
) -> RaggedArray:
    """Hash the sliding windows within each row, excluding its ``gap`` trailing separators."""
    num_windows = max(len(symbols) - width + 1, 0)
    hashes = np.empty(num_windows, np.uint64)
    for start in range(0, num_windows, _CACHED_HASHES):
        chunk = symbols[start : start + _CACHED_HASHES + width - 1].astype(np.uint64)
        span = 1
        while span < width:
            # Combine two windows into one of up to twice the span. The last step may overlap them.
            shift = min(span, width - span)
            combined = chunk[:-shift] * pow(_HASH_MULTIPLIER, span, 2**64)
            combined += chunk[shift:]
            chunk, span = combined, span + shift
        hashes[start : start + _CACHED_HASHES] = splitmix64(chunk)
    windows_per_row = np.maximum(lengths - gap - width + 1, 0)
    run_lengths = np.column_stack([windows_per_row, lengths - windows_per_row]).ravel()
    is_valid = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    return RaggedArray(
        hashes[is_valid[:num_windows]], lengths_to_offsets(windows_per_row)
    )
