"""Vectorised text processing on flat character and word arrays. Null text is treated as empty."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Words:
    """Lowercased word tokens (runs of letters) for each text, with their character spans."""

    flat: pa.StringArray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text, with a newline appended."""
    strings = texts.fill_null("").to_pylist()
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return RaggedArray(
        codes, lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
    )


def map_code_points(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over all characters, calling it once per distinct code point."""
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup.take(codes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def tokenise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words on any character that is not a letter or combining mark."""
    chars = code_points(texts)
    letters = map_code_points(chars.values, _letter_or_space, np.uint32)
    starts, ends = find_true_runs(letters != _SPACE)
    normalised = pa.array([letters.astype("<u4").tobytes().decode("utf-32-le").strip()])
    tokens = pc.ascii_split_whitespace(normalised).flatten().slice(0, len(starts))
    offsets = np.searchsorted(starts, chars.offsets)
    text_starts = np.repeat(chars.offsets[:-1], np.diff(offsets))
    return Words(tokens, offsets, starts - text_starts, ends - text_starts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit ``values``."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _letter_or_space(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
