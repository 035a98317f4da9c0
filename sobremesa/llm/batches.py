"""Vectorized text processing on executors: convert Arrow batches to flat arrays of bytes or word hashes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACE_BYTE = ord(" ")

_NORMALIZE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    string.ascii_lowercase.encode().ljust(32),
)
_ALPHA_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE_BYTE for byte in range(256)
)
_ALNUM_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE_BYTE for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> Ragged:
        return cls.of_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.zeros(len(self), weights.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        return totals

    def where(self, mask: np.ndarray) -> Ragged:
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> Ragged:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def closed_by(self, value: int) -> Ragged:
        """Append ``value`` to every row."""
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def distinct(self) -> Ragged:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first_occurrence[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    values = np.repeat(
        starts + lengths - np.cumsum(lengths, dtype=lengths.dtype), lengths
    )
    values += np.arange(len(values), dtype=values.dtype)
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes`` bytes of ``text`` to bound task memory."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // chunk_bytes
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, stop in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def _translate_bytes(texts: pa.Array, table: bytes) -> Ragged:
    """Append a space to each text and translate its UTF-8 bytes using ``table``."""
    joined = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""]).translate(
        table
    )
    return Ragged.of_lengths(
        np.frombuffer(joined, np.uint8), pc.binary_length(texts).to_numpy() + 1
    )


def to_normalized_bytes(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, replace ASCII whitespace with spaces, and append a space to each text."""
    return _translate_bytes(texts, _NORMALIZE_TABLE)


def to_letter_bytes(texts: pa.Array, *, digits: bool) -> Ragged:
    """Lowercase each text, replace punctuation (and digits, unless ``digits`` is set) with spaces, and append a space."""
    text_bytes = _translate_bytes(
        pc.utf8_lower(texts), _ALNUM_TABLE if digits else _ALPHA_TABLE
    )
    data = text_bytes.values.copy()
    # These UTF-8 lead bytes cover U+0080 to U+00BF and U+2000 to U+2FFF: spaces, quotes, dashes and symbols.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = SPACE_BYTE
    return Ragged(data, text_bytes.offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_words(text: Ragged) -> Ragged:
    """Compute a signed 64-bit hash of each space-delimited word."""
    bounds = np.flatnonzero(np.diff(text.values != SPACE_BYTE, prepend=False))
    starts = bounds[::2].copy()
    lengths = bounds[1::2] - bounds[::2]
    windows = sliding_uint64(text.values)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.astype(np.uint64) * _GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, num_extra_blocks)
    block_offsets = 8 * concat_ranges(1, num_extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
    )
    return Ragged(hashes.view(np.int64), np.searchsorted(starts, text.offsets))
