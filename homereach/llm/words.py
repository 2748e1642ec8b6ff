"""Vectorized word operations on batches of texts, backed by flat NumPy arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_SHORT_BYTES = 15
_LOW_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> "Ragged":
        """Split flat values into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        """Build a ragged array from one or more row arrays."""
        return cls.of_sizes(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def of_bytes(
        cls, column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> "Ragged":
        """View a string or binary column without nulls as ``dtype``, without copying its data."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:stop] for start, stop in pairwise(self.bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value ``weights`` within each row."""
        return np.bincount(self.owners, weights, len(self))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.bounds[row_indices]
        stops = self.bounds[row_indices + 1]
        sizes = stops - starts
        value_indices = np.arange(sizes.sum()) + np.repeat(
            stops - np.cumsum(sizes), sizes
        )
        return Ragged.of_sizes(self.values[value_indices], sizes)

    def padded(self, fill_value: int, count: int | np.ndarray) -> "Ragged":
        """Return the rows right-padded with ``count`` copies of ``fill_value``."""
        values = np.insert(self.values, np.repeat(self.bounds[1:], count), fill_value)
        return Ragged.of_sizes(values, self.sizes + count)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


class WordIndex:
    """Exact-match index over a vocabulary of distinct words, with no per-word Python objects.

    Short words are packed into two integers and compared within hash buckets. Longer words fall
    back to an Arrow lookup.
    """

    def __init__(self, words: pa.Array):
        heads, tails, is_short = _pack_words(words)
        self._long_places = np.append(np.flatnonzero(~is_short), -1)
        self._long_words = words.take(self._long_places[:-1])
        self._bits = len(words).bit_length() + 1
        short_indices = np.flatnonzero(is_short)
        buckets = self._buckets(heads[short_indices], tails[short_indices])
        bucket_sizes = np.bincount(buckets, minlength=1 << self._bits)
        self._bounds = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)
        # Append a sentinel that matches no word, so probing trailing empty buckets stays in bounds.
        self._places = np.append(
            short_indices[np.argsort(buckets * len(words) + short_indices)], -1
        )
        self._heads = np.append(heads, _LOW_BYTES[-1])[self._places]
        self._tails = np.append(tails, _LOW_BYTES[-1])[self._places]

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is not found."""
        heads, tails, is_short = _pack_words(words)
        buckets = self._buckets(heads, tails)
        entries = self._bounds[buckets].astype(np.int64)
        is_match = (self._heads[entries] == heads) & (self._tails[entries] == tails)
        indices = np.where(is_match, self._places[entries], -1)

        pending = np.flatnonzero(is_short & ~is_match)
        entries = entries[pending] + 1
        stops = self._bounds[buckets[pending] + 1]
        while len(remaining := np.flatnonzero(entries < stops)):
            pending = pending[remaining]
            entries = entries[remaining]
            stops = stops[remaining]
            is_match = (self._heads[entries] == heads[pending]) & (
                self._tails[entries] == tails[pending]
            )
            indices[pending[is_match]] = self._places[entries[is_match]]
            entries = np.where(is_match, stops, entries + 1)

        pending = np.flatnonzero(~is_short)
        long_indices = pc.index_in(words.take(pending), self._long_words).fill_null(-1)
        indices[pending] = self._long_places[long_indices.to_numpy()]
        return indices

    def _buckets(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        hashes = splitmix64(heads + tails * np.uint64(1_000_003))
        return (hashes >> (64 - self._bits)).view(np.int64)


def hash_words(texts: pa.Array) -> Ragged:
    """Split texts on whitespace and return a non-zero 32-bit hash of each lowercased word."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    hashes = np.where(vocabulary == b"", 0, np.maximum(hashes.astype(np.uint32), 1))
    token_hashes = Ragged(hashes[encoded.indices.to_numpy()], tokens.offsets.to_numpy())
    # Drop the empty tokens produced by leading or trailing whitespace.
    is_word = token_hashes.values != 0
    return Ragged.of_sizes(
        token_hashes.values[is_word], token_hashes.totals(is_word).astype(np.int64)
    )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Return a 64-bit hash of each ``width``-word shingle. Shorter texts yield a single shingle."""
    words = words.padded(0, np.maximum(width - words.sizes, 0))
    num_windows = len(words.values) - width + 1
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + words.values[offset : offset + num_windows])
    row_ids = words.owners
    return Ragged.of_sizes(
        hashes[row_ids[:num_windows] == row_ids[width - 1 :]], words.sizes - width + 1
    )


def count_prior_occurrences(hashes: Ragged) -> np.ndarray:
    """Count how many times each hash has occurred earlier in its row."""
    order = np.argsort(hashes.values, kind="stable")
    values = hashes.values[order]
    row_ids = hashes.owners[order]
    positions = np.arange(len(order))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (row_ids[1:] != row_ids[:-1])
    prior_counts = np.empty(len(order), np.uint64)
    prior_counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return prior_counts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a fixed pseudorandom permutation of the unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _pack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each word into two 64-bit integers and return ``(heads, tails, is_short)``.

    The head holds the first eight bytes, and the tail holds the next seven plus the length.
    ``is_short`` marks the words that fit without truncation.
    """
    word_bytes = Ragged.of_bytes(words)
    starts = word_bytes.bounds[:-1]
    sizes = np.minimum(word_bytes.sizes, _SHORT_BYTES + 1)
    padded = np.append(word_bytes.values, np.zeros(16, np.uint8))
    windows = np.ndarray(len(word_bytes.values) + 1, "V16", padded, strides=1)
    heads, tails = windows[starts].view("<u8").reshape(-1, 2).T
    tails = (tails & _LOW_BYTES.take(sizes - 8, mode="clip")) << 8 | sizes.view(
        np.uint64
    )
    return heads & _LOW_BYTES.take(sizes, mode="clip"), tails, sizes <= _SHORT_BYTES
