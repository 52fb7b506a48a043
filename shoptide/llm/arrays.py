"""Vectorized array helpers for processing documents in batches instead of row by row."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_CACHED_VALUES = 1 << 13


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_tuples(columns: Sequence[np.ndarray] | np.ndarray) -> np.ndarray:
    """Return one hash per row of the given columns. Column order affects the hash."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _CACHED_VALUES):
        chunk = slice(start, start + _CACHED_VALUES)
        for column in columns:
            hashes[chunk] = mix(
                hashes[chunk] ^ column[chunk].astype(np.uint64, copy=False)
            )
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, several times faster than NumPy's on well-mixed hashes.

    Each index is packed into the low bits of its hash, so a plain sort gives an almost exact order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    ordered = hashes[order]
    return (
        order
        if (ordered[1:] >= ordered[:-1]).all()
        else order[ordered.argsort(kind="stable")]
    )


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return first-occurrence and inverse indexes of the sorted unique hashes, as ``np.unique``."""
    order = argsort_hashes(hashes)
    starts = run_starts(hashes[order])
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return order[starts], inverse


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))), copy=False)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining its own permutation of well-mixed hashes."""
    return mix(np.arange(count)) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``; an oversized item gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Build from an Arrow list array, treating null lists as empty rows."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(list_array.flatten().to_numpy(), lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in zip(self.bounds, self.bounds[1:])
        )

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.bounds)

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(0, self.lengths())

    def padded(
        self, before: np.ndarray | int, after: np.ndarray | int, filler: int
    ) -> "Ragged":
        """Pad each row with ``before`` leading and ``after`` trailing copies of ``filler``."""
        offsets = lengths_to_offsets(self.lengths() + before + after)
        values = np.full(offsets[-1], filler, self.values.dtype)
        values[concat_ranges(offsets[:-1] + before, self.lengths())] = self.values
        return Ragged(values, offsets)

    def run_indexes(self, width: int) -> "Ragged":
        """Return, per row, the start index in ``values`` of each sliding window of ``width``."""
        counts = np.maximum(self.lengths() - width + 1, 0)
        return Ragged(
            concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)
        )

    def shingles(self, width: int) -> "Ragged":
        """Hash each sliding window of ``width`` values per row. Values must already be hashes."""
        size = max(len(self.values) - width + 1, 0)
        values = self.values.astype(np.uint64, copy=False)
        hashes = values[:size].copy()
        for offset in range(1, width):
            hashes *= _GOLDEN_RATIO_64
            hashes += values[offset : offset + size]
        window_starts = self.run_indexes(width)
        return window_starts.with_values(mix(hashes[window_starts.values]))
