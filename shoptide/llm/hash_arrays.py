"""A read-only map from hashes to counts, stored as sorted arrays in shared, memory-mapped files.

Tasks on the same machine share the mapped pages, and the OS loads only the pages that are accessed.
Each shard is an Arrow file with four arrays: the sorted upper 32 bits of the hashes, additional
lower bits, each entry's dictionary code, and the dictionary of distinct count tuples.
"""

import os
import uuid
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles

from shoptide.llm.arrays import (
    distinct_hashes,
    argsort_hashes,
    hash_tuples,
    downcast_unsigned,
    run_starts,
)
from shoptide.llm.files import published_file
from shoptide.llm.tallies import ColumnArrays, assign_shards

# The OS limits memory maps per process. At this count, shards are released and remapped on demand.
_MAX_MAPPED_SHARDS = 8192


class _Shard(NamedTuple):
    high: np.ndarray
    low: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def search(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the shard, or -1 if it is not found."""
        high, low = _split_hashes(hashes, self.low.dtype)
        positions = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        cursors = np.searchsorted(self.high, high)
        while len(pending) and len(self.high):
            high_matches = (cursors < len(self.high)) & (
                self.high.take(cursors, mode="clip") == high[pending]
            )
            pending = pending[high_matches]
            cursors = cursors[high_matches]
            low_matches = self.low[cursors] == low[pending]
            positions[pending[low_matches]] = cursors[low_matches]
            pending = pending[~low_matches]
            cursors = cursors[~low_matches] + 1
        return positions


def _split_hashes(
    hashes: np.ndarray, low_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    low = hashes >> np.uint64(32 - 8 * low_dtype.itemsize)
    return (hashes >> np.uint64(32)).astype(np.uint32), low.astype(low_dtype)


def _resolve_mmap_path(uri: str) -> str:
    """Return a local path to memory-map, downloading remote files to the executor's cache first."""
    fs, path = FileSystem.from_uri(uri)
    if isinstance(fs, LocalFileSystem):
        return path
    cache_key = uuid.uuid5(uuid.NAMESPACE_URL, uri).hex
    cache_path = os.path.abspath(os.path.join(SparkFiles.getRootDirectory(), cache_key))
    if not os.path.exists(cache_path):
        with fs.open_input_file(path) as source, published_file(cache_path) as sink:
            sink.upload(source)
    return cache_path


@dataclass(frozen=True)
class ShardedHashTable:
    """Maps each hash to ``width`` counts, stored in ``shards`` files under ``folder``.

    Unless ``exact`` is set, only 40 bits of each hash are stored. With a million entries in a
    shard, the false positive rate is about one in a million.
    """

    folder: str
    shards: int
    width: int
    exact: bool = False
    _mapped: dict[int, _Shard] = field(default_factory=dict, repr=False, compare=False)

    def _uri(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id:06d}.arrow"

    def write_shard(
        self, shard_id: int, hashes: np.ndarray, counts: ColumnArrays
    ) -> None:
        """Write one shard. The output is deterministic, so task retries are idempotent."""
        order = argsort_hashes(hashes)
        unique_idx, codes = distinct_hashes(hash_tuples(counts))
        shard = _Shard(
            *_split_hashes(
                hashes[order], np.dtype(np.uint32 if self.exact else np.uint8)
            ),
            downcast_unsigned(codes)[order],
            np.concatenate([column[unique_idx] for column in counts]),
        )
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in shard
        ]
        batch = pa.record_batch(list_arrays, list(_Shard._fields))
        with published_file(self._uri(shard_id)) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def _shard(self, shard_id: int) -> _Shard:
        if shard_id not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_SHARDS:
                self._mapped.clear()
            with pa.memory_map(_resolve_mmap_path(self._uri(shard_id))) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard_id] = _Shard(
                *[column.values.to_numpy() for column in batch.columns]
            )
        return self._mapped[shard_id]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up counts as a ``(width, len(hashes))`` array, with zeros for missing hashes."""
        unique_idx, inverse = distinct_hashes(hashes)
        unique_hashes = hashes[unique_idx]
        counts = np.zeros((self.width, len(unique_hashes)))
        shard_ids = assign_shards(unique_hashes, self.shards)
        order = np.argsort(shard_ids, kind="stable")
        for group in np.split(order, run_starts(shard_ids[order]))[1:]:
            shard = self._shard(int(shard_ids[group[0]]))
            positions = shard.search(unique_hashes[group])
            group = group[positions >= 0]
            positions = positions[positions >= 0]
            codes = shard.codes[positions]
            for output_row, dictionary in zip(
                counts, shard.counts.reshape(self.width, -1)
            ):
                output_row[group] = dictionary[codes]
        return counts.take(inverse, axis=1)
