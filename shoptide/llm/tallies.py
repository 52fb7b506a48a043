"""Sum large numbers of small integer rows by key, shuffling them as compressed blocks.

A corpus has nearly as many distinct n-grams as words, so shuffling them as DataFrame rows would
move several times the corpus size. Instead, each task pre-aggregates by key and sends each shard
one compressed block, which takes a few bytes per row.

Rows are stored as a list of unsigned integer columns, of which the first ``keys`` form the key.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shoptide.llm.arrays import (
    lengths_to_offsets,
    argsort_hashes,
    hash_tuples,
    downcast_unsigned,
    run_starts,
)

ColumnArrays = list[np.ndarray]

BLOCKS_SCHEMA = "shard int, rows int, block binary"

# Number of rows a task buffers before aggregating them.
_BUFFER_ROWS = 1 << 20


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))


def _sum_by_key(chunks: list[ColumnArrays], keys: int) -> ColumnArrays:
    """Sum the value columns by key. Clears ``chunks`` to free its memory as early as possible."""
    columns = [np.concatenate(parts) for parts in zip(*chunks)]
    chunks.clear()
    order = argsort_hashes(hash_tuples(columns[:keys]))
    columns = [column[order] for column in columns]
    starts = run_starts(*columns[:keys])
    bounds = np.append(starts, len(order))
    sums = [
        downcast_unsigned(np.diff(lengths_to_offsets(column)[bounds]))
        for column in columns[keys:]
    ]
    return [column[starts] for column in columns[:keys]] + sums


def _serialize_block(rows: ColumnArrays) -> bytes:
    """Serialize the column widths, then the data, split into byte planes for better compression."""
    planes = [
        plane
        for column in rows
        for plane in column.view(np.uint8).reshape(len(column), -1).T
    ]
    compressed = pa.compress(np.concatenate(planes), "zstd", asbytes=True)
    return bytes(column.itemsize for column in rows) + compressed


def _deserialize_block(block: pa.Buffer, columns: int, size: int) -> ColumnArrays:
    widths = list(block[:columns].to_pybytes())
    data = pa.decompress(block[columns:], sum(widths) * size, "zstd")
    planes = np.split(
        np.frombuffer(data, np.uint8).reshape(-1, size), np.cumsum(widths)[:-1]
    )
    return [
        np.stack(list(column_planes), axis=1).view(f"<u{len(column_planes)}")[:, 0]
        for column_planes in planes
    ]


def _build_shard_blocks(rows: ColumnArrays, keys: int, shards: int) -> pa.RecordBatch:
    shard_ids = assign_shards(hash_tuples(rows[:keys]), shards)
    # Sort each shard by the first column, so that this column compresses well.
    order = argsort_hashes(
        rows[0].astype(np.uint64) << np.uint64(64 - 8 * rows[0].itemsize)
    )
    order = order[np.argsort(shard_ids[order], kind="stable")]
    starts = run_starts(shard_ids[order])
    groups = np.split(order, starts)[1:]
    blocks = [_serialize_block([column[group] for column in rows]) for group in groups]
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int32),
            "rows": pa.array(map(len, groups), pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def partition_counts(
    chunks: Iterable[ColumnArrays], keys: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate rows into ``BLOCKS_SCHEMA`` batches, emitting a hot key only once per buffer."""
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append([downcast_unsigned(column) for column in chunk])
        buffered_rows += len(chunk[0])
        if buffered_rows >= _BUFFER_ROWS:
            yield _build_shard_blocks(_sum_by_key(buffer, keys), keys, shards)
            buffered_rows = 0
    if buffer:
        yield _build_shard_blocks(_sum_by_key(buffer, keys), keys, shards)


def merge_count_blocks(
    batches: Iterable[pa.RecordBatch], keys: int, columns: int
) -> ColumnArrays:
    """Sum one shard's blocks by key, buffering up to about twice its distinct key count in rows."""
    buffer = [[np.empty(0, np.uint8)] * columns]
    buffered_rows = 0
    limit = _BUFFER_ROWS
    for batch in batches:
        for row_count, block in zip(batch["rows"].to_pylist(), batch["block"]):
            buffer.append(_deserialize_block(block.as_buffer(), columns, row_count))
            buffered_rows += row_count
            if buffered_rows >= limit:
                buffer = [_sum_by_key(buffer, keys)]
                buffered_rows = len(buffer[0][0])
                limit = max(limit, 2 * buffered_rows)
    return _sum_by_key(buffer, keys)
