"""Tokenize a batch of texts and hash the words directly from the Arrow buffers.

A word is a run of characters other than ASCII whitespace. Hashes are case-insensitive for A-Z.
A null text has no words.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    mix,
    chunk_slices,
    concat_ranges,
)

# Texts are processed in chunks of this size to bound task memory and improve cache locality.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 128


class TokenizedTexts(NamedTuple):
    """The word hashes of each text, and the words' byte ranges in the concatenated texts."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def text_chunk_slices(*columns: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices that each cover ``limit`` bytes across the columns, or one oversized row."""
    sizes = sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns)
    return chunk_slices(sizes + _ROW_BYTES, limit)


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_chunk_slices(batch["text"]):
            yield batch[row_slice]


def text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to its text columns one chunk at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = text_chunk_slices(*columns, limit=limit)
        return pa.concat_arrays(
            [func(*[texts[rows] for texts in columns]) for rows in slices]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def utf8_bytes(texts: pa.Array) -> Ragged:
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty byte ranges in 8-byte blocks; most words fit in the first block."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
        return mix(mix(blocks[offsets] << excess_bits) + remaining.astype(np.uint64))

    hashes = hash_blocks(starts, lengths)
    long_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ids] - 1) // 8
    range_ids = np.repeat(long_ids, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_blocks(
        starts[range_ids] + tail_offsets, lengths[range_ids] - tail_offsets
    )
    hashes[long_ids] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    encoded = utf8_bytes(texts)
    in_word = (encoded.values != 0x20) & (
        (encoded.values < 0x09) | (encoded.values > 0x0D)
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[encoded.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_ranges(encoded.values.tobytes().lower(), starts, ends - starts)
    return TokenizedTexts(
        Ragged(hashes, np.searchsorted(starts, encoded.bounds)), starts, ends
    )
