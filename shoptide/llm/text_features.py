"""Extract character, word and repetition features for the quality model.

Text length is a separate feature; all others are proportions of the whole text, so they do not
depend on its length. All features are language-agnostic.
"""

import string

import numpy as np
import pyarrow as pa

from shoptide.llm.arrays import Ragged, run_starts
from shoptide.llm.words import tokenize_words, utf8_bytes

# Byte classes, numbered from 1. Any other byte is treated as a symbol (class 0).
_BYTE_CLASSES = (
    b"\n\r",
    b" \t",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b"!?",
    b",;:",
    b"'\"",
    b"()[]{}",
    b"<>/=",
    b"-_",
    b"|",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_LINE_BREAK_CLASS = 1
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTH_BUCKETS = 16
_WORD_BUCKETS = 256
_REPEAT_WIDTHS = (1, 2, 5)

NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2
    + _WORD_LENGTH_BUCKETS
    + _WORD_BUCKETS
    + len(_REPEAT_WIDTHS)
    + 1
)


def _sqrt_frequencies(items: Ragged, num_categories: int) -> np.ndarray:
    """Return each row's relative category frequencies, square-rooted to upweight rare ones."""
    counts = np.bincount(
        items.rows() * num_categories + items.values,
        minlength=len(items) * num_categories,
    )
    return np.sqrt(
        counts.reshape(-1, num_categories) / np.maximum(items.lengths(), 1)[:, None]
    )


def _byte_class_bigrams(texts: pa.Array) -> Ragged:
    """Encode byte class bigrams, treating each text as if it were preceded by a line break."""
    text = utf8_bytes(texts)
    classes = np.frombuffer(
        text.values.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    previous = np.insert(classes, 0, 0).astype(np.uint16)
    previous[text.bounds] = _LINE_BREAK_CLASS
    return text.with_values(previous[:-1] * _NUM_BYTE_CLASSES + classes)


def _repetition_ratio(hashes: Ragged) -> np.ndarray:
    row_shift = np.uint64(40)
    packed_keys = np.sort(
        hashes.rows().astype(np.uint64) << row_shift | hashes.values >> np.uint64(24)
    )
    rows = (packed_keys[run_starts(packed_keys)] >> row_shift).astype(np.int64)
    duplicate_counts = hashes.lengths() - np.bincount(rows, minlength=len(hashes))
    return duplicate_counts / np.maximum(hashes.lengths(), 1)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``NUM_FEATURES`` values per text, and a mask of texts that contain words."""
    words, starts, ends = tokenize_words(texts)
    length_buckets = np.minimum(ends - starts, _WORD_LENGTH_BUCKETS) - 1
    hash_buckets = (words.values % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    columns = [
        _sqrt_frequencies(_byte_class_bigrams(texts), _NUM_BYTE_CLASSES**2),
        _sqrt_frequencies(words.with_values(length_buckets), _WORD_LENGTH_BUCKETS),
        _sqrt_frequencies(words.with_values(hash_buckets), _WORD_BUCKETS),
        *[_repetition_ratio(words.shingles(width)) for width in _REPEAT_WIDTHS],
        np.log1p(words.lengths()) / 10,
    ]
    return np.column_stack(columns), words.lengths() > 0
