"""Order MinHash (Marçais et al., 2019): order-sensitive text signatures.

Each shingle is labelled with its occurrence index within the text, so repeated shingles count
separately. A signature selects the labelled shingles with the smallest hashes and lists them in
text order. Two signatures match only if both texts share all selected shingles in the same order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoptide.llm.alignment import are_similar
from shoptide.llm.arrays import (
    Ragged,
    hash_tuples,
    mix,
    permutation_multipliers,
    concat_ranges,
    run_starts,
)
from shoptide.llm.words import tokenize_words

_POSITION_MASK = np.uint64(2**32 - 1)


def label_occurrences(shingles: Ragged) -> Ragged:
    """Hash each shingle together with its zero-based occurrence index within its row."""
    order = np.argsort(shingles.values, kind="stable")
    starts = run_starts(shingles.values[order], shingles.rows()[order])
    occurrences = np.empty_like(shingles.values)
    occurrences[order] = concat_ranges(0, np.diff(starts, append=len(order)))
    return shingles.with_values(mix(shingles.values + occurrences))


@dataclass(frozen=True)
class OrderMinHash:
    """Detect near duplicates: texts whose aligned shingles have similarity at least ``threshold``.

    Such a pair matches on a given signature with probability about ``threshold ** minima`` or more.
    With the defaults, three in 100,000 pairs at the threshold match on none of the ``signatures``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    signatures: int = 20
    minima: int = 4

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle hashes, padding short or empty texts to one full shingle."""
        words = tokenize_words(texts).hashes
        pad_lengths = np.maximum(self.shingle_words - words.lengths(), 0)
        return words.padded(0, pad_lengths, filler=0).shingles(self.shingle_words)

    def labelled_shingles(self, texts: pa.Array) -> pa.Array:
        labelled = label_occurrences(self.shingles(texts))
        return labelled.with_values(labelled.values.view(np.int64)).to_arrow()

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute the list of signatures for each text."""
        shingles = self.shingles(texts)
        labelled = label_occurrences(shingles).values
        positions = np.arange(len(labelled), dtype=np.uint64)
        first_positions = shingles.bounds[:-1]
        last_positions = shingles.bounds[1:] - 1
        signatures = []
        for permutation in permutation_multipliers(self.signatures):
            rank_keys = (labelled * permutation) & ~_POSITION_MASK | positions
            selected = []
            for _ in range(self.minima):
                min_positions = (
                    np.minimum.reduceat(rank_keys, first_positions) & _POSITION_MASK
                )
                # Repeat the last shingle if a text has fewer than `minima` shingles.
                selected.append(
                    np.minimum(min_positions.astype(np.int64), last_positions)
                )
                rank_keys[selected[-1]] = np.iinfo(np.uint64).max
            ordered_shingles = shingles.values[np.sort(selected, axis=0)]
            signatures.append(hash_tuples(ordered_shingles) ^ permutation)
        values = np.column_stack(signatures).view(np.int64).ravel()
        return Ragged(values, np.arange(len(texts) + 1) * self.signatures).to_arrow()

    def verify(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether the texts in each pair are near duplicates."""
        pairs = zip(self.shingles(left), self.shingles(right))
        return pa.array(
            [are_similar(a, b, self.threshold) for a, b in pairs], pa.bool_()
        )
