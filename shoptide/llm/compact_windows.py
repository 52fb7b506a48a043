"""Compact windows (Peng, Wang and Deng, 2023): MinHash values for all passages of a text at once.

In the Cartesian tree over a text's shingle hashes, every passage that contains a node and lies
within its subtree has that node as its MinHash. A single record, the compact window, represents all
of these passages. Only nodes whose subtree spans the minimum passage length are needed, about two
per that length of text. Intersecting the windows of several hash functions gives the intervals of
passages that share an entire LSH band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shoptide.llm.alignment import TOLERANCE, required_overlap
from shoptide.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    hash_tuples,
    permutation_multipliers,
    concat_ranges,
    run_starts,
)

_POSITION_MASK = np.uint64(2**32 - 1)


def covering_nodes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the lowest Cartesian tree node covering each sliding window of ``width`` hashes.

    That node is the window's leftmost minimum. Computing range minima by doubling gives the top of
    the tree without building the many narrow subtrees below it.
    """
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).astype(np.int64)


def _slice_rows(
    ragged: Ragged, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Ragged:
    lengths = ends - starts
    return Ragged(
        ragged.values[concat_ranges(ragged.bounds[rows] + starts, lengths)],
        lengths_to_offsets(lengths),
    )


class WordSpans(NamedTuple):
    """Word ranges ``[start, end)``, each within the text at index ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Windows(NamedTuple):
    """Passages in text ``row`` that start at words ``first`` to ``last`` and share ``signature``.

    ``centre`` is the word offset of the shingle that gives their first MinHash.
    """

    row: np.ndarray
    signature: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


class ProbePair(NamedTuple):
    """A run of identical shingles starting at ``probe``, and a second shingle that must also match.

    The second shingle lies at positions ``first`` to ``last``. ``reach`` is the maximum gap between
    the two matches, in shingles.
    """

    probe: int
    first: int
    last: int
    reach: int


@dataclass(frozen=True)
class CompactWindows:
    """Finds near-duplicate passages of at least ``min_words`` at shingle similarity ``threshold``.

    Two passages are candidates if a ``min_words`` span of each agrees on all ``hashes_per_band``
    MinHash values in one of the ``bands``. With the defaults, recall is 95% for minimum-length
    passages at the threshold, and higher for longer or more similar ones.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    @property
    def width(self) -> int:
        """Number of shingles in a passage of ``min_words``."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """Maximum unmatched shingles per ``width``, which also bounds the drift from insertions."""
        return self.width - required_overlap(self.threshold, 2 * self.width)

    @cached_property
    def _rates(self) -> tuple[int, int]:
        """Integer weights ``(gain, cost)`` for the Jaccard threshold test.

        With m matches in n shingles, m / (2n - m) meets the threshold if m * gain >= n * cost.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return numerator + denominator, 2 * numerator

    def windows(self, words: Ragged) -> Windows:
        shingles = words.shingles(self.shingle_words)
        passages = shingles.run_indexes(self.width)
        rows = passages.rows()
        starts = passages.positions()
        band_windows = []
        bands = permutation_multipliers(self.bands * self.hashes_per_band).reshape(
            self.bands, -1
        )
        for band_idx, band in enumerate(bands):
            nodes = [
                covering_nodes(shingles.values * permutation, self.width)[
                    passages.values
                ]
                for permutation in band
            ]
            first_idx = run_starts(*nodes)
            last_idx = first_idx + np.diff(first_idx, append=len(rows)) - 1
            band_hashes = hash_tuples(
                [shingles.values[node_idx[first_idx]] for node_idx in nodes]
            )
            signature = (band_hashes ^ band[0]) << np.uint64(1) | np.uint64(
                band_idx > 0
            )
            centre = nodes[0][first_idx] - shingles.bounds[rows[first_idx]]
            band_windows.append(
                (
                    rows[first_idx],
                    signature,
                    centre,
                    starts[first_idx],
                    starts[last_idx],
                )
            )
        return Windows(*map(np.concatenate, zip(*band_windows)))

    def _furthest(self, positions: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
        """For each match, return the index of the furthest match whose span meets the threshold."""
        gain, cost = self._rates
        # Offset each row's scores so that a passage cannot extend into it from the previous row.
        scores = (
            np.arange(len(positions)) - rows * (len(positions) + 1)
        ) * gain - positions * cost
        suffix_max = np.maximum.accumulate(scores[::-1])
        return len(positions) - 1 - np.searchsorted(suffix_max, scores - gain + cost)

    def stretches(self, matched: Ragged) -> WordSpans:
        """Return the passages with enough ``matched`` shingles, merging any that overlap or touch.

        The first and last shingles must both match, so a duplicate passage does not extend into
        the surrounding words.
        """
        positions = np.flatnonzero(matched.values)
        rows = np.searchsorted(matched.bounds, positions, "right") - 1
        last_match = self._furthest(positions, rows)
        is_long_enough = positions[last_match] - positions + 1 >= self.width
        rows = rows[is_long_enough]
        starts = positions[is_long_enough]
        ends = (
            np.maximum.accumulate(positions[last_match[is_long_enough]])
            + self.shingle_words
        )
        first_idx = run_starts(rows, np.cumsum(starts > np.roll(ends, 1)))
        last_idx = first_idx + np.diff(first_idx, append=len(rows)) - 1
        offsets = matched.bounds[rows[first_idx]]
        return WordSpans(
            rows[first_idx], starts[first_idx] - offsets, ends[last_idx] - offsets
        )

    def _opposite(
        self, query: Ragged, source: Ragged, rows: np.ndarray, shifts: np.ndarray
    ) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return each diagonal's query slice, source slice at every drift, and start offset."""
        slack = self.slack
        source_lengths = source.lengths()[rows]
        start = np.maximum(-shifts - slack, 0)
        end = np.minimum(source_lengths - shifts + slack, query.lengths()[rows])
        low = start + shifts - slack
        high = end + shifts + slack
        pad_left = np.maximum(-low, 0)
        pad_right = np.maximum(high - source_lengths, 0)
        # Pad to align the two sides, using different fill values so the padding does not match.
        query_slices = _slice_rows(query, rows, start, end).padded(slack, slack, 0)
        source_slices = _slice_rows(
            source, rows, low + pad_left, high - pad_right
        ).padded(pad_left, pad_right, 1)
        source_views = sliding_window_view(
            np.pad(source_slices.values, slack, "edge"), len(query_slices.values)
        )
        return query_slices, source_views, start - slack

    def verify(
        self, query: Ragged, source: Ragged, rows: np.ndarray, shifts: np.ndarray
    ) -> WordSpans:
        """Return passages in ``rows`` of ``query`` that match ``source`` near offsets ``shifts``.

        Both inputs contain shingles. Each diagonal is compared over the full overlap of the texts.
        """
        query_slices, source_views, offsets = self._opposite(
            query, source, rows, shifts
        )
        matched = np.zeros(len(query_slices.values), bool)
        for view in source_views:
            matched |= query_slices.values == view
        diagonal, start, end = self.stretches(query_slices.with_values(matched))
        return WordSpans(
            rows[diagonal], start + offsets[diagonal], end + offsets[diagonal]
        )

    def shifts_near(
        self, query: Ragged, source: Ragged, rows: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Return the rows and shifts with an exact shingle match within ``slack`` of ``shifts``."""
        query_slices, source_views, _ = self._opposite(query, source, rows, shifts)
        hits = [
            np.logical_or.reduceat(
                query_slices.values == view, query_slices.bounds[:-1]
            )
            for view in source_views
        ]
        drift, diagonal = np.nonzero(hits)
        return np.stack([rows[diagonal], shifts[diagonal] + drift - self.slack])

    def probes(
        self, run_ids: np.ndarray, prior_counts: np.ndarray, is_removed: np.ndarray
    ) -> np.ndarray:
        """Select probe runs so that any source that would remove more of the span matches one.

        For each shingle, ``run_ids`` gives its run and ``prior_counts`` counts earlier occurrences.
        Two greedy orders are tried: rarest first, and shingles with an unremoved word first. The
        selection with fewer prior occurrences is returned.
        """

        def select_greedily(order: np.ndarray) -> np.ndarray:
            selected = order[:0]
            candidates = prior_counts > 0
            is_unprobed = np.ones(len(run_ids), bool)
            while (
                candidates := self._could_cut(
                    candidates & is_unprobed[run_ids], is_removed
                )
            ).any():
                order = order[candidates[order]]
                # Take at least one shingle, or as many as grow the occurrence total by up to 50%.
                count = (
                    prior_counts[order]
                    .cumsum()
                    .searchsorted(prior_counts[selected].sum() // 2, "right")
                )
                selected = np.append(selected, order[: max(count, 1)])
                is_unprobed[run_ids[selected]] = False
            return selected

        # Break ties by a fixed pattern so that overlapping passages select the same shingles.
        sort_keys = (np.arange(len(prior_counts)) % self.width, prior_counts)
        is_covered = sliding_window_view(is_removed, self.shingle_words).all(axis=1)
        selections = map(
            select_greedily,
            [np.lexsort(sort_keys), np.lexsort((*sort_keys, is_covered))],
        )
        return run_ids[
            min(selections, key=lambda selection: prior_counts[selection].sum())
        ]

    def _could_cut(self, matched: np.ndarray, is_removed: np.ndarray) -> np.ndarray:
        """Flag the ``matched`` shingles that form a duplicate passage with an unremoved word."""
        positions = np.flatnonzero(matched)
        unremoved_cumsum = lengths_to_offsets(~is_removed)
        last = positions[self._furthest(positions, 0)]
        has_unremoved = (
            unremoved_cumsum[last + self.shingle_words] > unremoved_cumsum[positions]
        )
        is_eligible = has_unremoved & (last - positions + 1 >= self.width)
        in_passage = np.zeros(len(matched), bool)
        in_passage[positions] = positions <= np.maximum.accumulate(
            np.where(is_eligible, last, -1)
        )
        return in_passage

    def _surplus(self, matched: np.ndarray) -> float:
        """Return how many more mismatches the best-scoring subarray of ``matched`` can tolerate."""
        gain, cost = self._rates
        prefix_scores = lengths_to_offsets(matched * gain - cost)
        return (prefix_scores - np.minimum.accumulate(prefix_scores)).max() / cost

    def _with_needed(
        self,
        probes: np.ndarray,
        shingles: np.ndarray,
        is_seen: np.ndarray,
        is_frequent: np.ndarray,
        is_removed: np.ndarray,
    ) -> Iterator[ProbePair]:
        """Pair each probe with the frequent shingles it needs to form a passage, or with itself.

        Frequent shingles are added nearest first, until every passage containing the probe requires
        at least one of them.
        """
        is_standalone = (
            is_frequent | self._could_cut(is_seen & ~is_frequent, is_removed)
        )[probes]
        yield from (
            ProbePair(probe, probe, probe, 0) for probe in probes[is_standalone]
        )
        probes = probes[~is_standalone]
        while len(probes):
            candidates, required = is_seen, []
            while (candidates := self._could_cut(candidates, is_removed))[probes[0]]:
                positions = np.flatnonzero(candidates & is_frequent)
                nearest = positions[abs(positions - probes[0]).argmin()]
                required.append(
                    np.flatnonzero(is_seen & (shingles == shingles[nearest]))
                )
                candidates[required[-1]] = False
            for probe in probes[~candidates[probes]]:
                yield from (
                    ProbePair(probe, idx[0], idx[-1], len(shingles)) for idx in required
                )
            probes = probes[candidates[probes]]

    def probe_pairs(
        self, shingles: np.ndarray, prior_counts: np.ndarray, is_removed: np.ndarray
    ) -> Iterator[ProbePair]:
        """Yield the :meth:`probes` as pairs; a source must fully match one to remove more words.

        A probe that needs no other shingle is paired with itself. A run of one repeated word has
        very many prior occurrences, so it is used alone only if it forms a passage by itself. Any
        other passage must link the run to another shingle across a gap no larger than the combined
        score surplus of both sides, so the run is paired with every shingle within that distance.

        A shingle is frequent if it occurs more than ``shingle_words`` times in the span. A repeated
        phrase has few distinct shingles but would inflate the maximum gap, so they are paired with
        the run regardless of distance and excluded from the surplus.
        """
        is_seen = prior_counts > 0
        first_idx = run_starts(shingles)
        run_lengths = np.diff(first_idx, append=len(shingles))
        last_idx = first_idx + run_lengths - 1
        values = shingles[first_idx]
        is_probe = np.zeros(len(first_idx), bool)
        is_probe[
            self.probes(
                np.repeat(np.arange(len(first_idx)), run_lengths),
                prior_counts,
                is_removed,
            )
        ] = True
        repeated_values = np.unique(values[is_probe & (run_lengths > 1)])
        is_repeated = np.isin(values, repeated_values)
        is_single = is_probe & ~is_repeated
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_frequent = is_seen & (counts[inverse] > self.shingle_words)
        yield from self._with_needed(
            first_idx[is_single], shingles, is_seen, is_frequent, is_removed
        )

        is_neighbour = is_seen[first_idx] & ~is_single
        phrase_values = np.setdiff1d(
            values[is_neighbour & is_frequent[first_idx]], values[run_lengths > 1]
        )
        phrase_spans = [
            np.flatnonzero(is_seen & (shingles == value))[[0, -1]]
            for value in phrase_values
        ]
        is_neighbour &= ~np.isin(values, phrase_values)
        unprobed_surplus = self._surplus(
            np.repeat(is_neighbour & ~is_repeated, run_lengths)
        )
        for value in repeated_values:
            matched = shingles == value
            is_standalone = self._could_cut(matched, is_removed)
            surplus = self._surplus(matched)
            # For any two runs, the one with the larger surplus has a max gap that covers the other.
            max_gap = int(surplus + max(surplus, unprobed_surplus) + TOLERANCE)
            for first, last in zip(
                first_idx[values == value], last_idx[values == value]
            ):
                if is_standalone[first]:
                    yield ProbePair(first, first, last, 0)
                    continue
                yield from (
                    ProbePair(first, *span, len(shingles)) for span in phrase_spans
                )
                low = np.searchsorted(last_idx, first - max_gap - 1)
                for run_id in range(
                    low, np.searchsorted(first_idx, last + max_gap + 1, "right")
                ):
                    if is_neighbour[run_id] and values[run_id] != value:
                        yield ProbePair(
                            first, first_idx[run_id], last_idx[run_id], max_gap
                        )
