"""Banded alignment of two sequences of shingles.

The similarity of ``a`` and ``b`` is ``m / (len(a) + len(b) - m)``, where ``m`` is the length of
their longest common subsequence (LCS). This equals their Jaccard similarity if the shared shingles
appear in the same order, and is lower otherwise.
"""

import math

import numpy as np

# Prevents floating-point error from rejecting a ratio that is exactly at the threshold.
TOLERANCE = 1e-9

# Number of alignment matrix rows packed into the bits of one Python integer.
_STRIP = 512


def required_overlap(threshold: float, total_length: int) -> int:
    """Return how many shingles two sequences of this total length must share to be similar."""
    return math.ceil(threshold / (1 + threshold) * total_length - TOLERANCE)


def _banded_lcs_length(a: list[int], b: list[int], band_radius: int) -> int:
    """Return the LCS length over alignments within about ``band_radius`` of the diagonal.

    The matrix is filled strip by strip with the bit-parallel recurrence: a cleared bit marks a row
    at which the subsequence grows, and each column propagates its carry to the next strip.
    """
    carries = [0] * len(b)
    lcs_length = 0
    for start in range(0, len(a), _STRIP):
        strip = a[start : start + _STRIP]
        match_masks: dict[int, int] = {}
        for bit, shingle in enumerate(strip):
            match_masks[shingle] = match_masks.get(shingle, 0) | 1 << bit
        state = full_mask = (1 << len(strip)) - 1
        for col in range(
            max(start - band_radius, 0), min(start + len(strip) + band_radius, len(b))
        ):
            matched = state & match_masks.get(b[col], 0)
            total = state + matched + carries[col]
            carries[col] = total >> len(strip)
            state = (total | (state - matched)) & full_mask
        lcs_length += len(strip) - state.bit_count()
    return lcs_length


def are_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the similarity is at least ``threshold``. The result is exact.

    Shingles found in only one sequence cannot be aligned and are dropped first. The band then
    widens until it yields the required overlap or covers every alignment that could reach it.
    """
    min_overlap = required_overlap(threshold, len(a) + len(b))
    if min(len(a), len(b)) < min_overlap:
        return False
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    if min(len(a), len(b)) < min_overlap:
        return False
    if np.array_equal(a, b):
        return True
    rows = a.tolist()
    columns = b.tolist()
    band_radius = _STRIP // 8
    while _banded_lcs_length(rows, columns, band_radius) < min_overlap:
        if band_radius >= max(len(a), len(b)) - min_overlap:
            return False
        band_radius *= 4
    return True
