import itertools
import random
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptide.llm import alignment
from shoptide.llm.near_duplicates import drop_near_duplicates, label_near_duplicates
from shoptide.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    replace_words,
    generate_text,
    words_of,
)
from tests.support.compare import assert_same_rows


def similar(a, b, threshold=Fraction(4, 5)) -> bool:
    """Check similarity using the full longest common subsequence (LCS) table."""
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row = row[:]
        for j, y in enumerate(b):
            row[j + 1] = prev_row[j] + 1 if x == y else max(row[j], prev_row[j + 1])
    return row[-1] >= threshold * (len(a) + len(b) - row[-1])


def brute_force_clusters(texts):
    shingles = [
        list(zip(*[words_of(text)[start:] for start in range(5)])) for text in texts
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingles), 2):
        overlap = (Counter(a) & Counter(b)).total()
        if (
            labels[i] != labels[j]
            and 9 * overlap >= 4 * (len(a) + len(b))
            and similar(a, b)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


sequences = st.lists(st.integers(0, 3), min_size=1, max_size=60)


@given(
    sequences,
    sequences,
    st.sampled_from([Fraction(1, 4), Fraction(1, 2), Fraction(4, 5)]),
)
def test_banded_alignment_matches_full_alignment(a, b, threshold):
    with patch.object(alignment, "_STRIP", 8):
        actual = alignment.are_similar(np.array(a), np.array(b), float(threshold))
    assert actual == similar(a, b, threshold)


def test_signatures_tolerate_small_edits_but_not_reordering_or_repetition():
    blocks = [generate_text(100, seed) for seed in range(8)]
    text = " ".join(blocks)
    variants = [
        text,
        replace_words(text, 5, 400),
        " ".join(reversed(blocks)),
        " ".join([text] * 4),
    ]
    original, *others = (
        OrderMinHash(signatures=200).sketches(pa.array(variants)).to_pylist()
    )
    after_edits, reordered, repeated = (
        len(set(original) & set(other)) for other in others
    )
    assert after_edits > 160 and reordered < 20 and repeated < 20


@pytest.mark.slow
def test_clusters_match_brute_force_with_skewed_buckets(spark, tiny_slices):
    rng = random.Random(5)
    base = generate_text(120, "base")
    template = generate_text(80, "template")
    variants = [
        replace_words(base, *rng.sample(range(120), rng.randint(1, 5)))
        for _ in range(60)
    ]
    chain_words = generate_text(300, "chain").split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)]
    boilerplate = [f"{template} {generate_text(12, seed)}" for seed in range(60)]
    halves = [generate_text(60, "first"), generate_text(60, "second")]
    texts = [
        *variants,
        *chain,
        *boilerplate,
        *[replace_words(text, 85) for text in boilerplate[:20]],
    ]
    texts += [" ".join(halves), " ".join(halves[::-1]), *variants[:3] * 30]
    rng.shuffle(texts)

    actual = (
        label_near_duplicates(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_clusters(texts)
    assert [(r.class_id, r.class_size) for r in actual] == [
        (c, expected.count(c)) for c in expected
    ]


@pytest.mark.slow
def test_keeps_one_row_per_cluster_with_edge_case_input(spark):
    long_text = generate_text(120_000, "long")
    other_text = generate_text(50, "other")
    expected = [
        (1, None),
        (3, "Short one"),
        (5, long_text),
        (5, other_text),
        (None, "alone"),
        (8, "short two"),
    ]
    duplicates = [
        (2, " \n"),
        (None, ""),
        (4, "short\tONE"),
        (6, replace_words(long_text, 7, 99_000)),
    ]
    duplicates += [
        (5, other_text),
        (None, replace_words(other_text, 49)),
        (None, "alone"),
    ]
    actual = drop_near_duplicates(documents(spark, duplicates + expected)).collect()
    assert_same_rows([row[:2] for row in actual], expected)
    assert_extra_columns_unchanged(actual)


def test_empty_input_returns_no_rows(spark):
    assert label_near_duplicates(documents(spark, [])).collect() == []
