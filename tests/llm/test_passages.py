import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptide.llm import passages
from shoptide.llm.arrays import Ragged, lengths_to_offsets
from shoptide.llm.compact_windows import CompactWindows, covering_nodes
from shoptide.llm.passages import cut_repeated_passages, drop_repeated_passages
from shoptide.operators import joins
from shoptide.storage import materialize
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    replace_words,
    generate_text,
    words_of,
)
from tests.support.compare import assert_same_rows, get_executed_plan


def get_cartesian_tree_windows(values, left, right, width):
    """Yield ``(left, node, right)`` for each Cartesian subtree spanning at least ``width`` values."""
    if right - left >= width:
        node = min(range(left, right), key=values.__getitem__)
        yield left, node, right
        yield from get_cartesian_tree_windows(values, left, node, width)
        yield from get_cartesian_tree_windows(values, node + 1, right, width)


@given(st.lists(st.integers(0, 20), max_size=60), st.integers(1, 12))
def test_covering_nodes_match_cartesian_tree_windows(values, width):
    expected = {
        start: node
        for left, node, right in get_cartesian_tree_windows(
            values, 0, len(values), width
        )
        for start in range(max(left, node - width + 1), min(node, right - width) + 1)
    }
    actual = covering_nodes(np.array(values, np.uint64) << np.uint64(32), width)
    assert dict(enumerate(actual.tolist())) == expected


def find_duplicate_word_positions(texts, ngram_size):
    """Yield each text's word positions that are covered by an n-gram from an earlier text."""
    seen = set()
    for text in texts:
        words = words_of(text)
        ngrams = [
            tuple(words[pos : pos + ngram_size])
            for pos in range(len(words) - ngram_size + 1)
        ]
        yield {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(ngram_size)
        }
        seen.update(ngrams)


@pytest.mark.slow
def test_exact_duplicate_removal_matches_brute_force(spark, tiny_slices):
    rng = random.Random(2)
    blocks = [generate_text(rng.randint(8, 30), seed) for seed in range(7)]
    texts = [" ".join(rng.choices(blocks, k=rng.randint(1, 9))) for _ in range(150)]
    deduped_df = cut_repeated_passages(
        documents(spark, enumerate(texts)), CompactWindows(threshold=1)
    )
    for row, text, expected in zip(
        sorted(deduped_df.collect()), texts, find_duplicate_word_positions(texts, 50)
    ):
        assert {
            pos for start, end in row.removed_spans for pos in range(start, end)
        } == expected
        assert row.text.split() == [
            w for pos, w in enumerate(text.split()) if pos not in expected
        ]


def find_near_duplicate_word_positions(texts):
    """Yield each text's word positions in passages at least 0.8 similar to an earlier one of equal length."""
    inverted_index = defaultdict(list)
    for doc_id, words in enumerate(map(words_of, texts)):
        shingles = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
        diagonals = defaultdict(list)
        duplicate_positions = set()
        for pos, shingle in enumerate(shingles):
            for source_id, source_pos in inverted_index[shingle]:
                diagonals[source_id, source_pos - pos].append(pos)
        for matches in set(map(tuple, diagonals.values())):
            for (i, first), (j, last) in combinations(enumerate(matches), 2):
                size, shared = last - first + 1, j - i + 1
                if size + 4 >= 50 and 5 * shared >= 4 * (2 * size - shared):
                    duplicate_positions.update(range(first, last + 5))
        yield duplicate_positions
        for pos, shingle in enumerate(shingles):
            inverted_index[shingle].append((doc_id, pos))


def get_removed_word_positions(spark, texts):
    rows = sorted(cut_repeated_passages(documents(spark, enumerate(texts))).collect())
    return [
        {pos for start, end in row.removed_spans for pos in range(start, end)}
        for row in rows
    ]


@pytest.mark.slow
def test_finds_near_duplicate_source_despite_earlier_partial_matches(
    spark, tiny_slices
):
    # Synthetic data: every shingle of a passage first occurs in texts that are not duplicates of it.
    partial_matches, sources, copies = [], [], []
    for case in range(12):
        words = generate_text(55, case).split()
        for i, part in enumerate([words[:45], words[10:]] * 8):
            partial_matches.append(
                " ".join(
                    [generate_text(30, (case, i)), *part, generate_text(30, [case, i])]
                )
            )
        partial_matches += [
            replace_words(" ".join(words), pos, pos + 5, pos + 10)
            for pos in range(8, 36, 3)
        ]
        sources.append(" ".join(words))
        copies.append(replace_words(sources[-1], 25))
    texts = [*partial_matches, *sources, *copies]
    expected = list(find_near_duplicate_word_positions(texts))
    assert expected[-12:] == [set(range(55))] * 12
    assert get_removed_word_positions(spark, texts)[-24:] == expected[-24:]


@pytest.mark.slow
def test_multi_word_edits_are_scored_over_the_whole_passage(spark):
    # Synthetic data: copies with consecutive words replaced. The last three fall below the threshold.
    cases = [(100, 49, 2), (58, 28, 2), (100, 47, 6), (160, 20, 4)]
    cases += [(57, 28, 2), (100, 46, 7), (70, 30, 5)]
    sources = [generate_text(case[0], case) for case in cases]
    copies = [
        replace_words(text, *range(start, start + length))
        for text, (_, start, length) in zip(sources, cases)
    ]
    texts = [
        *sources,
        *[
            f"{generate_text(9, n)} {text} {generate_text(9, [n])}"
            for n, text in enumerate(copies)
        ],
    ]
    expected = list(find_near_duplicate_word_positions(texts))
    assert [len(positions) for positions in expected[-7:]] == [
        100,
        58,
        100,
        160,
        0,
        0,
        0,
    ]
    assert get_removed_word_positions(spark, texts) == expected


@pytest.mark.slow
def test_line_before_repeated_word_is_removed_only_if_one_source_has_both(spark):
    # Synthetic data: spam consisting of a single repeated word.
    line = generate_text(13, "line")
    spam = "again " * 120
    texts = [
        "again " * 8 + generate_text(60, "short"),
        spam,
        f"{line} one {spam}",
        f"{line} two {spam}",
    ]
    assert get_removed_word_positions(spark, texts) == [
        set(),
        set(),
        set(range(14, 134)),
        set(range(134)),
    ]


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 14), st.integers(0, 4)), max_size=5),
        max_size=4,
    )
)
def test_similar_spans_match_brute_force(run_lengths):
    rows = [
        [flag for hit, miss in row for flag in [True] * hit + [False] * miss]
        for row in run_lengths
    ]
    expected = {
        (row_index, pos)
        for row_index, row in enumerate(rows)
        for first, last in combinations(np.flatnonzero(row), 2)
        if last - first >= 9
        and 9 * sum(row[first : last + 1]) >= 8 * (last - first + 1)
        for pos in range(first, last + 5)
    }
    matched = Ragged(
        np.array(sum(rows, []), bool), lengths_to_offsets([len(row) for row in rows])
    )
    spans = zip(*CompactWindows(min_words=14).stretches(matched))
    assert {
        (row, pos) for row, start, end in spans for pos in range(start, end)
    } == expected


@pytest.mark.slow
def test_handles_near_duplicates_and_edge_case_rows(spark):
    shared = generate_text(150, "shared")
    short = generate_text(49, "short")
    long = generate_text(120_000, "long")
    words = replace_words(shared, 30).split()
    near_duplicate = (
        " ".join([*words[:100], "inserted", *words[100:]]).upper().replace("É", "é")
    )
    unchanged = [
        (1, f"{shared} {short}\n"),
        (2, f"before {short} after"),
        (3, " ".join([generate_text(60, "own")] * 3)),
        (4, None),
        (None, ""),
        (5, long),
        (5, long),
        (6, "again " * 3000),
    ]
    changed = {
        (7, f"Één\n{near_duplicate}\n\ntwo "): "Één\ntwo ",
        (7, f"three {shared}"): "three",
        (None, f"{shared} four"): "four",
        (8, f"five {long} six"): "five six",
    }
    dropped = [(9, f" {shared}"), (10, "again " * 70)]
    actual = drop_repeated_passages(
        documents(spark, [*changed, *dropped, *unchanged])
    ).collect()
    expected = unchanged + [(doc_id, text) for (doc_id, _), text in changed.items()]
    assert_same_rows([row[:2] for row in actual], expected)
    assert_extra_columns_unchanged(actual)


def test_empty_input_returns_no_rows(spark):
    assert cut_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.slow
def test_candidate_pairs_are_bounded_for_runs_of_frequent_words(spark, monkeypatch):
    # Synthetic data: two spam words that occur in many texts but co-occur only in the last two.
    texts = [
        f"{word} " * 55 + generate_text(5, (word, n))
        for n in range(40)
        for word in ("on", "off")
    ]
    texts += [f"lone{n} " * 55 for n in range(2)]
    texts += [f"lone{n} " * 60 + "on " * 30 + "off " * 60 for n in range(2)]
    original_verify = passages._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("doc", "source_doc").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(passages, "_verified", verify_spy)
    assert get_removed_word_positions(spark, texts) == list(
        find_near_duplicate_word_positions(texts)
    )
    assert max(pair_counts[1:]) < 10


def count_last_search_pairs(spark, monkeypatch, texts):
    """Count the exhaustive search's candidate pairs, asserting that removals match brute force."""
    original_search = passages._all_holders
    pair_counts = [0]

    def search_spy(*args):
        pairs_df = original_search(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(passages, "_all_holders", search_spy)
    assert get_removed_word_positions(spark, texts) == list(
        find_near_duplicate_word_positions(texts)
    )
    return pair_counts[-1]


@pytest.mark.slow
def test_candidate_pairs_are_bounded_for_frequent_passages_and_phrases(
    spark, monkeypatch
):
    # Synthetic data: boilerplate, a rare word, and spam that repeats a phrase. In earlier texts,
    # each rare word is adjacent to either the boilerplate or the spam, but never both.
    boilerplate = generate_text(60, "notice")
    spam = "buy now " * 60
    texts = [
        text
        for n in range(20)
        for text in (f"{boilerplate} rare{n}", f"rare{n} {spam}")
    ]
    texts += [f"{boilerplate} rare{n} new{n} rare{n} {spam}" for n in range(20)]
    assert count_last_search_pairs(spark, monkeypatch, texts) <= 40


def test_probe_pairs_use_the_nearest_repeated_word_run():
    shingles = np.concatenate([np.arange(9), np.repeat([100, 101], [80, 90])])
    frequencies = np.repeat([5000, 900_000], [9, 170])
    is_removed = np.arange(183) >= 9
    pairs = CompactWindows().probe_pairs(shingles, frequencies, is_removed)
    assert sorted(pair[:3] for pair in pairs) == [(probe, 9, 88) for probe in range(9)]


def test_frequent_shingles_are_not_probed_when_rare_shingles_suffice():
    frequencies = np.repeat([1, 5000, 0, 1, 5000], [2, 56, 12, 8, 56])
    is_removed = np.repeat([False, True, False, True], [2, 60, 16, 60])
    pairs = list(
        CompactWindows().probe_pairs(
            np.arange(len(frequencies)), frequencies, is_removed
        )
    )
    assert {frequencies[pair.probe] for pair in pairs} == {1}


def test_match_after_insertion_recovers_earlier_alignments():
    shingles = np.arange(10, 80)
    source_shingles = np.insert(np.arange(10, 80), [30, 60, 60], [97, 98, 99])
    sequences = [
        Ragged(values, lengths_to_offsets([len(values)]))
        for values in (shingles, source_shingles)
    ]
    nearby_shifts = CompactWindows().shifts_near(
        *sequences, np.array([0]), np.array([3])
    )
    assert nearby_shifts.tolist() == [[0, 0, 0], [0, 1, 3]]


_RUNS = st.lists(
    st.tuples(st.integers(1, 5), st.sampled_from([1, 1, 2, 4, 9, 30])), max_size=8
)


@given(
    _RUNS,
    st.lists(st.integers(0, 9), min_size=6, max_size=6),
    st.randoms(use_true_random=True),
)
def test_any_source_that_removes_more_words_matches_a_full_probe_pair(
    runs, frequency_by_shingle, rng
):
    matcher = CompactWindows(min_words=14)
    doc_shingles = np.array(
        [shingle for shingle, size in runs for _ in range(size)], np.int64
    )

    def find_spans(matched):
        return zip(
            *matcher.stretches(Ragged(matched, lengths_to_offsets([len(matched)])))[1:]
        )

    for start, end in find_spans(np.array(frequency_by_shingle)[doc_shingles] > 0):
        shingles, is_removed = doc_shingles[start : end - 4], np.zeros(
            end - start, bool
        )
        frequencies = np.array(frequency_by_shingle)[shingles]
        for pos in rng.sample(range(len(is_removed)), rng.randint(0, 2)):
            is_removed[pos : pos + 20] = True
        pairs = (
            []
            if is_removed.all()
            else list(matcher.probe_pairs(shingles, frequencies, is_removed))
        )
        for _ in range(20):
            matched = frequencies > 0
            for pos in rng.sample(range(len(shingles)), 3):
                matched[pos : pos + rng.choice([0, 1, 3, 30])] = False
            if any(not is_removed[low:high].all() for low, high in find_spans(matched)):
                positions = np.flatnonzero(matched)
                assert any(
                    (
                        abs(positions[(positions >= first) & (positions <= last)] - pos)
                        <= max_distance + 1
                    ).any()
                    for probe, first, last, max_distance in pairs
                    for pos in positions[positions >= probe]
                    if (shingles[probe : pos + 1] == shingles[probe]).all()
                )


def test_broadcast_row_limit_applies_regardless_of_compressed_size(spark):
    keys_df = materialize(spark.range(joins.MAX_BROADCAST_ROWS + 1), "keys")
    assert joins.is_small(keys_df) and not joins.has_few_rows(keys_df)


def test_dropping_emptied_documents_evaluates_the_udf_once(spark):
    deduped_df = drop_repeated_passages(
        documents(spark, [(n, generate_text(60, "same")) for n in range(2)])
    )
    assert get_executed_plan(deduped_df).count("ArrowEvalPython") == 1
