import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shoptide.llm.arrays import argsort_hashes, chunk_slices
from shoptide.llm.words import tokenize_words
from tests.llm.corpus import words_of

texts = st.lists(
    st.none() | st.text("aAé\x00 \n\t ", max_size=40), min_size=2, max_size=8
)


@given(texts)
def test_hashes_are_equal_iff_words_are_equal(input_texts):
    hashes = tokenize_words(pa.array(input_texts, pa.string())[1:]).hashes
    expected = [words_of(text) for text in input_texts[1:]]
    assert hashes.lengths().tolist() == [len(words) for words in expected]
    pairs = set(
        zip((word for words in expected for word in words), hashes.values.tolist())
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_shingles_respect_text_boundaries_and_word_order():
    texts = pa.array(["a b c", "d", None, "B c b a"])
    first, second, third, fourth = tokenize_words(texts).hashes.shingles(2)
    assert (len(first), len(second), len(third), len(fourth)) == (2, 0, 0, 3)
    assert set(first) & set(fourth) == {first[1]} == {fourth[0]}


def test_oversized_item_gets_its_own_chunk():
    chunks = list(chunk_slices(np.array([4, 4, 30, 1, 9, 1]), limit=10))
    assert chunks == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_hashes_sort_correctly_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()
