import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptide.llm import tallies
from shoptide.llm.hash_arrays import ShardedHashTable
from shoptide.llm.ngram_model import NgramModel
from shoptide.llm.ngram_training import train_ngram_model
from tests.llm.corpus import documents, words_of

BEGIN, END = object(), object()


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            token for text in texts for token in [*words_of(text), END]
        )
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + words_of(text) + [END]
        return zip(*[tokens[start:] for start in range(self.order)])

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = counts[ngram[-1]]
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / counts.total()

    def scores(self, text):
        counts = [self.words[token] for token in [*words_of(text), END]]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        ngrams = Counter(self.grams(text))
        log10 = sum(
            freq * math.log10(self.probability(ngram)) for ngram, freq in ngrams.items()
        )
        baseline = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            baseline,
            log10,
            10 ** (-log10 / len(counts)),
        )


def zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    ranks = [int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 60))]
    return " ".join(rng.choice("wW") + str(rank) for rank in ranks)


def score_texts(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    return [tuple(scores) for _, scores in sorted(rows)]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    training_texts = [
        *map(zipf_text, range(200)),
        zipf_text(0),
        None,
        "",
        "É é",
        "w1 w2 " * 200_000,
    ]
    model_dir = tmp_path / "a model"
    train_ngram_model(
        documents(spark, [(None, text) for text in training_texts]),
        str(model_dir),
        order,
    )
    texts = [*training_texts[-8:], *map(zipf_text, range(200, 220)), "never seen"]
    reference = ReferenceKneserNeyModel(training_texts, order)
    actual = score_texts(spark, NgramModel.load(model_dir.as_uri()), texts)
    assert actual == [pytest.approx(reference.scores(text)) for text in texts]

    context = (BEGIN, "w1", "w2")[4 - order :]
    total = sum(
        reference.probability((*context, word))
        for word in [*reference.words, "unknown"]
    )
    assert total == pytest.approx(1)


def test_model_trained_on_empty_corpus(spark, tmp_path):
    model = train_ngram_model(documents(spark, []), str(tmp_path), order=2)
    assert score_texts(spark, model, ["a b", None]) == [
        (3, 0, 0, 0, 1),
        (1, 0, 0, 0, 1),
    ]
    assert score_texts(spark, model, []) == []


def test_distinguishes_hashes_with_same_upper_bits(tmp_path):
    table = ShardedHashTable(str(tmp_path), shards=1, width=1, exact=True)
    hashes = np.array([7 << 32 | 5, 7 << 32 | 1, 7 << 32 | 3, 2], np.uint64)
    for _ in range(2):
        table.write_shard(0, hashes, [np.array([50, 10, 30, 2**40], np.uint64)])
    counts = table.find(
        np.append(hashes, np.array([7 << 32 | 9, 2**64 - 1], np.uint64))
    )
    assert counts.tolist() == [[50, 10, 30, 2**40, 0, 0]]


def test_aggregates_counts_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(tallies, "_BUFFER_ROWS", 16)
    rows = np.random.default_rng(0).integers(0, 6, (3, 500)).astype(np.uint64)
    merged_counts = tallies.merge_count_blocks(
        tallies.partition_counts(np.split(rows, 50, axis=1), 2, shards=3), 2, columns=3
    )
    expected = Counter()
    for a, b, count in rows.T.tolist():
        expected[a, b] += count
    assert sorted(zip(*merged_counts)) == sorted(
        (*key, count) for key, count in expected.items()
    )
