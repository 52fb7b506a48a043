"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Texts are tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. A null
or blank text contains only EOS. All out-of-vocabulary words map to one unknown token, whose
probability comes from the uniform distribution that the unigrams back off to. A model trained on an
empty corpus assigns probability 1 to every text.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.llm.arrays import Ragged, hash_tuples, downcast_unsigned
from shoptide.llm.columns import let
from shoptide.llm.files import open_random_access, published_file
from shoptide.llm.hash_arrays import ShardedHashTable
from shoptide.llm.words import tokenize_words, text_udf

# Values stored per lower-order n-gram: its continuation count (distinct preceding tokens), then the
# total count of the n-grams that extend it and how many of those have a count of 1, 2 and 3+.
CONTEXT_COUNTS = 5

_END_HASH = 0
# Token ids: 0 is the unknown token, followed by beginning-of-sequence (BOS) and the vocabulary.
_BEGIN, FIRST_WORD = 1, 2
# Use large chunks to batch many n-gram lookups per shard.
_SCORING_CHUNK_BYTES = 1 << 21
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_log10 double, log10 double"


def hash_tokens(texts: pa.Array) -> Ragged:
    return tokenize_words(texts).hashes.padded(0, 1, _END_HASH)


def vocabulary_table(folder: str, num_shards: int) -> ShardedHashTable:
    """Return the table that stores each word's count and token id."""
    return ShardedHashTable(f"{folder}/vocabulary", num_shards, width=2, exact=True)


def ngram_table(
    folder: str, num_shards: int, length: int, order: int
) -> ShardedHashTable:
    return ShardedHashTable(
        f"{folder}/{length}-grams", num_shards, 1 if length == order else CONTEXT_COUNTS
    )


def encode_tokens(
    texts: pa.Array, vocabulary: ShardedHashTable, order: int
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Encode texts as token ids, left-padding each with ``order - 1`` BOS tokens.

    Returns a history matrix whose row ``k`` holds the token ids lagged by ``k`` positions, the
    positions of each text's non-padding tokens, and the training counts of those tokens.
    """
    tokens = hash_tokens(texts)
    counts, token_ids = vocabulary.find(hash_tuples([tokens.values]))
    padded = tokens.with_values(downcast_unsigned(token_ids)).padded(
        order - 1, 0, _BEGIN
    )
    history = np.stack([np.roll(padded.values, lag) for lag in range(order)])
    ngram_starts = padded.run_indexes(order)
    return history, ngram_starts.with_values(ngram_starts.values + order - 1), counts


@dataclass(frozen=True)
class NgramStats:
    """Summary statistics for n-grams of one order, including ``distinct`` and ``total`` counts.

    ``rare`` holds the counts of counts: how many n-grams have a count of 1, 2, 3 and 4.
    """

    shards: int
    distinct: int
    total: int
    rare: list[int]

    def discounts(self) -> np.ndarray:
        """Estimate discounts for counts of 0, 1, 2 and 3+, using fixed defaults for sparse data."""
        if all(self.rare):
            counts_of_counts = np.array(self.rare, np.float64)
            counts = np.arange(1, 4)
            scale = counts_of_counts[0] / (
                counts_of_counts[0] + 2 * counts_of_counts[1]
            )
            estimated = (
                counts
                - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
            )
            if (estimated > 0).all():
                return np.insert(estimated, 0, 0)
        return np.array([0, 0.5, 1, 1.5])

    def as_context(self) -> np.ndarray:
        n1, n2 = self.rare[:2]
        return np.array(
            [[self.total], [n1], [n2], [self.distinct - n1 - n2]], np.float64
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained model stored in ``folder``, with summary statistics (unigrams in ``levels[0]``)."""

    folder: str
    words: NgramStats
    levels: list[NgramStats]

    def save(self) -> None:
        stats = [asdict(level) for level in (self.words, *self.levels)]
        with published_file(f"{self.folder}/model.json") as file:
            file.write(json.dumps(stats).encode())

    @classmethod
    def load(cls, folder: str) -> "NgramModel":
        with open_random_access(f"{folder}/model.json") as file:
            word_stats, *levels = [
                NgramStats(**level) for level in json.loads(file.read())
            ]
        return cls(folder, word_stats, levels)

    def _probabilities(
        self, tables: list[ShardedHashTable], history: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute token probabilities at ``positions``, interpolating from the unigrams upwards."""
        probability = np.full(len(positions), 1 / (self.words.distinct + 1))
        context = self.levels[0].as_context()
        for length, (level, table) in enumerate(zip(self.levels, tables), 1):
            stored_counts = table.find(hash_tuples(history[:length]))
            total, discounts = context[0], level.discounts()
            count = np.minimum(stored_counts[0, positions], total)
            discounted_count = count - discounts[np.minimum(count, 3).astype(np.int64)]
            backoff_mass = (discounts[1:, None] * context[1:]).sum(axis=0)
            interpolated = (discounted_count + backoff_mass * probability) / np.maximum(
                total, 1
            )
            probability = np.where(total > 0, interpolated, probability)
            context = stored_counts[1:].take(positions - 1, axis=1)
        return probability

    def score(self, text: Column | str) -> Column:
        """Return a struct column of scores for each text, leaving the input rows unchanged.

        ``log10`` is the text's log probability and ``perplexity`` its per-token perplexity.
        ``n_known`` is how many of its ``n_tokens`` were seen in training. ``unigram_log10`` is a
        baseline: the log probability under a unigram model with add-0.5 smoothing.
        """
        order = len(self.levels)
        vocabulary = vocabulary_table(self.folder, self.words.shards)
        tables = [
            ngram_table(self.folder, level.shards, length, order)
            for length, level in enumerate(self.levels, 1)
        ]

        def score_texts(texts: pa.Array) -> pa.Array:
            history, positions, counts = encode_tokens(texts, vocabulary, order)
            smoothed = (counts + 0.5) / (
                self.words.total + 0.5 * (self.words.distinct + 1)
            )
            per_token = {
                "n_tokens": np.ones(len(counts), np.int64),
                "n_known": (counts > 0).astype(np.int64),
                "unigram_log10": np.log10(smoothed),
                "log10": np.log10(
                    self._probabilities(tables, history, positions.values)
                ),
            }
            sums = [
                np.add.reduceat(values, positions.bounds[:-1])
                for values in per_token.values()
            ]
            return pa.StructArray.from_arrays(sums, list(per_token))

        def with_perplexity(scores: Column) -> Column:
            return scores.withField(
                "perplexity", F.pow(10.0, -scores.log10 / scores.n_tokens)
            )

        return let(
            text_udf(score_texts, _SCORES_SCHEMA, _SCORING_CHUNK_BYTES)(text),
            with_perplexity,
        )
