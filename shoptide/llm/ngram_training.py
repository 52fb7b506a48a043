"""Train a Kneser-Ney model on a full corpus, without sampling or pruning.

The first pass counts words and assigns token ids; the second counts the highest-order n-grams. Each
lower order is derived from the one above it. Every step pre-aggregates within tasks and shuffles by
the hash of the full n-gram, so frequent words and contexts do not cause skew. Each shard is written
as sorted arrays by the task that receives it; only summary statistics are collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.arrays import hash_tuples, downcast_unsigned
from shoptide.llm.columns import in_fold
from shoptide.llm.hash_arrays import ShardedHashTable
from shoptide.llm.ngram_model import (
    CONTEXT_COUNTS,
    FIRST_WORD,
    NgramStats,
    NgramModel,
    ngram_table,
    encode_tokens,
    hash_tokens,
    vocabulary_table,
)
from shoptide.llm.scratch import SaveFn, workspace
from shoptide.llm.tallies import (
    BLOCKS_SCHEMA,
    ColumnArrays,
    merge_count_blocks,
    partition_counts,
)
from shoptide.llm.words import text_chunk_slices
from shoptide.sources.tables import read_table
from shoptide.storage import full_uri, scratch_folder

_COUNTING_CHUNK_BYTES = 1 << 20
# Per-shard statistics: distinct n-grams, total count, and how many have a count of 1, 2, 3 and 4.
_NUM_TOTALS = 6


def _count_occurrences(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    key_width: int,
    num_shards: int,
) -> DataFrame:
    """Return blocks of partial counts for the keys that ``extract_keys`` finds in the texts."""

    def emit_unit_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch[0], limit=_COUNTING_CHUNK_BYTES):
                key_columns = extract_keys(batch[0][chunk_slice])
                yield [*key_columns, np.ones_like(key_columns[0], np.uint8)]

    return texts.mapInArrow(
        lambda batches: partition_counts(
            emit_unit_counts(batches), key_width, num_shards
        ),
        BLOCKS_SCHEMA,
    )


def _lower_order_counts(
    columns: ColumnArrays, length: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for each n-gram's suffix and context. Tokens are in reverse order."""
    *tokens, count = (column[columns[length] > 0] for column in columns[: length + 1])
    zeros = np.zeros(len(count), np.uint8)
    suffix_counts = [*tokens[:-1], zeros + 1, *[zeros] * (CONTEXT_COUNTS - 1)]
    context_counts = [*tokens[1:], zeros, count, count == 1, count == 2, count > 2]
    for partial_counts in (suffix_counts, context_counts):
        yield from partition_counts([partial_counts], length - 1, num_shards)


def _assign_token_ids(
    word_counts: ColumnArrays, shard_id: int, num_shards: int
) -> ColumnArrays:
    """Assign token ids to a shard's words. Frequent words get small ids, which compress well."""
    order = np.argsort(~word_counts[1], kind="stable")
    token_ids = downcast_unsigned(
        FIRST_WORD + shard_id + num_shards * np.arange(len(order))
    )
    return [*(column[order] for column in word_counts), token_ids]


def _write_ngram_level(
    blocks: DataFrame,
    table: ShardedHashTable,
    save: SaveFn,
    length: int = 1,
    lower_order_shards: int = 0,
    is_vocabulary: bool = False,
) -> tuple[NgramStats, DataFrame]:
    """Write the n-grams of one order. Return their statistics and the next lower order's blocks."""

    def store_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        if is_vocabulary:
            merged = _assign_token_ids(
                merge_count_blocks(batches, keys=1, columns=2), shard_id, table.shards
            )
        else:
            merged = merge_count_blocks(batches, length, length + table.width)
        table.write_shard(shard_id, hash_tuples(merged[:length]), merged[length:])
        count = merged[length].astype(np.int64)
        counts_of_counts = np.bincount(np.minimum(count, 5), minlength=5)[1:5]
        totals = pa.array(
            [[np.count_nonzero(count), count.sum(), *counts_of_counts]],
            pa.list_(pa.int64()),
        )
        null_columns = [
            pa.nulls(1, dtype) for dtype in (pa.int32(), pa.int32(), pa.binary())
        ]
        yield pa.record_batch(
            [*null_columns, totals], ["shard", "rows", "block", "totals"]
        )
        if length > 1:
            for batch in _lower_order_counts(merged, length, lower_order_shards):
                yield batch.append_column("totals", pa.nulls(len(batch), totals.type))

    sharded = blocks.repartitionById(table.shards, "shard")
    stored = save(
        sharded.mapInArrow(store_shard, f"{BLOCKS_SCHEMA}, totals array<long>")
    )
    sums = [F.zeroifnull(F.sum(F.col("totals")[index])) for index in range(_NUM_TOTALS)]
    distinct, total, *counts_of_counts = stored.agg(*sums).first()
    return NgramStats(table.shards, distinct, total, counts_of_counts), stored.filter(
        "totals IS NULL"
    ).drop("totals")


def train_ngram_model(
    documents: DataFrame, folder: str, order: int = 3, tokens_per_shard: int = 1_000_000
) -> NgramModel:
    """Count n-grams up to ``order`` in the ``text`` column and write the model to ``folder``.

    ``folder`` must be shared by all executors. Tables for bigrams and above get one shard per
    ``tokens_per_shard`` corpus tokens to bound task memory; the vocabulary and unigrams get one per
    shuffle partition. Duplicate rows are all counted, null text is treated as empty, and other
    columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = full_uri(spark, folder)
    vocabulary = vocabulary_table(
        folder, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def extract_highest_order_ngrams(chunk: pa.Array) -> np.ndarray:
        history, positions, _ = encode_tokens(chunk, vocabulary, order)
        return history.take(positions.values, axis=1)

    with workspace(spark, "ngrams") as save:
        blocks = _count_occurrences(
            texts, lambda chunk: hash_tokens(chunk).values[None], 1, vocabulary.shards
        )
        word_stats, _ = _write_ngram_level(blocks, vocabulary, save, is_vocabulary=True)

        num_shards = max(
            math.ceil(word_stats.total / tokens_per_shard),
            spark.sparkContext.defaultParallelism,
        )
        shards_by_order = [0, vocabulary.shards, *[num_shards] * (order - 1)]
        blocks = _count_occurrences(
            texts, extract_highest_order_ngrams, order, shards_by_order[order]
        )
        levels: list[NgramStats] = []
        for length in range(order, 0, -1):
            table = ngram_table(folder, shards_by_order[length], length, order)
            level, blocks = _write_ngram_level(
                blocks, table, save, length, shards_by_order[length - 1]
            )
            levels.insert(0, level)

    model = NgramModel(folder, word_stats, levels)
    model.save()
    return model


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on an 80% split."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(1, 5)
    model = train_ngram_model(
        documents.filter(~is_held_out), scratch_folder(spark, "ngram-model")
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("s")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "s.n_tokens",
        "s.n_known",
        F.lit(model.words.total).cast("long").alias("train_tokens"),
        F.col("s.unigram_log10").alias("base_score"),
        F.col("s.log10").alias("score"),
        "s.perplexity",
    )
