"""Mix sources to target weights using systematic sampling and only DataFrame operations.

The word budget is allocated to sources by weight. Every document in a source then has the same
expected number of copies, usually fractional. A running sum of expected copies is computed per
source from a random offset, and a document is emitted once for each integer the sum crosses. Each
document's copy count is therefore its expected value rounded up or down. Because documents are
ordered by size, a source deviates from its target by less than its longest document.

Words are delimited by ASCII whitespace. Null or blank texts have no words and are never sampled.
A null source is treated like any other, and sources without a positive weight are not sampled.
Duplicate rows (same id, source and text) are all counted and get the same number of copies. Other
ties are broken by a seeded hash, so results are deterministic regardless of input partitioning.
Empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.columns import (
    DOC_KEY_COLUMNS,
    join_by_document_key,
    document_key,
    null_to_empty,
)
from shoptide.llm.scratch import SaveFn, workspace
from shoptide.operators.ordered import with_running_aggregates, sum_before
from shoptide.operators.skew import salted_lookup
from shoptide.sources.tables import read_table
from shoptide.storage import materialize

# Copy counts use fixed-point arithmetic so that sums do not depend on summation order.
_COPY_SCALE = 1 << 24
# Relative changes this small are floating-point noise from a different summation order.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Mix settings: ``budget`` times the corpus word count, capped at ``max_epochs`` per source."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin in source order, nulls last."""
    sorted_sources = (
        documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    # These ids have partition-dependent gaps. The running count turns them into consecutive indexes.
    sources = materialize(
        sorted_sources.withColumn("at", F.monotonically_increasing_id()), "sources"
    )
    indexed = with_running_aggregates(sources, [], ["at"], place=sum_before(F.lit(1)))
    weight = F.lit([float(weight) for weight in cycle])[
        F.zeroifnull("place") % len(cycle)
    ]
    return indexed.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").alias("name")).alias("source")


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of ``weight`` that exhaust the budget or reach every source's ``cap``.

    Each iteration redistributes the budget left by capped sources among the uncapped ones. This is
    Newton's method on a concave function, so even millions of sources need only a few iterations.
    """
    words_per_weight = 0.0
    while True:
        is_uncapped = F.col("weight") * words_per_weight < F.col("cap")
        remaining_words = budget * F.sum("source_size") - F.sum(
            F.col("cap") * (~is_uncapped).cast("int")
        )
        remaining_weight = F.sum(F.when(is_uncapped, F.col("weight")))
        next_estimate = sources.agg(remaining_words / remaining_weight).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight * (
            1 + _ROUNDING_TOLERANCE
        ):
            return words_per_weight
        words_per_weight = next_estimate


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, config: MixtureConfig, save: SaveFn
) -> DataFrame:
    """Add a ``target`` to each ``(source, source_size)``, redistributing any excess over a cap."""
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * config.max_epochs).otherwise(0.0)
    sources = save(
        sizes.join(source_weights, "source", "left").withColumns(
            {"weight": weight, "cap": cap}
        )
    )
    target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(sources, config.budget)
    )
    return sources.select("source", "source_size", target.alias("target"))


def _sample_copy_counts(
    documents: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return ``size``, ``source_size``, ``target`` and the sampled ``copies`` per document key."""
    word_count = F.regexp_count(
        null_to_empty("text"), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    seed = F.lit(config.seed)
    with workspace(documents.sparkSession, "mixing") as save:
        projected = documents.select(
            *document_key("source"), _source_join_key(), word_count.alias("size")
        )
        doc_sizes = save(
            projected.groupBy(*projected.columns).agg(
                F.sum("size").alias("with_repeats")
            )
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("with_repeats").alias("source_size")
        )
        targets = _allocate_targets(source_sizes, weights, config, save)
        with_expected = salted_lookup(doc_sizes, targets, ["source"]).withColumns(
            {
                "due": F.round(expected_copies * _COPY_SCALE).cast("long"),
                "lot": F.xxhash64(seed, *DOC_KEY_COLUMNS),
            }
        )
        sort_keys = ["size", "lot", *DOC_KEY_COLUMNS]
        cumulative = with_running_aggregates(
            save(with_expected), ["source"], sort_keys, before=sum_before(F.col("due"))
        )
        offset = F.pmod(F.xxhash64(seed, "source"), F.lit(_COPY_SCALE))
        copy_counts = cumulative.withColumn(
            "before", F.zeroifnull("before") + offset
        ).withColumn(
            "copies",
            F.expr(f"(before + due) div {_COPY_SCALE} - before div {_COPY_SCALE}"),
        )
        return materialize(
            copy_counts.select(
                *DOC_KEY_COLUMNS, "size", "source_size", "target", "copies"
            ),
            "mix",
        )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Annotate every row of ``(doc_id, source, text, ...)`` with its sampling plan.

    Adds ``size`` in words, the source's ``source_size`` and ``target``, and ``copies``, overwriting
    existing columns with those names. ``weights`` has the columns ``source`` and ``weight``.
    """
    joined, copy_counts = join_by_document_key(
        documents, _sample_copy_counts(documents, weights, config), "source"
    )
    plan_columns = {
        name: copy_counts[name] for name in ("size", "source_size", "target", "copies")
    }
    return joined.withColumns(plan_columns).drop(copy_counts)


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row per sampled copy of each document, with ``epoch`` numbering copies from 1."""
    joined, copy_counts = join_by_document_key(
        documents, _sample_copy_counts(documents, weights, config), "source"
    )
    epochs = F.explode(F.sequence(F.lit(1), copy_counts.copies.cast("int")))
    return (
        joined.filter(copy_counts.copies > 0)
        .withColumn("epoch", epochs)
        .drop(copy_counts)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled (``taken``) per document for a 150% mix with weights 3, 1, 2, 3, ..."""
    documents = read_table(spark, sf_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
