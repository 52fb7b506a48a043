import math
import random
from collections import Counter

import pytest

from shoptide.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import assert_extra_columns_unchanged, table, words_of
from tests.support.compare import get_executed_plan

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"B": 3, "a": 1, "b": 2, "empty": 3, "é": 1, None: 2}


def allocate_capped_budget(sizes, weights, budget=1.5, max_epochs=2):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        remaining_weight = sum(map(weights.get, uncapped))
        shares = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in uncapped
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining_budget -= sum(capped.values())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = rng.choices(["a", "B", "b", "é", None], [20, 1, 8, 3, 7], k=900)
    random_rows = [
        (n, source, "w\t" * rng.randint(0, 80)) for n, source in enumerate(sources)
    ]
    return [*random_rows, (900, "empty", None), (901, "a", "long " * 20_000)]


def test_sources_meet_targets_regardless_of_partitioning(spark, rows, request):
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    assert dict(assign_cyclic_weights(docs_df).collect()) == WEIGHTS
    plan = plan_mix(docs_df, assign_cyclic_weights(docs_df)).orderBy("doc_id").collect()
    assert [row["size"] for row in plan] == [len(words_of(text)) for *_, text in rows]
    assert_extra_columns_unchanged(plan)

    sizes = {s: sum(row["size"] for row in plan if row.source == s) for s in WEIGHTS}
    for source, target in allocate_capped_budget(sizes, WEIGHTS).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        sampled_size = sum(row["size"] * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)
        epochs = target / (sizes[source] or 1)
        nonempty_copies = [row.copies for row in source_rows if row["size"]]
        assert set(nonempty_copies) <= {math.floor(epochs), math.ceil(epochs)}
        assert abs(sum(nonempty_copies) - epochs * len(nonempty_copies)) < 1

    request.getfixturevalue("tiny_slices")
    assert (
        plan_mix(docs_df.repartition(5), assign_cyclic_weights(docs_df))
        .orderBy("doc_id")
        .collect()
        == plan
    )


def test_computes_weights_and_targets_in_slices_for_many_sources(spark, tiny_slices):
    rng = random.Random(4)
    sizes = {f"host {n}": int(rng.paretovariate(1.2)) for n in range(3000)}
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    docs_df = table(
        spark,
        [(None, source, "w " * size) for source, size in sizes.items()],
        DOCUMENTS_SCHEMA,
    )
    weights_df = assign_cyclic_weights(docs_df)
    assert dict(weights_df.collect()) == weights
    assert (
        "SinglePartition"
        not in get_executed_plan(weights_df).partition("BroadcastQueryStage")[0]
    )
    targets = dict(plan_mix(docs_df, weights_df).select("source", "target").collect())
    assert targets == pytest.approx(allocate_capped_budget(sizes, weights))


def test_upsamples_null_id_and_duplicate_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (None, "a", "x y"),
        (None, "a", "z"),
        (1, "a", "r"),
        (1, "a", "r"),
        (2, "a", " "),
    ]
    docs_df = table(
        spark, [*rows, (1, "unlisted", "r"), (3, "zero", "q")], DOCUMENTS_SCHEMA
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("zero", 0.0)], "source string, weight double"
    )
    mixed = mix_sources(
        docs_df.withColumn("epoch", docs_df.text), weights_df, MixtureConfig(budget=9)
    ).collect()
    expected = Counter((*row, epoch) for row in rows[:4] for epoch in (1, 2))
    assert Counter((*row[:3], row.epoch) for row in mixed) == expected


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df)).collect() == []
