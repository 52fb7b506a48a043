import pytest
from pyspark.sql import functions as F

from shoptide.llm import quality
from shoptide.sources.tables import read_table
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(seed) -> str:
    """Generate synthetic spam text."""
    return "$$$ ".join(generate_text(40, seed).upper().split())


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_spam(seed) if seed % 4 == 0 else generate_text(40, seed)
        for seed in range(80)
    ]
    return documents(
        spark, [*enumerate(texts), (80, None), (None, "nameless"), (1, texts[1])]
    )


@pytest.fixture(scope="module")
def model(spark, training):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(90)]
    return quality.fit_labels(
        training, table(spark, [*labels, (None, 1), (3, None)], LABELS_SCHEMA)
    )


def test_held_out_accuracy_is_high_for_each_class(spark, small_dir):
    scored_df = quality.quality_scores(spark, small_dir)
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    accuracy_expr = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert (
        min(
            accuracy
            for _, accuracy in held_out_df.groupBy("quality")
            .agg(accuracy_expr)
            .collect()
        )
        > 0.9
    )


def test_preference_model_drops_lowest_ranked_fraction(spark, training):
    pairs = [(doc_id + 1, doc_id) for doc_id in range(0, 80, 4)] + [(None, 1), (2, 999)]
    ranker = quality.fit_preferences(
        training, table(spark, pairs, "winner long, loser long")
    )
    ranked_rows = [
        (n, " ".join([generate_spam(n)] * n + [generate_text(40 * (9 - n), n)]))
        for n in range(10)
    ]
    filtered_df = quality.drop_low_quality(
        documents(spark, ranked_rows), ranker, drop_share=0.3
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(7))


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    high_quality = [
        (None, generate_text(40, "a")),
        *[(1, generate_text(40, "b"))] * 2,
        (2, generate_text(150_000, 2)),
    ]
    low_quality = [
        (3, None),
        (4, " \n"),
        (5, generate_text(300, "c") + generate_spam("d") * 500),
    ]
    docs_df = documents(spark, high_quality + low_quality)
    filtered_rows = quality.drop_low_quality(docs_df, model).collect()
    assert sorted(row.text for row in filtered_rows) == sorted(
        text for _, text in high_quality
    )
    assert_extra_columns_unchanged(filtered_rows)
    scores = dict(
        quality.score_quality(docs_df, model).select("doc_id", "score").collect()
    )
    assert (
        0
        == scores[3]
        == scores[4]
        < scores[5]
        < quality.SCORE_THRESHOLD
        < scores[1]
        <= 1
    )


def test_clean_corpus_retains_all_documents(spark, model):
    docs_df = documents(
        spark, [(doc_id, generate_text(40, f"clean {doc_id}")) for doc_id in range(40)]
    )
    assert quality.drop_low_quality(docs_df, model).count() == 40


def test_handles_empty_tables(spark, training, model):
    assert quality.score_quality(documents(spark, []), model).collect() == []
    untrained_model = quality.fit_labels(training, table(spark, [], LABELS_SCHEMA))
    assert (
        quality.drop_low_quality(training, untrained_model).count()
        == training.count() - 1
    )
