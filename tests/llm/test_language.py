import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptide.llm import language
from shoptide.sources.tables import read_table
from tests.llm.corpus import assert_extra_columns_unchanged, documents, table

LABELLED_SCHEMA = "lang string, text string"
# Syllables for synthetic languages; "two" is written in two scripts.
SYLLABLES = {
    "one": "ka ki ku ta na",
    "two": "bro sle vy dzo",
    "two-cyrillic": "бро сле вы дзо",
}


def generate_language_text(name: str, seed: object, word_count: int = 40) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[name].split(), k=3)) for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (name[:3], generate_language_text(name, seed))
        for name in SYLLABLES
        for seed in range(60)
    ]
    mislabelled = [
        ("one", generate_language_text("two", -seed)) for seed in range(1, 4)
    ]
    edge_cases = [
        rows[0],
        (None, generate_language_text("one", "x")),
        ("one", None),
        ("digits", "123"),
        ("two", ""),
    ]
    return language.fit_languages(
        table(spark, rows + mislabelled + edge_cases, LABELLED_SCHEMA)
    )


def test_identifies_language_of_held_out_documents(spark, small_dir):
    predictions_df = language.predicted_languages(spark, small_dir).filter("held_out")
    joined_df = predictions_df.join(read_table(spark, small_dir, "documents"), "doc_id")
    assert joined_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_counts_ngrams_within_word_boundaries_per_text():
    ngrams = language._count_ngrams(pa.array(["Ab, aB!", None, "b"]))
    # a, b, _a, ab, b_, _ab and ab_ twice; then b, _b, b_ and _b_ once.
    assert Counter(zip(ngrams.rows.tolist(), ngrams.weights.tolist())) == {
        (0, 2): 7,
        (2, 1): 4,
    }


def test_handles_multiple_scripts_unknown_languages_and_edge_cases(spark, model):
    expected = {
        generate_language_text("one", "new").upper(): "one",
        generate_language_text("two", "new"): "two",
        generate_language_text("two-cyrillic", "new"): "two",
        generate_language_text("one", "start", 3)
        + " "
        + generate_language_text("two", "rest", 100_000): "two",
        "ελληνικά γράμματα ka": "und",
        "12 + 3": "und",
        "": "und",
        None: "und",
    }
    docs_df = documents(spark, [(None, text) for text in expected] * 2)
    actual = language.identify_languages(docs_df, model).collect()
    assert Counter((row.text, row.language) for row in actual) == dict.fromkeys(
        expected.items(), 2
    )
    assert_extra_columns_unchanged(actual)
    nearest = {row.text: (row.nearest_language, row.score > 0) for row in actual}
    assert (nearest["ελληνικά γράμματα ka"], nearest["12 + 3"]) == (
        ("one", True),
        ("und", False),
    )


def test_empty_tables(spark, model):
    assert language.identify_languages(documents(spark, []), model).collect() == []
    empty_model = language.fit_languages(table(spark, [], LABELLED_SCHEMA))
    row = language.identify_languages(
        documents(spark, [(1, "ka")]), empty_model
    ).first()
    assert (row.nearest_language, row.language, row.score) == ("und", "und", 0)


def test_prefilter_reduces_shuffled_rows_and_keeps_sample_exact(spark):
    hashed_df = (
        spark.range(200_000)
        .selectExpr(
            "if(id < 7, 'rare', 'common') AS lang",
            "if(id % 3 = 0, 'copy', string(id)) AS text",
        )
        .selectExpr("*", "xxhash64(text) AS lot")
    )
    distinct_counts = {"rare": 5, "common": 133_000}
    assert (
        language._filter_sample_candidates(hashed_df, distinct_counts, 50).count() < 300
    )
    sample = (
        language._sample_per_language(hashed_df, distinct_counts, 50)
        .orderBy("place")
        .collect()
    )
    for lang in distinct_counts:
        expected = (
            hashed_df.filter(hashed_df.lang == lang).distinct().orderBy("lot").take(50)
        )
        assert [row.text for row in sample if row.lang == lang] == [
            row.text for row in expected
        ]
