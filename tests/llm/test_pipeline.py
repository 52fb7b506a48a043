import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoptide.sources.tables import read_table
from shoptide.storage import materialize
from tests.llm.corpus import CONFLICTING_NAMES, replace_words, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

pytestmark = pytest.mark.slow


def run_stages(spark, docs_df, folder):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        yield docs_df


def make_high_quality_passages(spark, folder, count):
    """Build unrelated high-quality passages by reversing the words of positively labeled documents."""
    positive_labels_df = read_table(spark, folder, "labels").filter("quality = 1")
    docs_df = (
        read_table(spark, folder, "documents")
        .join(positive_labels_df, "doc_id")
        .filter("n_chars > 2000")
    )
    passages = (
        row.text.split()[200:0:-1] for row in docs_df.orderBy("doc_id").collect()
    )
    passages_by_suffix = {tuple(words[-3:]): " ".join(words) for words in passages}
    return list(passages_by_suffix.values())[:count]


def test_each_stage_removes_expected_content(spark, small_dir):
    a, b, c, d, e = make_high_quality_passages(spark, small_dir, 5)
    benchmark_text = (
        read_table(spark, small_dir, "benchmark").agg(F.max("text")).first()[0]
    )
    spam = "$$$ ".join(e.split())
    texts = {
        1: a,
        2: a,
        3: replace_words(a, 90),
        4: f"{b} {a}",
        5: f"{c} {benchmark_text}",
        6: spam,
        7: None,
        8: "",
    }
    rows = [(doc_id, text, None, "one", None) for doc_id, text in texts.items()]
    docs_df = table(
        spark, [*rows, rows[0], (None, d, None, None, None)], DOCUMENTS_SCHEMA
    )

    *filtered_dfs, mixed_df = run_stages(spark, docs_df, small_dir)
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert [
        [row.doc_id for row in df.orderBy("doc_id").collect()] for df in filtered_dfs
    ] == [
        [None, 1, 1, 2, 3, 4, 5],
        [None, 1, 4, 5],
        [None, 1, 4, 5],
        [None, 1, 4],
    ]
    sampled = {(row.doc_id, row.text, row.n_chars) for row in mixed_df.collect()}
    assert sampled == {(1, a, len(a)), (4, b, len(b)), (None, d, len(d))}
    # The 900-word budget is split 3:1, so the first source gets 675 words, or 3.375 documents.
    assert mixed_df.filter("source = 'one'").count() in (3, 4)
    assert set(CONFLICTING_NAMES) < set(mixed_df.columns)


def test_empty_input_tables_produce_empty_output(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, tiny_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
