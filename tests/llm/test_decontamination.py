import random
import re

import duckdb
import pytest

from shoptide.llm import decontamination
from shoptide.plans.statements import sql_for
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    lower_ascii,
    generate_text,
    table,
)
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"
ITEM_TEXT = generate_text(14, "item")


def brute_force_contamination(text, items, ngram_size):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item = tokenize(item_text)
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(max(len(item) - ngram_size, 0) + 1)
        }
        length = min(len(item), ngram_size)
        for i in range(len(words) if item else 0):
            if tuple(words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2048, decontamination.MAX_BROADCAST_BYTES]
)
def test_overlap_matches_brute_force_scan(spark, broadcast_bytes):
    rng = random.Random(1)

    def make_text(count):
        return "".join(
            rng.choice("aAbcdéÉ") + rng.choice(" ,\n_") for _ in range(count)
        )

    items = [(i, make_text(size)) for i, size in zip(range(7, 13), (2, 3, 4, 5, 9, 30))]
    items += [items[-1], (None, make_text(3)), (1, None), (2, " .")]
    texts = [
        None,
        "",
        "!",
        *[make_text(count) for count in range(60)],
        make_text(100_000),
    ]
    overlap_df = decontamination.find_overlap(
        documents(spark, enumerate(texts)),
        table(spark, items, ITEMS_SCHEMA),
        4,
        broadcast_bytes,
    )
    assert {
        row.doc_id: (row.n_words, row.hit_words, row.item_ids)
        for row in overlap_df.collect()
    } == {
        i: brute_force_contamination(doc_text, items, 4)
        for i, doc_text in enumerate(texts)
    }


def test_large_benchmark_shuffles_only_candidate_matches(spark, tiny_slices):
    prompt = generate_text(10, "prompt")
    items = [(i, f"{prompt} {generate_text(30, i)}") for i in range(100)]
    texts = [f"{generate_text(500, f'text {i}')} {prompt}" for i in range(100)]
    overlap_df = decontamination.find_overlap(
        documents(spark, enumerate(texts)),
        table(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=200_000,
    )
    assert {
        row.doc_id: (row.n_words, row.hit_words, row.item_ids)
        for row in overlap_df.collect()
    } == {
        i: (510, list(range(500, 510)), sorted(map(str, range(100))))
        for i in range(100)
    }
    candidates_df = spark.read.parquet(*overlap_df.inputFiles())
    assert candidates_df.count() < 0.01 * 510 * len(texts)


def test_removes_contaminated_documents_or_spans(spark):
    nine_words = " ".join(ITEM_TEXT.split()[:9])
    rows = [
        (1, f"-- Before: {ITEM_TEXT.replace('a', 'A')}! After."),
        (1, "clean"),
        (None, ITEM_TEXT),
    ]
    rows += [(None, None), (2, nine_words), (2, nine_words)]
    docs_df = documents(spark, rows)
    benchmark_df = table(spark, [(1, ITEM_TEXT)], ITEMS_SCHEMA)

    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [rows[1], *rows[3:]])
    stripped_rows = decontamination.remove_contaminated_spans(
        docs_df, benchmark_df
    ).collect()
    expected = [(1, "-- Before: After."), rows[1], (None, ""), *rows[3:]]
    assert_same_rows([row[:2] for row in stripped_rows], expected)
    assert_extra_columns_unchanged(stripped_rows)


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, ITEM_TEXT)])
    benchmark_df = table(spark, [(1, ITEM_TEXT)], ITEMS_SCHEMA)
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    )
    assert decontamination.find_overlap(docs_df.limit(0), benchmark_df).count() == 0


def test_overlap_report_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tiny_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql_for("benchmark_overlap")).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(decontamination.benchmark_overlap(spark, tiny_dir), expected)
