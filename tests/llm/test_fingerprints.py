import pytest
from pyspark.sql import functions as F

from shoptide.llm.fingerprints import (
    subtract_fingerprint,
    fingerprint,
    from_hex,
    inserted,
    estimate_jaccard,
    to_hex,
)
from tests.llm.corpus import documents, generate_random_words


def of(*paragraphs):
    return fingerprint(F.lit("\n".join(paragraphs)))


def values(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_fingerprint_ignores_paragraph_order_but_not_content_or_duplicates(spark):
    texts = ["a b\nc", "c\r\n\r\na b\n", "a b\nc\nc", "b a\nc", "a b\nC", None, ""]
    df = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(to_hex(fingerprint("text")))
    )
    fingerprints = [row[0] for row in df.collect()]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints[1:6])) == 5
    assert fingerprints[5] == fingerprints[6] == "0" * 1024


def test_incremental_update_matches_recomputed_fingerprint(spark):
    stored = from_hex(to_hex(of("a", "b", "b", "c")))
    updated, recomputed = values(
        spark, inserted(subtract_fingerprint(stored, of("b", "a")), of("d")), of(*"bcd")
    )
    assert updated == recomputed


def test_lanes_wrap_on_overflow(spark):
    int32_limits = F.lit([2**31 - 1, -(2**31)])
    delta = F.lit([1, -1])
    wrapped, restored = values(
        spark,
        inserted(int32_limits, delta),
        subtract_fingerprint(inserted(int32_limits, delta), delta),
    )
    assert wrapped == restored[::-1] == [-(2**31), 2**31 - 1]


@pytest.mark.parametrize("count", [40, 20_000])
def test_estimates_paragraph_jaccard_similarity(spark, count):
    lines = generate_random_words(2 * count, "lines")
    others = [of(*lines[shift : shift + count]) for shift in (0, count // 4, count)]
    identical, overlapping, disjoint = values(
        spark, *[estimate_jaccard(of(*lines[:count]), other) for other in others]
    )
    assert (
        identical == 1
        and overlapping == pytest.approx(0.6, abs=0.15)
        and 0 <= disjoint < 0.15
    )


def test_empty_text_is_similar_only_to_empty_text(spark):
    assert values(
        spark, estimate_jaccard(of(), of("")), estimate_jaccard(of(), of("a"))
    ) == (1, 0)


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
