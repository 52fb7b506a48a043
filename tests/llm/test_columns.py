import pytest
from pyspark.sql import functions as F

from shoptide.llm.decontamination import drop_contaminated
from tests.llm.corpus import documents, table


@pytest.fixture(scope="module")
def colliding_texts(spark):
    """Find two synthetic texts with a 32-bit hash collision, near-certain among 400,000."""
    texts_df = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    pairs_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    return pairs_df.filter("a != b").select("a", "b").orderBy("a").first()


def test_distinguishes_null_id_documents_with_colliding_hashes(spark, colliding_texts):
    contaminated, clean = colliding_texts
    docs_df = documents(spark, [(None, contaminated), (None, clean)])
    benchmark_df = table(spark, [(1, contaminated)], "item_id long, text string")
    assert [row.text for row in drop_contaminated(docs_df, benchmark_df).collect()] == [
        clean
    ]
