"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the output of the previous one. Results are materialized in the cluster's
shared storage, so losing an executor means recomputing at most part of one stage.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder holds the tables ``documents``, ``labels`` and ``benchmark``. Extra columns in
``documents`` pass through. Each operator documents how it handles null, empty and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import decontamination, mixing, near_duplicates, passages, quality
from shoptide.session import build_session
from shoptide.sources.tables import read_table
from shoptide.storage import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by the quality model fit on the labels."""
    return quality.drop_low_quality(docs, quality.fit_stored_labels(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, drop emptied documents and update ``n_chars``."""
    deduped_df = passages.drop_repeated_passages(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights; ``epoch`` numbers the copies."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs))


STAGES = [
    ("quality", keep_good),
    ("near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("input", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.input).write.parquet(
        arguments.output
    )
