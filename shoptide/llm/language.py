"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is a unit vector of TF-IDF weights over its hashed letter 1-, 2- and 3-grams. Document
frequencies are computed over all labelled texts. Centroids are fitted by spherical k-means on a
bounded sample of each language, with one task per language. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected as an outlier if it lies further from
that centroid than nearly all of the centroid's training texts.

A text that is null or has no letters is labelled ``und`` with score 0, as is every text if there
was no training data. Rows with a null language or no letters do not contribute to the centroids.
Sampled texts are deduplicated, and ties between centroids go to the first language in sort order.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.llm.arrays import permutation_multipliers, run_starts
from shoptide.llm.columns import in_fold, unique_column_name
from shoptide.llm.scratch import workspace
from shoptide.llm.words import chunk_batches, text_chunk_slices, text_udf
from shoptide.operators.joins import LONG_MAX, LONG_MIN
from shoptide.sources.tables import read_table

UNDETERMINED = "und"
# The model is sent to every task, so cap its size. Each language adds a few vectors.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_KMEANS_STEPS = 10
# Oversample by this many candidates so that even the smallest sample does not fall short by chance.
_EXTRA_CANDIDATES = 100
# A centroid's radius is this quantile of its training texts' cosine distances, plus the margin.
_RADIUS_QUANTILE = 0.99
_RADIUS_MARGIN = 0.1


class _SparseVectors(NamedTuple):
    """``size`` sparse vectors in coordinate (COO) format: a row, bucket and weight per entry."""

    size: int
    rows: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        products = (self.weights * centroid[self.buckets] for centroid in centroids)
        return np.array(
            [np.bincount(self.rows, product, self.size) for product in products]
        )

    def directions(self, cluster_ids: np.ndarray) -> np.ndarray:
        """Return the L2-normalised mean of each non-empty cluster, given each row's cluster id."""
        flat_idx = cluster_ids[self.rows] * _BUCKETS + self.buckets
        sums = np.bincount(flat_idx, self.weights, (cluster_ids.max() + 1) * _BUCKETS)
        sums = sums.reshape(-1, _BUCKETS)
        sums = sums[sums.any(axis=1)]
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count the character n-grams within each word, padded with a space on both sides."""
    raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw_texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    letters = (alphabet * np.char.isalpha(alphabet.view("<U1")))[code_points]

    index_dtype = np.promote_types(np.uint32, np.min_scalar_type(len(texts) * _BUCKETS))
    row_offsets = np.arange(len(texts), dtype=index_dtype) * _BUCKETS
    char_row_offsets = np.repeat(row_offsets, [len(text) for text in padded])
    is_letter = letters > 0
    ngram_masks = is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]
    hashes, flat_idx = np.zeros_like(letters), []
    for offset, multiplier in enumerate(
        permutation_multipliers(len(ngram_masks)).astype(np.uint32)
    ):
        size = len(ngram_masks[offset])
        hashes = (hashes[:size] + letters[offset:] + 1) * multiplier
        flat_idx.append(
            (char_row_offsets[:size] + (hashes >> (32 - _BUCKET_BITS)))[
                ngram_masks[offset]
            ]
        )

    sorted_idx = np.sort(np.concatenate(flat_idx))
    starts = run_starts(sorted_idx)
    rows, buckets = np.divmod(sorted_idx[starts].astype(np.int64), _BUCKETS)
    return _SparseVectors(
        len(texts), rows, buckets, np.diff(starts, append=len(sorted_idx))
    )


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    parts = []
    for chunk in text_chunk_slices(texts):
        size, rows, buckets, counts = _count_ngrams(texts[chunk])
        weights = (1 + np.log(counts)) * idf[buckets]
        norms = np.sqrt(np.bincount(rows, weights**2, size))
        parts.append((rows + chunk.start, buckets, weights / norms[rows]))
    return _SparseVectors(len(texts), *map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class LanguageModel:
    """Centroid ``i`` has label ``languages[i]`` and accepts cosine distances up to ``radii[i]``."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray

    def only(self, centroid_ids: list[int]) -> "LanguageModel":
        arrays = self.languages, self.centroids, self.radii
        return LanguageModel(self.idf, *[array[centroid_ids] for array in arrays])

    def _nearest(self, texts: pa.Array) -> pa.Array:
        vectors = _tfidf_vectors(texts, self.idf)
        # Append a fallback centroid with zero similarity for texts that cannot be classified.
        cosines = np.array([*vectors.cosines(self.centroids), np.zeros(len(texts))])
        has_letters = np.bincount(vectors.rows, minlength=len(texts)) > 0
        centroid_ids = np.where(
            has_letters, cosines.argmax(axis=0), len(self.centroids)
        )
        score = cosines.max(axis=0).clip(0, 1)
        language = pa.array(
            np.append(self.languages, UNDETERMINED)[centroid_ids], pa.string()
        )
        rejected = 1 - score > np.append(self.radii, 0)[centroid_ids]
        names = ["centroid", "language", "score", "rejected"]
        return pa.StructArray.from_arrays(
            [centroid_ids, language, score, rejected], names
        )

    def nearest(self, text: Column | str) -> Column:
        """Return the nearest ``centroid``, its ``language``, cosine ``score`` and ``rejected``."""
        schema = "centroid bigint, language string, score double, rejected boolean"
        return text_udf(self._nearest, schema)(text)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_BUCKETS, np.int64)
    for chunk in chunk_batches(batches):
        counts += np.bincount(_count_ngrams(chunk["text"]).buckets, minlength=_BUCKETS)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonzero_buckets, "documents": counts[nonzero_buckets]}
    )


def _compute_idf(labelled: DataFrame, num_documents: int) -> np.ndarray:
    partial_counts = labelled.select("text").mapInArrow(
        _count_document_frequencies, "bucket long, documents long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_BUCKETS)
    doc_freqs[totals["bucket"].to_numpy()] = totals["documents"].to_numpy()
    return 1 + np.log((1 + num_documents) / (1 + doc_freqs))


def _filter_sample_candidates(
    hashed_texts: DataFrame, distinct_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Keep texts whose hash (``lot``) could be among the ``sample_size`` lowest of their language.

    Hashes are uniform, so ``distinct_counts`` gives a threshold that keeps about twice that many.
    The rest are filtered out before the shuffle, so shuffle size does not grow with the input.
    """
    num_candidates = 2 * sample_size + _EXTRA_CANDIDATES
    thresholds = [
        min(LONG_MIN + 2**64 * num_candidates // count, LONG_MAX)
        for count in distinct_counts.values()
    ]
    languages = F.lit(list(distinct_counts)).cast("array<string>")
    threshold_by_lang = F.map_from_arrays(
        languages, F.lit(thresholds).cast("array<long>")
    )
    return hashed_texts.filter(
        F.col("lot") <= threshold_by_lang[F.col("lang")]
    ).distinct()


def _sample_per_language(
    hashed_texts: DataFrame, distinct_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return the first ``sample_size`` distinct texts per language, ranked by hash (``lot``)."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot")).alias("place")
    ranked = _filter_sample_candidates(
        hashed_texts, distinct_counts, sample_size
    ).select("lang", rank, "text")
    return ranked.filter(F.col("place") <= sample_size)


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Fit spherical k-means to the texts of one language."""
    vectors = _tfidf_vectors(sample.sort_by("place")["text"].combine_chunks(), idf)
    cluster_ids = np.arange(vectors.size) % num_clusters
    rows = []
    if len(vectors.rows):
        for _ in range(_KMEANS_STEPS):
            centroids = vectors.directions(cluster_ids)
            cosines = vectors.cosines(centroids)
            cluster_ids = cosines.argmax(axis=0)
        for cluster_id, centroid in enumerate(centroids):
            member_cosines = cosines[cluster_id][
                (cluster_ids == cluster_id) & (cosines[cluster_id] > 0)
            ]
            if len(member_cosines):
                radius = (
                    np.quantile(1 - member_cosines, _RADIUS_QUANTILE) + _RADIUS_MARGIN
                )
                rows.append(
                    (sample["lang"][0].as_py(), cluster_id, centroid.tobytes(), radius)
                )
    fields = {
        "lang": "string",
        "number": "int64",
        "centroid": "binary",
        "radius": "double",
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields.items())
    )


def _drop_mislabelled_centroids(
    model: LanguageModel, sample: DataFrame
) -> LanguageModel:
    """Drop centroids that mostly match texts of other languages, a result of label noise."""
    nearest = model.nearest("text").centroid.alias("centroid")
    correct, incorrect = np.zeros((2, len(model.languages) + 1), np.int64)
    languages = [*model.languages, None]
    assignment_counts = (
        sample.select("lang", nearest).groupBy("lang", "centroid").count()
    )
    for lang, centroid_id, count in assignment_counts.collect():
        (correct if languages[centroid_id] == lang else incorrect)[centroid_id] += count
    max_correct = {
        lang: correct[:-1][model.languages == lang].max() for lang in model.languages
    }
    indexed_langs = enumerate(model.languages)
    return model.only(
        [
            i
            for i, lang in indexed_langs
            if correct[i] >= min(incorrect[i], max_correct[lang])
        ]
    )


def fit_languages(
    documents: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on ``(lang, text)``; ``sample_per_language`` caps the texts to cluster."""
    labelled = documents.select("lang", "text").dropna()
    hashed_texts = labelled.withColumn("lot", F.xxhash64("text"))
    count_exprs = F.count("*"), F.approx_count_distinct("lot")
    lang_stats = hashed_texts.groupBy("lang").agg(*count_exprs).take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a language label?"
        )
    idf = _compute_idf(labelled, sum(count for _, count, _ in lang_stats))
    distinct_counts = {lang: count for lang, _, count in lang_stats}

    def fit_centroids(texts: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(texts, idf, centroids_per_language)

    with workspace(documents.sparkSession, "languages") as save:
        sample = save(
            _sample_per_language(hashed_texts, distinct_counts, sample_per_language)
        )
        schema = "lang string, number long, centroid binary, radius double"
        centroid_rows = sorted(
            sample.groupBy("lang").applyInArrow(fit_centroids, schema).collect()
        )
        centroids = np.frombuffer(
            b"".join(row.centroid for row in centroid_rows), np.float32
        )
        model = LanguageModel(
            idf,
            np.array([row.lang for row in centroid_rows], object),
            centroids.reshape(-1, _BUCKETS),
            np.array([row.radius for row in centroid_rows]),
        )
        return _drop_mislabelled_centroids(model, sample)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_language``, its ``score``, and ``language`` (``und`` if rejected) to each row.

    Existing columns with the same names are overwritten.
    """
    temp_col = unique_column_name(documents, "nearest")
    prediction = F.col(temp_col)
    output_cols = {
        "nearest_language": prediction.language,
        "score": prediction.score,
        "language": F.when(prediction.rejected, UNDETERMINED).otherwise(
            prediction.language
        ),
    }
    return (
        documents.withColumn(temp_col, model.nearest("text"))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of the labelled documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    return identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        "score",
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )
