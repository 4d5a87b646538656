"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character 1- to 3-grams. Texts
are clustered per language with spherical k-means, so different registers and lengths get their own
centroids. A text outside its nearest centroid's radius is rejected as an outlier.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.arrays import (
    to_code_points,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
)
from kerbflow.llm.batches import map_texts, split_batches
from kerbflow.llm.documents import sanitized_text
from kerbflow.llm.grams import SparseRows, hash_ngrams
from kerbflow.llm.steps import stored_steps
from kerbflow.llm.training import deterministic_uniform
from kerbflow.llm.words import NON_LETTER_TRANSLATION, normalize_texts
from kerbflow.operators.partitioning import ensure_parallelism

UNDETERMINED = "und"

TEXTS_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 4
# Caps the size of the model held by each task, at 256 KiB per centroid.
MAX_CENTROIDS = 1024

_NGRAM_SIZES = (1, 2, 3)
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_CHUNK_BYTES = 1 << 18
_LETTER = r"\p{L}"

_KMEANS_ITERATIONS = 10
# A cluster's radius is this quantile of its distances, plus a slack fraction of the gap to 1.
_RADIUS_QUANTILE = 0.99
_RADIUS_SLACK = 0.5


def _count_ngrams(texts: pa.Array) -> SparseRows:
    normalized = normalize_texts(pc.utf8_lower(texts), NON_LETTER_TRANSLATION)
    code_points, lengths = to_code_points(
        [f" {text} " for text in normalized.to_pylist()]
    )
    ngrams = [hash_ngrams(code_points, lengths, width) for width in _NGRAM_SIZES]
    return SparseRows.counting(ngrams, _FEATURE_BITS)


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts)
    return counts.unit_length((1 + np.log(counts.values)) * idf[counts.features])


def _cosine_similarities(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors.dot(centroid) for centroid in centroids])


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, with a language and radius for each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray

    def classify(self, texts: pa.Array) -> list[np.ndarray]:
        if not len(self.centroids):
            undetermined = np.full(len(texts), UNDETERMINED)
            return [undetermined, undetermined, np.zeros(len(texts))]
        scores = _cosine_similarities(
            _compute_tfidf_vectors(texts, self.idf), self.centroids
        )
        nearest = scores.argmax(axis=1)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        similarity = np.clip(scores.max(axis=1), 0, 1) * has_letter
        nearest_language = np.where(has_letter, self.languages[nearest], UNDETERMINED)
        language = np.where(
            1 - similarity <= self.radii[nearest], nearest_language, UNDETERMINED
        )
        return [language, nearest_language, similarity]


def _compute_idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FEATURES, np.int64)
        for chunk in split_batches(batches, _CHUNK_BYTES):
            counts += np.bincount(
                _count_ngrams(chunk["text"]).features, minlength=_N_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = ensure_parallelism(texts.select("text")).mapInArrow(
        count_features, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_frequencies = np.zeros(_N_FEATURES)
    doc_frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    texts: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, numbered by ``rank``."""
    sizes = F.create_map(
        *(F.lit(x) for entry in distinct_counts.items() for x in entry)
    )
    hashed = texts.withColumn("draw", deterministic_uniform("text"))
    candidates = hashed.filter(
        F.col("draw") * sizes[F.col("lang")] < 2 * sample_size
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= sample_size)


def _spherical_k_means(vectors: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to ``k`` unit centroids and their radii, initialising clusters by feature count."""
    labels = (
        np.argsort(np.argsort(vectors.lengths, kind="stable"))
        * k
        // len(vectors.lengths)
    )
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = (
            np.repeat(labels, vectors.lengths) * _N_FEATURES + vectors.features
        )
        totals = np.bincount(flat_indices, vectors.values, k * _N_FEATURES).reshape(
            k, -1
        )
        totals = totals[np.unique(labels)]
        centroids = (totals / np.linalg.norm(totals, axis=1, keepdims=True)).astype(
            np.float32
        )
        scores = _cosine_similarities(vectors, centroids)
        labels, previous_labels = scores.argmax(axis=1), labels
        if (labels == previous_labels).all():
            break

    cluster_ids = np.unique(labels)
    distances = 1 - scores.max(axis=1).astype(float)
    radii = np.array(
        [np.quantile(distances[labels == i], _RADIUS_QUANTILE) for i in cluster_ids]
    )
    return centroids[cluster_ids], radii + _RADIUS_SLACK * (1 - radii)


def _fit_centroids(sample: DataFrame, idf: np.ndarray, k: int) -> pa.Table:
    def vectorize(texts: pa.Array) -> list[pa.Array]:
        vectors = _compute_tfidf_vectors(texts, idf)
        return [
            build_list_array(array, vectors.lengths)
            for array in (vectors.features, vectors.values)
        ]

    def fit_clusters(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        features = group["features"].combine_chunks()
        values = group["values"].combine_chunks()
        offsets = lengths_to_offsets(list_lengths(features))
        vectors = SparseRows(
            offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
        )
        centroids, radii = _spherical_k_means(vectors, k)
        language = group["lang"][: len(radii)].cast(pa.string())
        return pa.table(
            {"lang": language, "radius": radii, "centroid": list(centroids)}
        )

    output_ddl = "features array<int>, values array<float>"
    vectors = map_texts(
        sample, vectorize, output_ddl, ["lang", "rank"], _CHUNK_BYTES
    ).groupBy("lang")
    centroids = vectors.applyInArrow(
        fit_clusters, "lang string, radius double, centroid array<float>"
    )
    return centroids.toArrow().sort_by([("lang", "ascending"), ("radius", "ascending")])


def fit_languages(
    examples: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Document frequencies are computed over all examples. Centroids are fitted on a hash-based sample
    of up to ``texts_per_language`` distinct texts per language, so a dominant language neither
    outweighs the others nor overloads a task. Returns an empty model if there are no examples.
    """
    texts = examples.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    texts = texts.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    max_languages = MAX_CENTROIDS // centroids_per_language
    counts = texts.groupBy("lang").agg(
        F.count("*").alias("n"), F.approx_count_distinct("text").alias("distinct")
    )
    counts = counts.orderBy("lang").limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages; use fewer centroids per language"
        )
    if not counts:
        return LanguageModel(*[np.empty(0)] * 4)

    idf = _compute_idf(texts, sum(row.n for row in counts))
    sample = _sample_per_language(
        texts, {row.lang: row.distinct for row in counts}, texts_per_language
    )
    with stored_steps(examples.sparkSession) as store:
        fitted = _fit_centroids(store(sample), idf, centroids_per_language)
    centroids = np.stack(fitted["centroid"].to_numpy())
    return LanguageModel(
        idf, centroids, fitted["lang"].to_numpy(), fitted["radius"].to_numpy()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language using only its text.

    Returns one row per input row, including duplicates: ``doc_id``, ``language``,
    ``nearest_language`` and ``similarity`` (cosine similarity to the nearest centroid).
    ``language`` is the nearest language, or ``und`` if the text is outside that centroid's radius.
    Ties are broken by ascending language name. If the text is null or has no letters, or the model
    is empty, both language columns are ``und`` and the similarity is 0.
    """
    output_ddl = "language string, nearest_language string, similarity double"
    return map_texts(docs, model.classify, output_ddl, piece_bytes=_CHUNK_BYTES)
