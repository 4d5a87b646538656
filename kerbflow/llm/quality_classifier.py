"""Text quality classifier: a support vector machine with Naive Bayes features (NBSVM).

Following Wang and Manning (2012), each text is represented by binary n-gram features scaled by
their log-count ratios between high- and low-quality texts. Features include word n-grams and word
shape n-grams, which generalize to out-of-vocabulary words.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from kerbflow.llm.arrays import (
    to_byte_buffer,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
)
from kerbflow.llm.batches import map_texts
from kerbflow.llm.grams import SparseRows, ngram_start_mask, hash_ngrams
from kerbflow.llm.linear_svm import fit_linear_svm
from kerbflow.llm.steps import stored_steps
from kerbflow.llm.training import Sigmoid, deterministic_uniform, labelled_sample
from kerbflow.llm.words import split_words

MAX_TRAINING_ROWS = 20_000
COST = 1.0

_NGRAM_SIZES = (1, 2)
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
# Rarer features would only cause the model to overfit the training set.
_MIN_DOCUMENT_FREQUENCY = 3
_CALIBRATION_SHARE = 0.2
_DEFAULT_CALIBRATION = Sigmoid(slope=3.0, intercept=0.0)
_MAX_SHAPE_LENGTH = 12


def _build_byte_classes() -> np.ndarray:
    """Map bytes to lowercase, uppercase, digit or non-ASCII classes; others map to themselves."""
    table = bytes(range(256))
    for pattern, replacement in ((rb"[a-z]", b"a"), (rb"[A-Z]", b"A"), (rb"\d", b"0")):
        table = re.sub(pattern, replacement, table)
    return np.minimum(np.frombuffer(table, np.uint8), 0x80).astype(np.uint32)


_BYTE_CLASSES = _build_byte_classes()


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Pack each word's first and last byte classes and length bucket, reserving the lowest bit."""
    buffer, offsets = to_byte_buffer(words)
    buffer = np.frombuffer(buffer, np.uint8)
    first = _BYTE_CLASSES[buffer[offsets[:-1]]]
    last = _BYTE_CLASSES[buffer[offsets[1:] - 1]]
    length_bucket = (
        np.minimum(np.diff(offsets), _MAX_SHAPE_LENGTH).astype(np.uint32) // 4
    )
    return first << 24 | last << 16 | length_bucket << 1


def _extract_features(texts: pa.Array) -> SparseRows:
    words = split_words(texts)
    encoded = pc.dictionary_encode(words.flatten())
    n_words = list_lengths(words)
    lowercased = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    word_ids = encoded.indices.to_numpy()
    hashes = np.fromiter(map(xxh32_intdigest, lowercased), np.uint32, len(lowercased))[
        word_ids
    ]

    # Words that are immediately repeated all map to one reserved shape.
    is_repeated = (hashes == np.roll(hashes, -1)) & ngram_start_mask(n_words, 2)
    shapes = np.where(
        is_repeated, np.uint32(1), _encode_word_shapes(encoded.dictionary)[word_ids]
    )
    ngrams = [
        hash_ngrams(tokens, n_words, ngram_size)
        for tokens in (hashes, shapes)
        for ngram_size in _NGRAM_SIZES
    ]
    return SparseRows.counting(ngrams, _FEATURE_BITS)


def _extract_feature_lists(texts: pa.Array) -> list[pa.ListArray]:
    indicators = _extract_features(texts)
    return [build_list_array(indicators.features, indicators.lengths)]


def _scale_features(features: pa.ListArray, ratios: np.ndarray) -> SparseRows:
    """Weight features by their log-count ratios and L2-normalize each row."""
    feature_ids = features.flatten().to_numpy().astype(np.intp)
    values = ratios[feature_ids]
    return SparseRows(
        lengths_to_offsets(list_lengths(features)), feature_ids, values
    ).unit_length(values)


def _compute_log_count_ratios(examples: DataFrame) -> np.ndarray:
    grouped = examples.select("label", F.explode("features").alias("feature")).groupBy(
        "feature"
    )
    counts = grouped.agg(
        F.count_if("label").alias("good"), F.count_if(~F.col("label")).alias("poor")
    )
    counts = counts.filter(
        F.col("good") + F.col("poor") >= _MIN_DOCUMENT_FREQUENCY
    ).toArrow()
    pos = counts["good"].to_numpy() + 1
    neg = counts["poor"].to_numpy() + 1
    ratios = np.zeros(_N_FEATURES)
    ratios[counts["feature"].to_numpy()] = np.log(pos / pos.sum()) - np.log(
        neg / neg.sum()
    )
    return ratios


def _compute_margins(
    texts: pa.Array, ratios: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    indicators = _extract_features(texts)
    return [
        indicators.unit_length(ratios[indicators.features]).dot(weights) + weights[-1]
    ]


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    probability: Sigmoid


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    cost: float = COST,
) -> QualityModel:
    """Train a quality model on up to ``max_rows`` documents labelled 1 or 0 in ``labels[column]``.

    20% of the sample is held out to calibrate margins into probabilities. Rows with a null id or
    label are excluded. If there is no labelled text, every text scores 0.5.
    """
    with stored_steps(docs.sparkSession) as store:
        sample = store(labelled_sample(docs, labels, column, max_rows))
        is_holdout = deterministic_uniform("family") < _CALIBRATION_SHARE
        training = sample.filter(~is_holdout)
        examples = store(
            map_texts(
                training,
                _extract_feature_lists,
                "features array<int>",
                ["family", "label"],
            )
        )
        ratios = _compute_log_count_ratios(examples)
        weights = fit_linear_svm(
            examples, partial(_scale_features, ratios=ratios), _N_FEATURES, cost
        )

        margin_fn = partial(_compute_margins, ratios=ratios, weights=weights)
        holdout = map_texts(
            sample.filter(is_holdout), margin_fn, "margin double", ["label"]
        ).toArrow()
    holdout = holdout.sort_by([("margin", "ascending"), ("label", "ascending")])
    return QualityModel(
        ratios, weights, _DEFAULT_CALIBRATION.refit(holdout["margin"], holdout["label"])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Predict the probability that each document is high quality, using only its text.

    Returns one row per input row, including duplicates: ``doc_id``, the model's ``margin`` and
    ``score`` (0 to 1). A null or blank text has no features, so its margin equals the model's bias.
    Feature vectors are L2-normalized, so length alone does not increase confidence.
    """
    margin_fn = partial(_compute_margins, ratios=model.ratios, weights=model.weights)
    scored = map_texts(docs, margin_fn, "margin double")
    return scored.withColumn("score", model.probability(F.col("margin")))
