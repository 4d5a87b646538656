"""Shared training utilities: bounded sampling of labelled data and probability calibration."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.documents import evaluate_once, sanitized_text

_FAMILY_SHINGLE_WORDS = 5
_HASH_RANGE = 1 << 52

_NEWTON_STEPS = 100
_REGULARIZATION_STRENGTH = 0.01
_MIN_SLOPE = 0.001


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random value in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE


def _family_minhash(text: Column) -> Column:
    """Return the MinHash of the text's shingles, shared by its exact and most near duplicates."""

    def compute_minhash(words: Column) -> Column:
        def hash_shingle(_: Column, i: Column) -> Column:
            return F.xxhash64(F.slice(words, i + 1, _FAMILY_SHINGLE_WORDS))

        n_shingles = F.greatest(F.size(words) - (_FAMILY_SHINGLE_WORDS - 1), F.lit(1))
        return F.array_min(F.transform(F.slice(words, 1, n_shingles), hash_shingle))

    return evaluate_once(F.split(text, " "), compute_minhash)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and return ``family``, boolean ``label`` and ``text``.

    Rows with a null id or label are dropped, and an id with multiple labels takes the highest. The
    sample is deduplicated by ``family`` (MinHash) and label, so heavily duplicated texts do not
    bias the model.
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label_column).cast("int") > 0).alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    candidates = valid_labels.filter(
        deterministic_uniform("doc_id") * valid_labels.count() < 2 * max_rows
    )
    sampled_labels = candidates.orderBy(
        deterministic_uniform("doc_id"), "doc_id"
    ).limit(max_rows)

    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.select("label", sanitized_text().alias("text"))
    grouped = sample.groupBy(_family_minhash(F.col("text")).alias("family"), "label")
    return grouped.agg(F.min("text").alias("text"))


class Sigmoid(NamedTuple):
    """Non-decreasing calibration curve that maps a raw score to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))

    def refit(self, scores: Sequence[float], labels: Sequence[bool]) -> "Sigmoid":
        """Fit a new curve with Platt scaling, or return ``self`` if either class is missing."""
        labels = np.asarray(labels, bool)
        positives = labels.sum()
        negatives = (~labels).sum()
        if not positives or not negatives:
            return self
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(labels))])

        params = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(inputs @ params / 2)) / 2
            gradient = inputs.T @ (probs - targets) + _REGULARIZATION_STRENGTH * (
                params - self
            )
            hessian = inputs.T * (
                probs * (1 - probs)
            ) @ inputs + _REGULARIZATION_STRENGTH * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            params -= step / (1 + np.abs(step).max())
        return Sigmoid(max(float(params[0]), _MIN_SLOPE), float(params[1]))
