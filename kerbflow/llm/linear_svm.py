"""Linear SVM with hinge loss, trained by dual coordinate descent on Spark.

Examples are hash-partitioned into shards. In each pass, every shard optimizes the dual variables
of its own examples against the same weights, and the weight updates are summed. Dividing the step
size by the number of shards keeps the summed update from diverging (CoCoA+, Ma et al. 2015).
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.grams import SparseRows

FEATURES_PER_SHARD = 2_000_000
MAX_PASSES = 8
GAP_TOLERANCE = 0.05

_SWEEPS_PER_PASS = 10
_UPDATE_SCHEMA = "shard long, loss double, duals array<double>, change array<double>"


def _run_coordinate_descent(
    vectors: SparseRows,
    labels: np.ndarray,
    duals: np.ndarray,
    weights: np.ndarray,
    cost: float,
    shards: int,
) -> np.ndarray:
    """Update ``duals`` in place, one coordinate at a time, and return the delta to ``weights``."""
    local_weights = weights.copy()
    rng = np.random.default_rng(0)
    for _ in range(_SWEEPS_PER_PASS):
        # Shrinking: skip dual variables that are at a bound and would stay there.
        slack = 1 - labels * (vectors.dot(local_weights) + local_weights[-1])
        active_set = np.flatnonzero(np.where(slack > 0, duals < cost, duals > 0))
        for row in rng.permutation(active_set):
            row_slice = slice(vectors.offsets[row], vectors.offsets[row + 1])
            features = vectors.features[row_slice]
            values = vectors.values[row_slice]
            margin = labels[row] * (
                local_weights[features] @ values + local_weights[-1]
            )
            unclipped_dual = duals[row] + (1 - margin) / (
                shards * (values @ values + 1)
            )
            step = min(max(unclipped_dual, 0.0), cost) - duals[row]
            duals[row] += step
            local_weights[features] += shards * step * labels[row] * values
            local_weights[-1] += shards * step * labels[row]
    return (local_weights - weights) / shards


def fit_linear_svm(
    examples: DataFrame,
    vectorise: Callable[[pa.ListArray], SparseRows],
    n_features: int,
    cost: float,
    max_passes: int = MAX_PASSES,
    gap_tolerance: float = GAP_TOLERANCE,
    features_per_shard: int = FEATURES_PER_SHARD,
) -> np.ndarray:
    """Return the weights (bias last) that minimize ``|w|^2 / 2 + cost * sum(hinge losses)``.

    ``examples`` has ``family`` and a boolean ``label``, which together form a unique key, and
    ``features``, which ``vectorise`` converts to sparse vectors. Training stops when the relative
    duality gap is at most ``gap_tolerance``, or after ``max_passes``. Empty input yields all-zero
    weights.
    """
    n_entries = examples.agg(F.sum(F.size("features"))).first()[0] or 1
    shards = math.ceil(n_entries / features_per_shard)
    sharded = examples.withColumn(
        "shard", F.pmod(F.hash("family"), F.lit(shards)).cast("long")
    )
    weights, duals_by_shard = np.zeros(n_features + 1), {}

    def train_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("family", "ascending"), ("label", "ascending")])
        shard = rows["shard"][0].as_py()
        vectors = vectorise(rows["features"].combine_chunks())
        labels = np.where(rows["label"].to_numpy(), 1.0, -1.0)
        loss = np.maximum(1 - labels * (vectors.dot(weights) + weights[-1]), 0).sum()
        duals = np.array(duals_by_shard.get(shard, np.zeros(len(rows))))
        delta = _run_coordinate_descent(vectors, labels, duals, weights, cost, shards)
        return pa.table(
            {"shard": [shard], "loss": [loss], "duals": [duals], "change": [delta]}
        )

    for _ in range(max_passes):
        updates = (
            sharded.groupBy("shard").applyInArrow(train_shard, _UPDATE_SCHEMA).toArrow()
        )
        updates = updates.sort_by("shard")
        l2_penalty = weights @ weights / 2
        primal_objective = l2_penalty + cost * updates["loss"].to_numpy().sum()
        dual_objective = (
            sum(duals.sum() for duals in duals_by_shard.values()) - l2_penalty
        )

        weights = weights + sum(updates["change"].to_numpy())
        duals_by_shard = dict(
            zip(updates["shard"].to_pylist(), updates["duals"].to_numpy())
        )
        if primal_objective - dual_objective <= gap_tolerance * primal_objective:
            break
    return weights
