"""Predict the probability that a delivering courier is offline at their next ping."""

import math
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow import feeds
from kerbflow.analytics.telemetry import build_courier_tracks
from kerbflow.functions.clock import timestamp_literal, seconds_between
from kerbflow.functions.events import has_low_battery, has_status
from kerbflow.functions.naming import alias_columns
from kerbflow.models.evaluation import Backtest
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.operators.sequences import following, previous
from kerbflow.sources.storage import materialize

RECENT_OUTAGE_S = 300

RISK_FEATURES = (
    "low_battery",
    "critical_battery",
    "no_signal",
    "slow_network",
    "low_battery_on_weak_network",
    "no_signal_before",
    "after_gap",
    "recent_outage",
)


@dataclass(frozen=True)
class OfflineRiskModel:
    """A logistic regression on the boolean ``RISK_FEATURES``."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on the output of ``build_risk_examples``.

        Examples are pre-aggregated by feature combination and label. The optimiser then iterates
        over a few hundred weighted rows regardless of feed size, and finds the same optimum.
        """
        label = F.col("went_offline").cast("double").alias("label")
        weighted_df = materialize(examples.groupBy(*RISK_FEATURES, label).count())
        label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
        negatives = label_counts.get(0, 0)
        positives = label_counts.get(1, 0)
        if not (negatives and positives):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / (negatives + positives),
            standardization=False,
            tol=1e-5,
        )
        features_df = VectorAssembler(
            inputCols=list(RISK_FEATURES), outputCol="features"
        ).transform(weighted_df)
        model = regression.fit(features_df)
        return cls(
            model.intercept,
            dict(zip(RISK_FEATURES, model.coefficients.toArray().tolist())),
        )

    def risk(self) -> Column:
        """Return the probability expression for a batch or streaming DataFrame of features."""
        terms = (
            F.col(feature).cast("int") * weight
            for feature, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def build_risk_examples(
    raw_pings: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Build features for delivering pings, labelled by whether the next ping is offline.

    Pings without a successor are excluded.
    """
    is_offline = has_status(feeds.OFFLINE)
    no_signal = F.col("network_type") == feeds.NO_SIGNAL
    slow_network = F.col("network_type") == "3G"
    pings = build_courier_tracks(raw_pings, slice_rows).scan(
        deduplicate_events(raw_pings),
        previous_time=previous(F.col("event_time")),
        previous_no_signal=previous(no_signal),
        last_offline_at=previous(F.when(is_offline, F.col("event_time"))),
        went_offline=following(is_offline),
    )
    features = {
        "low_battery": has_low_battery(),
        "critical_battery": F.col("battery_pct") < 10,
        "no_signal": no_signal,
        "slow_network": slow_network,
        "low_battery_on_weak_network": has_low_battery() & (no_signal | slow_network),
        "no_signal_before": F.col("previous_no_signal"),
        "after_gap": seconds_between("previous_time", "event_time")
        > feeds.MAX_PING_GAP_S,
        "recent_outage": seconds_between("last_offline_at", "event_time")
        <= RECENT_OUTAGE_S,
    }
    feature_cols = (
        features[name].eqNullSafe(True).alias(name) for name in RISK_FEATURES
    )
    examples = pings.filter(
        has_status(feeds.DELIVERING) & F.col("went_offline").isNotNull()
    )
    return examples.select(
        "event_id", "courier_id", "event_time", "went_offline", *feature_cols
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact area under the ROC curve of ``risk``, giving ties half credit."""
    label = F.col("went_offline")
    counts_by_risk = predictions.groupBy("risk").agg(
        *alias_columns(positives=F.count_if(label), negatives=F.count_if(~label))
    )
    # A single partition is safe: there is at most one risk score per feature combination.
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(F.lit(0)).orderBy("risk")
    )
    concordant_pairs = F.col("positives") * (
        cumulative_negatives - F.col("negatives") / 2
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return counts_by_risk.withColumn("outranked", concordant_pairs).agg(
        *alias_columns(
            test_rows=F.zeroifnull(F.sum("positives") + F.sum("negatives")),
            area_under_roc=F.try_divide(F.sum("outranked"), total_pairs),
        )
    )


def backtest_offline_risk(raw_pings: DataFrame, train_until: datetime) -> Backtest:
    """Train on pings before ``train_until`` and evaluate on the rest."""
    examples = materialize(build_risk_examples(raw_pings))
    is_train = F.col("event_time") < timestamp_literal(train_until)
    risk = OfflineRiskModel.fit(examples.filter(is_train)).risk().alias("risk")
    test_df = examples.filter(~is_train)
    predictions = test_df.select("event_id", "courier_id", "went_offline", risk)
    return Backtest(predictions, compute_roc_auc(predictions))
