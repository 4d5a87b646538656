"""Predict the ride time from restaurant to customer, as of pickup."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics.lifecycle import first_event_time
from kerbflow.feeds import DELIVERED, MAX_RIDE_S, PICKED_UP
from kerbflow.functions.clock import timestamp_literal, seconds_between, utc_hour
from kerbflow.functions.events import is_type
from kerbflow.functions.naming import alias_columns
from kerbflow.models.evaluation import Backtest, compute_error_metrics
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.operators.lookup import join_dimension
from kerbflow.sources.storage import materialize

# Fallback prediction when there is no training data.
DEFAULT_RIDE_S = 600.0

# The L2 penalty shrinks each coefficient toward zero with roughly the weight of one ride.
_RIDGE_STRENGTH = 0.5

_FACTORS = ["zone_id", "vehicle", "pickup_hour"]
_LEVELS = [f"_{factor}_level" for factor in _FACTORS]


@dataclass(frozen=True)
class RideTimeModel:
    """A multiplicative ride time model over ``zone_id``, ``vehicle`` and ``pickup_hour``.

    Fits a ridge regression on log ride time in a single pass. This estimates the median, which
    minimises absolute error. Unseen and null values have no effect.
    """

    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, rides: DataFrame) -> Self:
        """Fit the model on rides with the three factors and a positive ``actual_s``."""
        ride_count = rides.count()
        if not ride_count:
            return cls(None)
        index_cols = [f"_{f}_index" for f in _FACTORS]
        vector_cols = [f"_{f}_vector" for f in _FACTORS]
        stages = [
            StringIndexer(
                inputCols=_LEVELS, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
            VectorAssembler(inputCols=vector_cols, outputCol="_features"),
            LinearRegression(
                featuresCol="_features",
                labelCol="_log_actual",
                predictionCol="_log_ride",
                regParam=_RIDGE_STRENGTH / ride_count,
                standardization=False,
            ),
        ]
        train_df = _with_factor_levels(rides).withColumn(
            "_log_actual", F.ln("actual_s")
        )
        return cls(Pipeline(stages=stages).fit(train_df))

    def predict(self, df: DataFrame, output_col: str = "predicted_s") -> DataFrame:
        """Add predicted ride seconds to a batch or streaming DataFrame with the three factors."""
        if self.pipeline is None:
            return df.withColumn(output_col, F.lit(DEFAULT_RIDE_S))
        scored_df = self.pipeline.transform(_with_factor_levels(df))
        return scored_df.select(*df.columns, F.exp("_log_ride").alias(output_col))


def _with_factor_levels(df: DataFrame) -> DataFrame:
    """Add each factor as a non-empty string, since the encoder rejects null and empty values."""
    level_cols = (
        F.concat_ws("=", F.lit(factor), F.col(factor).cast("string"))
        for factor in _FACTORS
    )
    return df.withColumns(dict(zip(_LEVELS, level_cols)))


def delivered_orders(raw_orders: DataFrame) -> DataFrame:
    """Return each order's first delivery, with the attributes of its first pickup, if any.

    ``actual_s`` is the time from pickup to delivery, or null if missing or implausible.
    """
    pickup = F.when(
        is_type(PICKED_UP), F.struct("event_time", "event_id", "zone_id", "courier_id")
    )
    ride_s = seconds_between("pickup.event_time", "delivered_at")
    derived_cols = alias_columns(
        picked_up_at=F.col("pickup.event_time"),
        pickup_hour=utc_hour("pickup.event_time"),
        actual_s=F.when((ride_s > 0) & (ride_s < MAX_RIDE_S), ride_s),
    )
    return (
        deduplicate_events(raw_orders)
        .filter(is_type(PICKED_UP, DELIVERED))
        .groupBy("order_id")
        .agg(
            *alias_columns(
                pickup=F.min(pickup), delivered_at=first_event_time(DELIVERED)
            )
        )
        .filter(F.col("delivered_at").isNotNull())
        .select(
            "order_id",
            "delivered_at",
            "pickup.zone_id",
            "pickup.courier_id",
            *derived_cols,
        )
    )


def backtest_ride_time(
    raw_orders: DataFrame, couriers: DataFrame, train_until: datetime
) -> Backtest:
    """Train on rides delivered before ``train_until`` and evaluate on the rest."""
    valid_rides = delivered_orders(raw_orders).filter(F.col("actual_s").isNotNull())
    vehicles = couriers.select("courier_id", "vehicle")
    rides = materialize(
        join_dimension(valid_rides, vehicles, "courier_id", profile=raw_orders)
    )
    is_train = F.col("delivered_at") < timestamp_literal(train_until)
    train_df = rides.filter(is_train)
    scored_df = RideTimeModel.fit(train_df).predict(rides.filter(~is_train))
    predictions = scored_df.select("order_id", "actual_s", "predicted_s")
    return Backtest(
        predictions, compute_error_metrics(train_df, predictions, "actual_s")
    )
