"""Predict the seconds remaining until delivery at every ping of a delivering courier."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import DELIVERING, MAX_RIDE_S
from kerbflow.functions.clock import timestamp_literal, seconds_between, utc_hour
from kerbflow.functions.events import has_status
from kerbflow.functions.naming import alias_columns
from kerbflow.models.evaluation import Backtest, compute_error_metrics
from kerbflow.models.ride_time import RideTimeModel, delivered_orders
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.operators.lookup import join_dimension
from kerbflow.sources.storage import materialize

# Progress is bucketed into tenths of the expected ride time, capped at twice that time.
_STAGES_PER_RIDE = 10
_OVERDUE_STAGE = 2 * _STAGES_PER_RIDE
_MISSING_PICKUP_STAGE = _OVERDUE_STAGE + 1


def _stage() -> Column:
    progress = F.floor(F.col("elapsed_s") / F.col("expected_s") * _STAGES_PER_RIDE)
    return F.when(progress.isNull(), _MISSING_PICKUP_STAGE).otherwise(
        F.least(progress, F.lit(_OVERDUE_STAGE))
    )


def _scheduled_remaining_fraction(stage: int) -> float:
    if stage == _MISSING_PICKUP_STAGE:
        return 0.5
    return max(_STAGES_PER_RIDE - stage - 0.5, 1) / _STAGES_PER_RIDE


@dataclass(frozen=True)
class EtaModel:
    """Scales the expected ride time by the median fraction remaining at the ping's stage.

    Subtracting the elapsed time would reach zero on every slow ride. The learned fractions level
    off instead, because an overdue ride is probably a long one.
    """

    ride: RideTimeModel
    remaining_shares: list[float]

    @classmethod
    def fit(cls, deliveries: DataFrame, examples: DataFrame) -> Self:
        """Fit the model on the output of ``delivered_orders`` and ``delivering_pings``.

        Only tracked rides have a known vehicle, but all rides inform the zone and hour effects.
        """
        vehicles = examples.groupBy("order_id").agg(F.min("vehicle").alias("vehicle"))
        rides = deliveries.filter(F.col("actual_s").isNotNull()).join(
            vehicles, "order_id", "left"
        )
        ride_model = RideTimeModel.fit(materialize(rides))
        median_fraction = F.percentile_approx(
            F.col("remaining_s") / F.col("expected_s"), 0.5
        )
        fractions = dict(
            ride_model.predict(examples, "expected_s")
            .groupBy(_stage())
            .agg(median_fraction)
            .collect()
        )
        stages = range(_MISSING_PICKUP_STAGE + 1)
        return cls(
            ride_model,
            [
                fractions.get(stage, _scheduled_remaining_fraction(stage))
                for stage in stages
            ],
        )

    def predict(self, pings: DataFrame) -> DataFrame:
        """Add ``predicted_s`` to batch or streaming pings with ride features and ``elapsed_s``."""
        predicted_s = F.col("expected_s") * F.get(
            F.lit(self.remaining_shares), _stage().cast("int")
        )
        scored_df = self.ride.predict(pings, "expected_s")
        return scored_df.select(*pings.columns, predicted_s.alias("predicted_s"))


def delivering_pings(deliveries: DataFrame, raw_pings: DataFrame) -> DataFrame:
    """Build point-in-time features and time remaining for delivering pings of ``delivered_orders``."""
    pings = deduplicate_events(raw_pings).filter(has_status(DELIVERING))
    pings = pings.select(
        "event_id", "order_id", "zone_id", "event_time", "vehicle_type"
    )
    order_times = deliveries.select("order_id", "picked_up_at", "delivered_at")
    # Ignore pickups timestamped after the ping to avoid leaking future data.
    pickup_time = F.when(
        F.col("picked_up_at") <= F.col("event_time"), F.col("picked_up_at")
    )
    remaining_s = seconds_between("event_time", "delivered_at")
    derived_cols = alias_columns(
        vehicle=F.col("vehicle_type"),
        pickup_hour=utc_hour(F.coalesce(pickup_time, "event_time")),
        elapsed_s=seconds_between(pickup_time, "event_time"),
        remaining_s=remaining_s,
    )
    return (
        join_dimension(pings, order_times, "order_id", "inner", profile=raw_pings)
        .filter((remaining_s > 0) & (remaining_s < MAX_RIDE_S))
        .select("event_id", "order_id", "zone_id", "delivered_at", *derived_cols)
    )


def backtest_eta(
    raw_orders: DataFrame, raw_pings: DataFrame, train_until: datetime
) -> Backtest:
    """Train on orders delivered before ``train_until`` and evaluate on pings of later orders."""
    deliveries = materialize(delivered_orders(raw_orders))
    examples = materialize(delivering_pings(deliveries, raw_pings))
    is_train = F.col("delivered_at") < timestamp_literal(train_until)
    train_df = examples.filter(is_train)
    model = EtaModel.fit(deliveries.filter(is_train), train_df)
    scored_df = model.predict(examples.filter(~is_train))
    predictions = scored_df.select("event_id", "order_id", "remaining_s", "predicted_s")
    return Backtest(
        predictions, compute_error_metrics(train_df, predictions, "remaining_s")
    )
