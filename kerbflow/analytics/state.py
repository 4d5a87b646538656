"""The current state of each order and each courier.

Each event maps to a state row, and any set of state rows can be merged into one. The merge is
order-independent and idempotent, so late, duplicate and replayed rows need no special handling.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics.lifecycle import TERMINAL_STEPS
from kerbflow.feeds import LIFECYCLE
from kerbflow.functions.events import is_type, lifecycle_step
from kerbflow.functions.naming import alias_columns


@dataclass(frozen=True)
class StateSpec:
    """Rules for reducing a feed to one state row per ``key``.

    ``observe`` maps feed rows to state rows. A merge takes the minimum of ``since``, the logical OR
    of each column in ``flags``, and all other columns from the latest row ordered by ``recency``.
    ``internal`` columns are needed only for subsequent merges.
    """

    key: str
    observe: Callable[[DataFrame], DataFrame]
    recency: Sequence[str]
    since: str
    flags: Sequence[str] = ()
    internal: Sequence[str] = ()

    def merge(
        self, states: DataFrame, extra_aggs: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Merge states into one row per key. ``extra_aggs`` aggregates any caller-added columns."""
        agg_exprs = {
            self.since: F.min(self.since),
            **{flag: F.bool_or(flag) for flag in self.flags},
            **(extra_aggs or {}),
        }
        value_cols = [
            name
            for name in states.columns
            if name not in (self.key, *self.recency, *agg_exprs)
        ]
        latest_state = F.max(F.struct(*self.recency, *value_cols))
        merged = states.groupBy(self.key).agg(
            *alias_columns(newest=latest_state, **agg_exprs)
        )
        return merged.select(self.key, "newest.*", *agg_exprs).select(*states.columns)

    def present(self, states: DataFrame) -> DataFrame:
        return states.drop(*self.internal)

    def current(self, events: DataFrame) -> DataFrame:
        """Compute the current state of each key from a batch of feed events."""
        return self.present(self.merge(self.observe(events)))


def _orders_to_state(orders: DataFrame) -> DataFrame:
    return orders.filter(is_type(*LIFECYCLE)).select(
        "order_id",
        *alias_columns(
            current_state=F.col("event_type"), state_time=F.col("event_time")
        ),
        "event_id",
        "zone_id",
        "courier_id",
        "order_value_cents",
        *alias_columns(
            first_event_time=F.col("event_time"),
            is_closed=is_type(*TERMINAL_STEPS),
            step=lifecycle_step(),
        ),
        "ingestion_time",
    )


def _pings_to_state(pings: DataFrame) -> DataFrame:
    return pings.select(
        "courier_id",
        *alias_columns(first_seen=F.col("event_time"), last_seen=F.col("event_time")),
        "event_id",
        "order_id",
        "zone_id",
        "latitude",
        "longitude",
        "courier_status",
        "vehicle_type",
        "battery_pct",
        "network_type",
        "ingestion_time",
    )


ORDER_STATE = StateSpec(
    key="order_id",
    observe=_orders_to_state,
    recency=("state_time", "step", "event_id", "ingestion_time"),
    since="first_event_time",
    flags=("is_closed",),
    internal=("step", "ingestion_time"),
)

COURIER_STATE = StateSpec(
    key="courier_id",
    observe=_pings_to_state,
    recency=("last_seen", "event_id", "ingestion_time"),
    since="first_seen",
    internal=("ingestion_time",),
)
