"""Prep time metrics: the duration from preparation start to courier pickup, if under an hour.

Each preparation event is paired with every pickup of the same order, so repeated events produce
additional pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import PICKED_UP, PREPARING
from kerbflow.functions.clock import HOUR_S, MICROS_PER_SECOND, MINUTE_S
from kerbflow.functions.events import is_type
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.gaps import gap_percentiles, enumerate_gaps
from kerbflow.sources.storage import Store, materialize

_MAX_PREP_MICROS = HOUR_S * MICROS_PER_SECOND
_MICROS_PER_MINUTE = MINUTE_S * MICROS_PER_SECOND


def _select_step_events(
    orders: DataFrame, event_type: str, time_alias: str, *columns: str
) -> DataFrame:
    events = orders.filter(is_type(event_type))
    return events.select(*columns, F.unix_micros("event_time").alias(time_alias))


def compute_prep_times(orders: DataFrame) -> DataFrame:
    """Return the prep time for each pair of preparation event and matching pickup."""
    prep_starts = _select_step_events(
        orders, PREPARING, "start", "order_id", "zone_id", "restaurant_id"
    )
    pickups = _select_step_events(orders, PICKED_UP, "end", "order_id")
    time_cols = alias_columns(
        preparing_at=F.timestamp_micros("start"),
        picked_up_at=F.timestamp_micros("end"),
        prep_min=F.col("gap") / _MICROS_PER_MINUTE,
    )
    pairs = enumerate_gaps(prep_starts, pickups, "order_id", _MAX_PREP_MICROS)
    return pairs.select("order_id", "zone_id", "restaurant_id", *time_cols)


def aggregate_prep_steps(orders: DataFrame) -> DataFrame:
    """Count preparation and pickup events per order, event type and time, as ``weight``."""
    prep_zone = F.when(is_type(PREPARING), F.col("zone_id")).alias("zone_id")
    return (
        orders.filter(is_type(PREPARING, PICKED_UP))
        .groupBy("order_id", prep_zone, "event_type", "event_time")
        .agg(F.count("*").alias("weight"))
    )


def prep_percentiles(orders: DataFrame, store: Store = materialize) -> DataFrame:
    """Compute the exact median and 90th percentile of ``compute_prep_times`` per zone.

    ``orders`` is scanned several times. The materialized output of ``aggregate_prep_steps`` can be
    passed instead.
    """
    keyed_orders = orders.withColumnsRenamed({"order_id": "key", "zone_id": "group"})
    weight_cols = ["weight"] if "weight" in orders.columns else []
    quantiles = {"p50_min": 0.5, "p90_min": 0.9}
    percentiles = gap_percentiles(
        _select_step_events(
            keyed_orders, PREPARING, "start", "key", "group", *weight_cols
        ),
        _select_step_events(keyed_orders, PICKED_UP, "end", "key", *weight_cols),
        _MAX_PREP_MICROS,
        quantiles,
        store=store,
    )
    minute_cols = {name: F.col(name) / _MICROS_PER_MINUTE for name in quantiles}
    return percentiles.select(
        *alias_columns(zone_id=F.col("group"), pairs=F.col("total"), **minute_cols)
    )
