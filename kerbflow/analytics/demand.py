"""Observed order demand by hour and zone, for validating shift planning assumptions.

Arguments named ``events`` must hold deduplicated order events; see ``deduplicate_events``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.feeds import PLACED
from kerbflow.functions.clock import HOUR_S, MICROS_PER_SECOND, slot_number
from kerbflow.functions.events import is_type
from kerbflow.functions.naming import alias_columns
from kerbflow.functions.ratios import percent
from kerbflow.operators.combine import union_by_name
from kerbflow.sources.storage import materialize

_HOURS_PER_WEEK = 168
_HOUR_MICROS = HOUR_S * MICROS_PER_SECOND

# Weeks are counted from the epoch, a Thursday, so these hours span Saturday and Sunday.
_WEEKEND_HOURS = (48, 95)


def _elapsed_micros_in_hour(hour_of_week: Column, until: Column) -> Column:
    """Return the microseconds between the epoch and ``until`` that fall in ``hour_of_week``."""
    weeks = slot_number(until, _HOURS_PER_WEEK * HOUR_S)
    offset_micros = (
        F.unix_micros(until) - (weeks * _HOURS_PER_WEEK + hour_of_week) * _HOUR_MICROS
    )
    return weeks * _HOUR_MICROS + F.least(
        F.greatest(offset_micros, F.lit(0)), F.lit(_HOUR_MICROS)
    )


def demand_profile(events: DataFrame) -> DataFrame:
    """Compute orders per hour and its ratio to the mean, by weekday/weekend and UTC hour.

    Rates are normalized by how long the feed's ingestion period covers each hour. Hours without
    orders therefore lower the rate, and the feed's first and last hours are prorated.
    """
    aggregations = alias_columns(
        placed=F.count_if(is_type(PLACED)),
        since=F.min("ingestion_time"),
        until=F.max("ingestion_time"),
    )
    hour_of_week = F.pmod(slot_number("event_time", HOUR_S), _HOURS_PER_WEEK)
    all_hours = events.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).toDF("hour")
    by_hour = union_by_name(
        [events.withColumn("hour", hour_of_week), all_hours]
    ).groupBy("hour")

    # At most 168 rows remain after aggregation, so a single-partition window is safe.
    hour = F.col("hour")
    global_window = Window.partitionBy(F.lit(0))
    since = F.min("since").over(global_window)
    until = F.max("until").over(global_window)
    period_keys = alias_columns(
        day_type=F.when(hour.between(*_WEEKEND_HOURS), "weekend").otherwise("weekday"),
        hour_of_day=(hour % 24).cast("int"),
    )
    period_totals = (
        by_hour.agg(*aggregations)
        .withColumn(
            "micros",
            _elapsed_micros_in_hour(hour, until) - _elapsed_micros_in_hour(hour, since),
        )
        .groupBy(*period_keys)
        .agg(
            *alias_columns(
                orders_placed=F.sum("placed"),
                hours_observed=F.sum("micros") / _HOUR_MICROS,
            )
        )
        .filter((F.col("orders_placed") > 0) | (F.col("hours_observed") > 0))
    )
    rate = F.try_divide("orders_placed", "hours_observed")
    mean_rate = F.try_divide(
        F.sum("orders_placed").over(global_window),
        F.sum("hours_observed").over(global_window),
    )
    return period_totals.withColumns(
        {"orders_per_hour": rate, "multiplier": F.try_divide(rate, mean_rate)}
    )


def compare_demand_to_plan(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each zone's share of placed orders with the planned share given by its ``weight``.

    Zones without orders are included. Zones missing from ``zones`` have a null planned share.
    """
    placed = events.filter(is_type(PLACED)).select("zone_id", F.lit(1).alias("placed"))
    per_zone = materialize(
        union_by_name([placed, zones.select("zone_id", "weight")])
        .groupBy("zone_id")
        .agg(*alias_columns(orders_placed=F.count("placed"), weight=F.max("weight")))
    )

    def pct_of_total(column: str) -> Column:
        return percent(F.col(column), per_zone.agg(F.sum(column)).scalar())

    shares = alias_columns(
        actual_pct=pct_of_total("orders_placed"), planned_pct=pct_of_total("weight")
    )
    return per_zone.select("zone_id", "orders_placed", *shares).withColumn(
        "actual_to_plan", F.try_divide("actual_pct", "planned_pct")
    )
