"""Left-join the zone, restaurant and courier dimensions. Unmatched rows are kept, with nulls."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbflow.operators.lookup import join_dimension


def _join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    aliases: Mapping[str, str],
    profile: DataFrame | None = None,
) -> DataFrame:
    attributes = dimension.select(key, *aliases).withColumnsRenamed(dict(aliases))
    return join_dimension(df, attributes, key, profile=profile)


def add_zone_centres(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the centre coordinates of each row's zone, for plotting."""
    aliases = {"lat": "zone_lat", "lon": "zone_lon"}
    return _join_dimension(df, zones, "zone_id", aliases).select(
        *df.columns, *aliases.values()
    )


def enrich_orders(
    orders: DataFrame,
    zones: DataFrame,
    restaurants: DataFrame,
    couriers: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Enrich every order event (batch or streaming) with attributes from all three dimensions.

    ``profile`` is a table of representative order events. It is read only if a dimension is too
    large to broadcast, in which case it limits replication to the hot keys.
    """
    zone_aliases = {"lat": "zone_lat", "lon": "zone_lon", "weight": "zone_weight"}
    restaurant_aliases = {
        "zone_id": "restaurant_zone_id",
        "lat": "restaurant_lat",
        "lon": "restaurant_lon",
    }
    courier_aliases = {"zone_id": "courier_zone_id", "vehicle": "courier_vehicle"}
    events = orders.select(
        "event_id",
        "order_id",
        "event_type",
        "event_time",
        "zone_id",
        "restaurant_id",
        "courier_id",
    )
    enriched = _join_dimension(events, zones, "zone_id", zone_aliases, profile)
    enriched = _join_dimension(
        enriched, restaurants, "restaurant_id", restaurant_aliases, profile
    )
    enriched = _join_dimension(
        enriched, couriers, "courier_id", courier_aliases, profile
    )
    return enriched.select(
        *events.columns,
        *zone_aliases.values(),
        *restaurant_aliases.values(),
        *courier_aliases.values()
    )
