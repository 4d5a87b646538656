"""Geospatial courier analytics. ``pings`` must be deduplicated; see ``deduplicate_events``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import ON_PICKUP
from kerbflow.functions.events import has_gps_fix, has_status
from kerbflow.functions.geo import great_circle_km
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.combine import union_by_name
from kerbflow.operators.nearest import MAX_INLINE_CENTRES, with_nearest_centre
from kerbflow.operators.regions import label_regions
from kerbflow.sources.storage import materialize

# Cells of 1/512 degree span about 200 metres north to south.
CELLS_PER_DEGREE = 512


def find_nearest_zones(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each ping's reported zone with its nearest zone centre (null without a GPS fix)."""
    positions = pings.select(
        "event_id", "courier_id", "zone_id", "latitude", "longitude"
    )
    with_nearest = with_nearest_centre(positions, zones)
    return with_nearest.withColumn(
        "nearest", F.when(has_gps_fix(), F.col("nearest"))
    ).select(
        "event_id",
        "courier_id",
        "zone_id",
        *alias_columns(
            nearest_zone_id=F.col("nearest.zone_id"),
            distance_km=great_circle_km(
                "latitude", "longitude", "nearest.lat", "nearest.lon"
            ),
            zone_matches=F.col("nearest.zone_id") == F.col("zone_id"),
        ),
    )


def refit_zone_centres(
    pings: DataFrame,
    zones: DataFrame,
    iterations: int = 10,
    max_inline: int = MAX_INLINE_CENTRES,
) -> DataFrame:
    """Refit the zone centres by running k-means on ping positions, initialized from ``zones``.

    The centre of an empty cluster is left unchanged. The output column ``pings`` is the number of
    pings assigned to each centre in the last iteration.
    """
    positions = materialize(pings.filter(has_gps_fix()).select("latitude", "longitude"))
    centre_updates = alias_columns(
        lat=F.coalesce(F.avg("latitude"), F.max("lat")),
        lon=F.coalesce(F.avg("longitude"), F.max("lon")),
        pings=F.count("latitude"),
    )
    spark = zones.sparkSession
    can_inline = zones.count() <= max_inline
    centres = zones.select(
        "zone_id", "lat", "lon", F.lit(0).cast("bigint").alias("pings")
    )
    for _ in range(iterations):
        with_nearest = with_nearest_centre(positions, centres, max_inline)
        assignments = with_nearest.select("nearest.zone_id", *positions.columns)
        centres = (
            union_by_name([assignments, centres])
            .groupBy("zone_id")
            .agg(*centre_updates)
        )
        # The next iteration inlines a small set of centres anyway, so collect rather than write it.
        centres = (
            spark.createDataFrame(centres.toArrow())
            if can_inline
            else materialize(centres)
        )
    return centres


def find_pickup_hotspots(
    pings: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    density_factor: float = 2,
) -> DataFrame:
    """Find connected regions with a high density of pickup pings, ignoring zone boundaries.

    A hotspot is a group of adjacent grid cells that each have at least ``density_factor`` times
    the mean ping count of non-empty cells.
    """
    cell_keys = alias_columns(
        y=F.floor(F.col("latitude") * cells_per_degree),
        x=F.floor(F.col("longitude") * cells_per_degree),
    )
    courier_cells = materialize(
        pings.filter(has_status(ON_PICKUP) & has_gps_fix())
        .groupBy(*cell_keys, "courier_id")
        .agg(
            *alias_columns(
                pings=F.count("*"),
                lat_sum=F.sum("latitude"),
                lon_sum=F.sum("longitude"),
            )
        )
    )
    totals = [F.sum(name).alias(name) for name in ("pings", "lat_sum", "lon_sum")]
    cells = courier_cells.groupBy("y", "x").agg(*totals)
    threshold = cells.agg(
        F.try_divide(F.sum("pings") * density_factor, F.count("*"))
    ).scalar()
    dense_cells = label_regions(cells.filter(F.col("pings") >= threshold))

    region_keys = ["anchor_y", "anchor_x"]
    courier_counts = (
        courier_cells.join(dense_cells.select("y", "x", *region_keys), ["y", "x"])
        .groupBy(*region_keys)
        .agg(F.count_distinct("courier_id").alias("couriers"))
    )
    hotspots = dense_cells.groupBy(*region_keys).agg(
        F.count("*").alias("cells"), *totals
    )
    centre = alias_columns(
        centre_lat=F.col("lat_sum") / F.col("pings"),
        centre_lon=F.col("lon_sum") / F.col("pings"),
    )
    return hotspots.join(courier_counts, region_keys).select(
        *region_keys, "cells", "pings", "couriers", *centre
    )
