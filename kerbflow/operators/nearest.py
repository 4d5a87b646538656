"""Find the nearest zone centre for every position without a cross join.

A city's few dozen centres are compiled into one expression, which needs no shuffle. Larger sets use
a spatial grid whose cells grow until every position is matched. Both searches only narrow down the
candidates and then apply the same sort key, so they return the same result.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbflow.functions.geo import great_circle_km, unit_vector
from kerbflow.operators.combine import union_by_name
from kerbflow.sources.storage import materialize

MAX_INLINE_CENTRES = 256
CELL_GROWTH = 4
MIN_CELL_SIZE = 1e-6
SPHERE_DIAMETER = 2.0

# Far above the rounding error of a score or of a squared distance on the unit sphere.
_TIE_TOLERANCE = 1e-14

_AXES = ("_x", "_y", "_z")
_CENTRE_TYPE = "struct<zone_id: string, lat: double, lon: double>"


def with_nearest_centre(
    points: DataFrame, centres: DataFrame, max_inline: int = MAX_INLINE_CENTRES
) -> DataFrame:
    """Add ``nearest``: the (``zone_id``, ``lat``, ``lon``) of the centre closest to each point.

    ``points`` must have ``latitude`` and ``longitude``. Ties are broken by the smaller zone id, and
    the column is null if there are no centres.
    """
    centres = centres.select("zone_id", "lat", "lon")
    centre_rows = centres.limit(max_inline + 1).collect()
    if not centre_rows:
        return points.withColumn("nearest", F.lit(None).cast(_CENTRE_TYPE))
    if len(centre_rows) <= max_inline:
        return _search_inline(points, sorted(centre_rows))
    return _search_grid(points, centres)


def _distance_sort_key(centre: Column) -> Column:
    """Build a sort key that orders centres by distance from the point, then by zone id."""
    distance = great_circle_km("latitude", "longitude", centre["lat"], centre["lon"])
    return F.struct(distance.alias("km"), centre.alias("centre"))


def _search_inline(points: DataFrame, centres: Sequence[Row]) -> DataFrame:
    """Find the nearest centre by maximising p.c - |c|^2 / 2, which minimises |p - c|.

    Vectors are relative to the centroid of the centres. With the origin at the centre of the Earth,
    differences between neighbouring zones would be lost to floating-point error.
    """
    lat, lon = np.radians([(centre.lat, centre.lon) for centre in centres]).T
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    centroid = vectors.mean(axis=0)
    scores_sql = ", ".join(
        f"_x * {x!r}D + _y * {y!r}D + _z * {z!r}D - {(x * x + y * y + z * z) / 2!r}D"
        for x, y, z in (vectors - centroid).tolist()
    )
    components = zip(_AXES, unit_vector("latitude", "longitude"), centroid.tolist())
    centres_json = json.dumps([centre.asDict() for centre in centres])
    centres_array = F.from_json(F.lit(centres_json), f"array<{_CENTRE_TYPE}>")

    def select_nearest(max_score: Column) -> Column:
        candidates = F.filter(
            centres_array,
            lambda _, index: F.col("_scores")[index] >= max_score - _TIE_TOLERANCE,
        )
        return F.array_min(F.transform(candidates, _distance_sort_key))["centre"]

    nearest = F.transform(F.array(F.array_max("_scores")), select_nearest)[0]
    return (
        points.withColumns(
            {axis: F.zeroifnull(value - origin) for axis, value, origin in components}
        )
        .withColumn("_scores", F.expr(f"array({scores_sql})"))
        .select(*points.columns, nearest.alias("nearest"))
    )


def _search_grid(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Match distinct positions on progressively coarser grids, then join back to ``points``."""
    sites = centres.select(
        F.struct("zone_id", "lat", "lon").alias("centre"),
        F.array(*unit_vector("lat", "lon")).alias("site"),
    )
    position_cols = ["latitude", "longitude"]
    unmatched_df = points.select(*position_cols).distinct()
    matched_dfs = []
    cell_size = _estimate_cell_size(sites)
    while True:
        result_df = materialize(_nearest_within(unmatched_df, sites, cell_size))
        matched_dfs.append(result_df.filter(F.col("nearest").isNotNull()))
        unmatched_df = result_df.filter(F.col("nearest").isNull()).select(
            *position_cols
        )
        if cell_size > SPHERE_DIAMETER or unmatched_df.isEmpty():
            return points.join(union_by_name(matched_dfs), position_cols, "left")
        cell_size *= CELL_GROWTH


def _estimate_cell_size(sites: DataFrame) -> float:
    """Return the largest cell size at which the average centre shares its cell with few others."""
    steps = math.ceil(math.log(SPHERE_DIAMETER / MIN_CELL_SIZE, CELL_GROWTH))
    sizes = F.explode(
        F.lit([MIN_CELL_SIZE * CELL_GROWTH**step for step in range(steps)])
    )
    cell = F.transform("site", lambda coordinate: F.floor(coordinate / F.col("size")))
    cell_counts = (
        sites.withColumn("size", sizes).groupBy("size", cell.alias("cell")).count()
    )
    mean_occupancy = F.sum(F.col("count") * F.col("count")) / F.sum("count")
    sparse_sizes = (
        cell_counts.groupBy("size")
        .agg(mean_occupancy.alias("crowding"))
        .filter("crowding <= 4")
    )
    return sparse_sizes.agg(F.max("size")).first()[0] or MIN_CELL_SIZE


def _nearest_within(positions: DataFrame, sites: DataFrame, radius: float) -> DataFrame:
    """Return each position's nearest centre within ``radius``, or null if there is none.

    Cells are cubes of side ``radius``, so any such centre is in the same or an adjacent cell.
    """
    cell_cols = [f"_cell{axis}" for axis in _AXES]
    replicated_sites = sites
    for index, column in enumerate(cell_cols):
        site_cell = F.floor(F.col("site")[index] / radius)
        replicated_sites = replicated_sites.withColumn(
            column, F.explode(F.sequence(site_cell - 1, site_cell + 1))
        )

    vector = unit_vector("latitude", "longitude")
    cells = {
        column: F.floor(value / radius) for column, value in zip(cell_cols, vector)
    }
    squared_distance = sum(
        F.pow(value - F.col("site")[index], 2) for index, value in enumerate(vector)
    )
    is_within_radius = F.min(squared_distance) + _TIE_TOLERANCE <= radius * radius
    nearest = F.when(
        is_within_radius, F.min(_distance_sort_key(F.col("centre")))["centre"]
    )
    return (
        positions.withColumns(cells)
        .join(replicated_sites, cell_cols, "left")
        .groupBy(*positions.columns)
        .agg(nearest.alias("nearest"))
    )
