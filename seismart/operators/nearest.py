"""Exact geospatial nearest-neighbour search, without a cross join of points and sites."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismart.operators.joins import skew_join
from seismart.runtime import materialize, materialize_and_aggregate

EARTH_RADIUS_KM = 6371.0
SITES_PER_CELL = 64

_COORDINATE_COLUMNS = ("latitude", "longitude")
_AXES = ("x", "y", "z")
# Level 0 is the eight octants. Each level divides the cell width by four, down to about 40 cm.
_FINEST_LEVEL = 12
# Tolerance, in Earth radii, that keeps floating-point error from pruning a cell.
_EPSILON = 1e-9


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance between two points given in degrees; exactly 0 for identical points."""
    lon_term = (
        F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    )
    haversine = F.sin(F.radians(lat2 - lat1) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add unit-sphere coordinates x, y and z, so the poles and antimeridian need no special handling."""
    lat, lon = (F.radians(name) for name in _COORDINATE_COLUMNS)
    return df.withColumns(
        {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    )


def _cell_id(level: Column) -> Column:
    # Scale to just under the full width, so a coordinate of exactly 1 does not create an extra cell.
    return F.xxhash64(
        *(F.floor(F.col(axis) * (1 - _EPSILON) * F.pow(4.0, level)) for axis in _AXES)
    )


def _prune_cells(candidates: DataFrame) -> DataFrame:
    """Drop cells whose minimum distance from a point exceeds the maximum distance of another candidate cell."""
    min_distance = F.sqrt(
        sum(F.expr(f"greatest(low_{a} - {a}, {a} - high_{a}, 0d)") ** 2 for a in _AXES)
    )
    max_distance = F.sqrt(
        sum(F.expr(f"greatest({a} - low_{a}, high_{a} - {a})") ** 2 for a in _AXES)
    )
    return (
        candidates.withColumn(
            "_reach", F.min(max_distance).over(Window.partitionBy(*_COORDINATE_COLUMNS))
        )
        .where(min_distance <= F.col("_reach") + _EPSILON)
        .select(*_COORDINATE_COLUMNS, *_AXES, F.col("_child").alias("_cell"))
    )


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    id_col: str,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Return the nearest site's ``id_col`` and ``distance_km`` for each distinct (latitude, longitude) in ``points``.

    Ties are broken by the lowest ID. Sites are indexed in a hierarchical grid with a bounding box
    per cell. Each point descends the levels, keeping only the cells that could contain its nearest
    site, until the cells are small enough to compare their sites directly.
    """
    sites = materialize(
        _with_cartesian_coordinates(
            sites.groupBy(*_COORDINATE_COLUMNS).agg(F.min(id_col).alias(id_col))
        )
    )
    level = F.col("_level")
    bounds = [
        bound
        for a in _AXES
        for bound in (F.min(a).alias(f"low_{a}"), F.max(a).alias(f"high_{a}"))
    ]
    boxes, max_overfull_level = materialize_and_aggregate(
        sites.withColumn(
            "_level", F.explode(F.sequence(F.lit(1), F.lit(_FINEST_LEVEL)))
        )
        .groupBy(
            "_level",
            _cell_id(level - 1).alias("_cell"),
            _cell_id(level).alias("_child"),
        )
        .agg(F.count("*").alias("_sites"), *bounds),
        F.max(F.when(F.col("_sites") > sites_per_cell, level)),
    )
    max_depth = min((max_overfull_level or 0) + 1, _FINEST_LEVEL)

    octants = F.array(
        *(
            F.expr(f"xxhash64({x}L, {y}L, {z}L)")
            for x, y, z in product((-1, 0), repeat=3)
        )
    )
    candidates = _with_cartesian_coordinates(
        points.select(*_COORDINATE_COLUMNS).distinct()
    ).withColumn("_cell", F.explode(octants))
    for depth in range(1, max_depth + 1):
        candidates = _prune_cells(
            skew_join(candidates, boxes.where(level == depth), ["_cell"], "inner")
        )

    site_coordinates = [
        F.col(name).alias(f"_site_{name}") for name in _COORDINATE_COLUMNS
    ]
    distance = great_circle_km(
        *map(F.col, (*_COORDINATE_COLUMNS, "_site_latitude", "_site_longitude"))
    )
    # Round distances to the micrometre, so floating-point noise does not break ties.
    sort_key = F.struct(
        F.rint(distance * 1e9).alias("_micrometres"),
        id_col,
        distance.alias("distance_km"),
    )
    indexed_sites = sites.select(
        _cell_id(F.lit(max_depth)).alias("_cell"), id_col, *site_coordinates
    )
    return (
        skew_join(candidates, indexed_sites, ["_cell"], "inner")
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min(sort_key).alias("_nearest"))
        .select(*_COORDINATE_COLUMNS, f"_nearest.{id_col}", "_nearest.distance_km")
    )
