"""Find the nearest postal area to a point using equi-joins on a spatial grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    rint,
    sequence,
    struct,
    when,
)

from eventworks.functions import geo
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import evaluate_once
from eventworks.storage import materialize

SEARCH_STEPS = 4
RADIUS_GROWTH_FACTOR = 4
# Distances are rounded to this precision so that floating-point error does not break ties.
TIE_TOLERANCE_MILES = 1e-9

_CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")


def areas_with_valid_coordinates(postal_areas: DataFrame) -> DataFrame:
    """Return the areas with valid coordinates, parsed into a ``point`` column."""
    return evaluate_once(
        postal_areas, point=geo.parse_point("latitude", "longitude")
    ).filter("point IS NOT NULL")


def find_nearest_areas(
    points: DataFrame, postal_areas: DataFrame, max_miles: float
) -> DataFrame:
    """Return the nearest area's ``zip`` and ``miles`` for each distinct ``point``, or nulls if none is in range.

    The search radius grows at each step. Matched points skip later searches, since an area within the radius is
    closer than any outside it. A point in a dense region is therefore compared only with nearby areas.
    """
    areas = (
        areas_with_valid_coordinates(postal_areas)
        .groupBy(col("point").alias("area_point"))
        .agg(F.min("zip").alias("zip"))
    )
    matches = (
        points.select("point")
        .distinct()
        .withColumn("nearest", lit(None).cast("struct<miles:double,zip:string>"))
    )
    for step in reversed(range(SEARCH_STEPS)):
        matches = _find_nearest_within_radius(
            matches, areas, max_miles / RADIUS_GROWTH_FACTOR**step
        )
    return matches.select("point", "nearest.*")


def _find_nearest_within_radius(
    points: DataFrame, areas: DataFrame, radius: float
) -> DataFrame:
    def cell_index(position: Column) -> Column:
        return floor(position / (2 * radius))

    for name, coord in zip(_CELL_COLUMNS, geo.to_cartesian("area_point")):
        padded_radius = radius + TIE_TOLERANCE_MILES
        areas = areas.withColumn(
            name,
            explode(
                sequence(
                    cell_index(coord - padded_radius), cell_index(coord + padded_radius)
                )
            ),
        )
    is_unmatched = col("nearest").isNull()
    cells = {
        name: when(is_unmatched, cell_index(coord))
        for name, coord in zip(_CELL_COLUMNS, geo.to_cartesian("point"))
    }
    candidate_pairs = lookup_join(
        points.withColumns(cells), areas, _CELL_COLUMNS, ["point"], "left"
    )
    miles = geo.haversine_miles("point", "area_point")
    candidate = when(
        miles <= radius,
        struct(
            (rint(miles / TIE_TOLERANCE_MILES) * TIE_TOLERANCE_MILES).alias("miles"),
            "zip",
        ),
    )
    return candidate_pairs.groupBy("point").agg(
        F.min(coalesce("nearest", candidate)).alias("nearest")
    )


def verify_postal_codes(
    events: DataFrame, postal_areas: DataFrame, max_miles: float = 5.0
) -> DataFrame:
    """Return the reported zip and the nearest area's zip for each message with valid coordinates."""
    geolocated = evaluate_once(
        events, point=geo.parse_point("location.latitude", "location.longitude")
    )
    geolocated = geolocated.filter("point IS NOT NULL").select(
        "message_id", col("location.zip").alias("given_zip"), "point"
    )
    nearest = materialize(
        find_nearest_areas(geolocated, postal_areas, max_miles), "nearest"
    )
    matched = lookup_join(
        geolocated.distinct(), nearest, ["point"], ["message_id"], like=geolocated
    )
    return matched.selectExpr(
        "message_id", "given_zip", "zip AS nearest_zip", "round(miles, 3) AS miles"
    )
