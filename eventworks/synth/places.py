"""Radius-based postal area lookups for synthetic data generators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from eventworks.functions import geo
from eventworks.functions.columns import folded_literal
from eventworks.functions.draws import RandomSampler
from eventworks.operators.joins import lookup_join
from eventworks.operators.nearest import areas_with_valid_coordinates
from eventworks.operators.ordered import OrderedBlocks, row_index
from eventworks.storage import materialize
from eventworks.synth.specs import PostalArea, SpecError

MAX_LITERAL_AREAS = 10_000
MILES_PER_DEGREE = math.radians(geo.EARTH_RADIUS_MILES)


class NearbyAreas:
    """Candidate postal areas for a field, ordered by ``zip``.

    Small sets are inlined in the query plan as a literal; larger ones are materialized as a lookup table.
    """

    def __init__(self, postal_areas: DataFrame, field: PostalArea):
        distance = geo.haversine_miles(
            "point", geo.point(field.latitude, field.longitude)
        )
        nearby_df = areas_with_valid_coordinates(postal_areas).filter(
            distance <= field.miles
        )
        nearby_df = nearby_df.select("zip", struct(*field.parts).alias("area"))
        head_rows = nearby_df.orderBy("zip").limit(MAX_LITERAL_AREAS + 1).collect()
        if not head_rows:
            raise SpecError(
                f"no postal area lies within {field.miles} miles of {field.latitude},{field.longitude}"
            )
        self._numbered: DataFrame | None = None
        if len(head_rows) <= MAX_LITERAL_AREAS:
            area_type = nearby_df.schema["area"].dataType.simpleString()
            self._literal = folded_literal(
                [row.area.asDict() for row in head_rows], f"array<{area_type}>"
            )
            self._size = len(head_rows)
        else:
            indexed_df = OrderedBlocks(nearby_df, [], ["zip"]).scan(
                nearby_df, _area_no=row_index()
            )
            self._numbered = materialize(indexed_df.select("_area_no", "area"), "areas")
            self._size = self._numbered.count()

    def attach(
        self,
        df: DataFrame,
        output_col: str,
        sampler: RandomSampler,
        id_cols: Sequence[str],
    ) -> DataFrame:
        """Add a uniformly sampled postal area to each row as ``output_col``."""
        area_index = sampler.index(self._size)
        if self._numbered is None:
            return df.withColumn(output_col, self._literal[area_index])
        areas_df = self._numbered.withColumnRenamed("area", output_col)
        return lookup_join(
            df.withColumn("_area_no", area_index), areas_df, ["_area_no"], id_cols
        ).drop("_area_no")


def join_areas_within_radius(
    centres_df: DataFrame, postal_areas: DataFrame
) -> DataFrame:
    """Join each row to the postal areas within ``miles`` of its ``centre``, using latitude bands as the join key."""
    latitude = col("centre.latitude")
    radius_deg = col("miles") / MILES_PER_DEGREE + 1e-9
    min_lat = greatest(latitude - radius_deg, lit(-90.0))
    max_lat = least(latitude + radius_deg, lit(90.0))
    bands_df = centres_df.withColumn(
        "band", explode(sequence(floor(min_lat), floor(max_lat)))
    )
    areas_df = areas_with_valid_coordinates(postal_areas).withColumn(
        "band", floor("point.latitude")
    )
    return lookup_join(areas_df, bands_df, ["band"], ["zip"]).filter(
        geo.haversine_miles("point", "centre") <= col("miles")
    )
