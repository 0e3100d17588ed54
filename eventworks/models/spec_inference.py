"""Combine the individual model fits into specs that the generators can run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    atan2,
    avg,
    col,
    collect_list,
    concat,
    count,
    degrees,
    format_string,
    hypot,
    inline,
    lit,
    map_from_entries,
    min_by,
    percentile_approx,
    sort_array,
    stddev,
    struct,
    to_json,
    when,
)

from eventworks.functions import geo
from eventworks.functions.columns import finite
from eventworks.models import likelihood, regression
from eventworks.operators import walk_steps
from eventworks.operators.joins import lookup_join
from eventworks.schemas import EVENT_FIELDS
from eventworks.storage import materialize

# Steps over this many interquartile ranges from the median (5.4 standard deviations) are attributed to lost messages.
OUTLIER_STEP_THRESHOLD = 4.0
# A location is an outlier if its distance from the median location exceeds this multiple of the 75th percentile.
OUTLIER_DISTANCE_THRESHOLD = 8.0
MIN_OUTLIER_MILES = 1.0

GAUSSIAN_WALKS = ["v2", "v3", "v6"]
HEAVY_TAILED_WALK = "v4"


def infer_specs(events: DataFrame) -> DataFrame:
    """Infer a ``spec_json`` that simulates each producer's events, and count the ``fields`` with enough data to fit.

    The key distribution and heavy-tail fits need many events, so they come from the producer's most frequent actor.
    Random walks and bounding circles exclude outliers; median-based detection works while these are under 25% of rows.
    """
    with_points = events.withColumn(
        "point", geo.parse_point("location.latitude", "location.longitude")
    )
    walk_cols = [*GAUSSIAN_WALKS, HEAVY_TAILED_WALK]
    passthrough_cols = ["actor", "user_id", "v1", "v5", "point"]
    messages = materialize(
        walk_steps.number_messages_with_steps(with_points, walk_cols, passthrough_cols),
        "messages",
    )
    actor_counts = materialize(
        messages.groupBy("producer_id", "actor").count(), "labels"
    )
    by_producer = actor_counts.filter(col("actor").isNotNull()).groupBy("producer_id")
    top_actors = by_producer.agg(
        min_by("actor", struct(-col("count"), "actor")).alias("actor")
    )

    def join_on_top_actor(fits: DataFrame) -> DataFrame:
        return lookup_join(
            top_actors, materialize(fits, "fits"), ["actor"], ["producer_id"]
        )

    weights = map_from_entries(
        sort_array(collect_list(struct("actor", "count")))
    ).alias("dist")
    precision = struct(lit("gamma").alias("class"), "dof").alias("precision")
    tail_fits = likelihood.fit_heavy_tail_from_steps(
        walk_steps.unpivot_steps(messages, [HEAVY_TAILED_WALK], ["actor"])
    )
    key_fits = likelihood.key_skew_fit(messages, are_distinct=True)
    entries = (
        _build_spec_entries(
            join_on_top_actor(key_fits), "user_id", "foreign-key", "size", "skew"
        )
        .union(_build_spec_entries(by_producer.agg(weights), "actor", "string", "dist"))
        .union(
            _build_spec_entries(
                actor_counts.select("producer_id").distinct(), "ts", "current-time"
            )
        )
        .union(
            _build_spec_entries(
                regression.fit_sine_from_numbered(messages),
                "v1",
                "sin",
                "period",
                "amplitude",
            )
        )
        .union(
            _build_spec_entries(
                _walks(messages), col("measure"), "random-walk", "mean", "sd"
            )
        )
        .union(
            _build_spec_entries(
                join_on_top_actor(tail_fits), "v4", "random-walk", precision
            )
        )
        .union(
            _build_spec_entries(
                likelihood.gamma_fit(messages, are_distinct=True),
                "v5",
                "gamma",
                "alpha",
                "beta",
            )
        )
        .union(
            _build_spec_entries(
                _fit_bounding_circles(messages), "location", "zip", "near", "milesFrom"
            )
        )
    )
    sorted_entries = sort_array(collect_list(struct("position", "entry")))["entry"]
    spec_json = concat(lit("["), array_join(sorted_entries, ","), lit("]"))
    return entries.groupBy("producer_id").agg(
        count("*").cast("int").alias("fields"), spec_json.alias("spec_json")
    )


def _build_spec_entries(
    fits: DataFrame, name: Column | str, class_name: str, *parameters: Column | str
) -> DataFrame:
    """Build one spec entry per fit, rounded to six significant digits for readability and to hide summation order."""
    double_cols = (column for column, dtype in fits.dtypes if dtype == "double")
    fits = fits.withColumns(
        {
            column: format_string("%.6g", column).try_cast("double")
            for column in double_cols
        }
    )
    entry = to_json(
        struct(lit(name).alias("name"), lit(class_name).alias("class"), *parameters)
    )
    position = array_position(lit(list(EVENT_FIELDS)), lit(name))
    return fits.select("producer_id", position.alias("position"), entry.alias("entry"))


def _with_producer_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute per-producer aggregates and join them back to each row."""
    summary = rows.groupBy("producer_id").agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    return lookup_join(
        rows, materialize(summary, "summary"), ["producer_id"], ["message_id"]
    )


def _walks(messages: DataFrame) -> DataFrame:
    """Estimate the step ``mean`` and ``sd`` per producer and ``measure``, excluding outliers."""
    steps = {name: finite(f"{name}_step") for name in GAUSSIAN_WALKS}
    quartiles = {
        name: percentile_approx(step, [0.25, 0.5, 0.75]) for name, step in steps.items()
    }

    def fit_measure(name: str) -> Column:
        q1, median, q3 = (col(name)[index] for index in range(3))
        inliers = when(
            F.abs(steps[name] - median) <= OUTLIER_STEP_THRESHOLD * (q3 - q1),
            steps[name],
        )
        return struct(
            lit(name).alias("measure"),
            avg(inliers).alias("mean"),
            stddev(inliers).alias("sd"),
        )

    fits = (
        _with_producer_aggregates(messages, **quartiles)
        .groupBy("producer_id")
        .agg(array(*map(fit_measure, steps)).alias("fits"))
    )
    return fits.select("producer_id", inline("fits")).filter(finite("sd").isNotNull())


def _fit_bounding_circles(messages: DataFrame) -> DataFrame:
    """Estimate the centre and radius of each producer's locations, excluding outliers.

    The centre is the midpoint of the inliers' bounding box, because their median is biased towards dense areas.
    """

    def from_cartesian(x: Column, y: Column, z: Column) -> Column:
        return geo.point(degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x)))

    axes = geo.to_cartesian("point")
    miles_from_median = geo.haversine_miles("point", "median")
    points = messages.select("producer_id", "message_id", "point").filter(
        col("point").isNotNull()
    )
    points = _with_producer_aggregates(
        points, median=from_cartesian(*(percentile_approx(axis, 0.5) for axis in axes))
    )
    points = _with_producer_aggregates(
        points, usual_miles=percentile_approx(miles_from_median, 0.75)
    )
    inliers = points.filter(
        miles_from_median
        <= OUTLIER_DISTANCE_THRESHOLD * col("usual_miles") + MIN_OUTLIER_MILES
    )
    return (
        _with_producer_aggregates(
            inliers,
            centre=from_cartesian(*((F.min(axis) + F.max(axis)) / 2 for axis in axes)),
        )
        .groupBy(
            "producer_id",
            format_string("%.6f,%.6f", "centre.latitude", "centre.longitude").alias(
                "near"
            ),
        )
        .agg(
            F.round(F.max(geo.haversine_miles("point", "centre")) + 0.01, 2).alias(
                "milesFrom"
            )
        )
    )
