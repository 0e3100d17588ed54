"""Cluster producers by the drift and noise of their random walks."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    hypot,
    lit,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from eventworks.functions.columns import floor_div
from eventworks.functions.draws import DEFAULT_SEED
from eventworks.operators.ordered import exact_medians, rank_within_groups
from eventworks.operators.shaping import cached
from eventworks.operators.walk_steps import compute_steps
from eventworks.storage import materialize

# k-means has converged when at most this fraction of producers would be reassigned.
CONVERGENCE_FRACTION = 0.001
MAX_ITERATIONS = 300

Centroids = list[tuple[float, float]]


def walk_features(events: DataFrame, min_steps: int = 20) -> DataFrame:
    """Compute each producer's ``drift`` (median ``v6`` step) and ``noise`` (median absolute ``v3`` step)."""
    is_drift = col("measure") == "v6"
    steps = compute_steps(events, ["v3", "v6"]).withColumn(
        "step", when(is_drift, col("step")).otherwise(F.abs("step"))
    )
    medians = exact_medians(
        materialize(steps, "steps"), ["producer_id", "measure"], "step", "message_id"
    )
    return (
        medians.filter(col("size") >= min_steps)
        .groupBy("producer_id")
        .pivot("measure", ["v6", "v3"])
        .max("median")
        .toDF("producer_id", "drift", "noise")
        .filter("drift IS NOT NULL AND noise IS NOT NULL")
    )


def cluster(
    features: DataFrame, num_clusters: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``cluster`` column from k-means on ``drift`` and ``noise``, each scaled to unit variance.

    k-means only finds a local optimum, so this refines the better of two initializations: Spark's k-means|| and
    equal-sized drift quantile buckets. The result is never worse than the quantile baseline.
    """
    features = materialize(features, "features")
    num_points, drift_std, noise_std = features.agg(
        count("*"), stddev_pop("drift"), stddev_pop("noise")
    ).first()
    if num_points < 2:
        return features.withColumn("cluster", lit(0))
    scaled = {
        "x": try_divide("drift", lit(drift_std)),
        "y": try_divide("noise", lit(noise_std)),
    }
    with cached(features.withColumns(scaled).fillna(0.0, list(scaled))) as points:
        _, centroids = min(
            _init_from_quantiles(points, num_clusters),
            _fit_spark_kmeans(points, num_clusters, seed),
        )
        centroids = _refine_centroids(points, centroids, num_points)
    return points.select(
        *features.columns, _nearest_centroid(centroids).alias("cluster")
    )


def _init_from_quantiles(
    points: DataFrame, num_clusters: int
) -> tuple[float, Centroids]:
    rank = col("place")
    base_size = floor_div(col("size"), num_clusters)
    remainder = col("size") % num_clusters
    bucket = when(
        rank < remainder * (base_size + 1), floor_div(rank, base_size + 1)
    ).otherwise(floor_div(rank - remainder, base_size))
    cost = count("*") * (var_pop("x") + var_pop("y"))
    buckets = (
        rank_within_groups(points, [], ["drift", "producer_id"])
        .groupBy(bucket)
        .agg(*_centroid_aggregates(), cost.alias("cost"))
        .collect()
    )
    return sum(row.cost for row in buckets), sorted((row.x, row.y) for row in buckets)


def _fit_spark_kmeans(
    points: DataFrame, num_clusters: int, seed: int
) -> tuple[float, Centroids]:
    model = KMeans(k=num_clusters, seed=seed).fit(
        points.select(array_to_vector(array("x", "y")).alias("features"))
    )
    return model.summary.trainingCost, sorted(
        (float(x), float(y)) for x, y in model.clusterCenters()
    )


def _refine_centroids(
    points: DataFrame, centroids: Centroids, num_points: int
) -> Centroids:
    """Run Lloyd's algorithm. Each pass recomputes the centroids and counts points reassigned since the last pass."""
    previous = None
    for _ in range(MAX_ITERATIONS):
        is_reassigned = (
            lit(True)
            if previous is None
            else _nearest_centroid(previous) != col("cluster")
        )
        assigned = points.withColumn("cluster", _nearest_centroid(centroids))
        stats = (
            assigned.groupBy("cluster")
            .agg(*_centroid_aggregates(), count_if(is_reassigned).alias("moved"))
            .collect()
        )
        if sum(row.moved for row in stats) <= CONVERGENCE_FRACTION * num_points:
            return previous
        means = {row.cluster: (row.x, row.y) for row in stats}
        previous, centroids = centroids, [
            means.get(index, centroid) for index, centroid in enumerate(centroids)
        ]
    raise ArithmeticError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def _centroid_aggregates() -> list[Column]:
    return [avg(axis).alias(axis) for axis in ("x", "y")]


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = (
        struct(
            hypot(col("x") - x, col("y") - y).alias("distance"),
            lit(index).alias("number"),
        )
        for index, (x, y) in enumerate(centroids)
    )
    return array_min(array(*distances))["number"]
