"""Deterministic k-means that runs several initialisations in the same passes over the data."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    count,
    desc,
    lit,
    posexplode,
    rint,
    sqrt,
    struct,
    transform,
    zip_with,
)

from spokehouse.functions import nested_literal

# Coordinates are summed as integer multiples of this step, so means do not depend on row order.
_QUANTISATION_STEP = 1e-12
_SAME_POINT_TOLERANCE = 1e-20


def kmeans(points: DataFrame, k: int, max_passes: int = 200) -> DataFrame:
    """Add each point's ``cluster`` and its ``distance`` from the cluster centroid.

    ``points`` is scanned once per iteration. It needs a ``vector`` with coordinates in [-1, 1] and
    ``splits``, the point's initial cluster in each trial. The trial with the lowest final sum of
    squared distances is selected. A cluster stays empty only if there are fewer than ``k`` distinct
    points. Raises RuntimeError if the centroids have not converged after ``max_passes``.
    """
    assigned = points.select("vector", posexplode("splits").alias("trial", "cluster"))
    centroids, costs = _update_centroids(assigned.withColumn("squared", lit(0.0)), k)
    for _ in range(max_passes):
        trials = posexplode(nested_literal(centroids, "array<array<array<double>>>"))
        assigned = _assign_clusters(
            points.select("vector", trials.alias("trial", "centres"))
        )
        previous_centroids, (centroids, costs) = centroids, _update_centroids(
            assigned, k
        )
        if centroids == previous_centroids:
            break
    else:
        raise RuntimeError(f"k-means has not converged after {max_passes} passes")
    best = centroids[int(np.argmin(costs))] if centroids else []
    return (
        _assign_clusters(
            points.withColumn("centres", nested_literal(best, "array<array<double>>"))
        )
        .withColumn("distance", sqrt("squared"))
        .drop("centres", "squared")
    )


def _assign_clusters(points: DataFrame) -> DataFrame:
    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("vector", centroid, lambda x, y: (x - y) * (x - y))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("squared"), index.alias("cluster"))

    closest = array_min(transform("centres", score_centroid))
    return points.withColumn("closest", closest).select(*points.columns, "closest.*")


def _update_centroids(
    assigned: DataFrame, k: int
) -> tuple[list[list[list[float]]], list[int]]:
    """Compute centroids and cost per trial, reseeding an empty cluster at the farthest point."""
    cluster_stats = (
        assigned.select("*", posexplode("vector").alias("axis", "value"))
        .groupBy("trial", "cluster", "axis")
        .agg(
            (F.sum(_steps("value")) / count("*") * _QUANTISATION_STEP).alias("mean"),
            F.sum(_steps("squared")).alias("cost"),
            F.max("squared").alias("worst"),
        )
        .toPandas()
        .sort_values(["trial", "cluster", "axis"])
    )
    centroids, costs = [], []
    for trial, trial_stats in cluster_stats.groupby("trial"):
        means = [
            cluster["mean"].tolist() for _, cluster in trial_stats.groupby("cluster")
        ]
        if len(means) < k and trial_stats["worst"].max() > _SAME_POINT_TOLERANCE:
            trial_points = assigned.where(col("trial") == int(trial))
            means.append(trial_points.orderBy(desc("squared"), "vector").first().vector)
        centroids.append(means)
        costs.append(trial_stats.loc[trial_stats["axis"] == 0, "cost"].sum())
    return centroids, costs


def _steps(column: str) -> Column:
    return rint(col(column) / _QUANTISATION_STEP).cast("long")
