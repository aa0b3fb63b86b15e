"""Modularity-based community detection that groups stations into zones for redistribution crews."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions import geo, coalesce_zero, explode_records, trips
from spokehouse.operators.components import with_connected_component
from spokehouse.runtime import checkpoint

# Cut points of the initial 2x2 and 4x4 grids, in standard deviations from the mean position.
_INITIAL_GRIDS = ((0.0,), (-0.67, 0.0, 0.67))
_NO_POSITION = -1

# Each iteration skips about one in this many stations, so neighbours cannot swap zones forever.
_MOVE_SKIP_MODULUS = 8


def assign_station_zones(
    hires: DataFrame, stations: DataFrame, min_gain: float = 0.002
) -> DataFrame:
    """Assign each station to a connected zone by greedy modularity optimisation.

    Each trial starts from a geographic grid. Stations move simultaneously to the zone with the
    highest modularity gain, until no trial improves on its best score by ``min_gain``. Modularity
    is at most 1, which guarantees termination. The best assignment seen is kept, so the result is
    never worse than the 2x2 grid. Splitting its zones into connected components only improves it.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    start, end = trips.ROUTE
    edges = checkpoint(
        hires.filter(trips.is_one_way())
        .groupBy(least(start, end).alias("a"), greatest(start, end).alias("b"))
        .agg(F.count("*").alias("rides"))
        .select(
            "rides",
            explode_records(
                dict(station_id="a", other="b"), dict(station_id="b", other="a")
            ),
        )
    )
    total_degree = edges.agg(F.sum("rides")).first()[0] or 1
    assignments = _init_grid_zones(
        edges.groupBy("station_id").agg(F.sum("rides").alias("trips")), stations
    )
    history, best_scores = [], {}
    for iteration in count():
        evaluated = checkpoint(_evaluate_zone_moves(assignments, edges, total_degree))
        scores = dict(_compute_modularity(evaluated, total_degree).collect())
        history += [
            (score, trial, evaluated) for trial, score in sorted(scores.items())
        ]
        if all(
            score < best_scores.get(trial, -1) + min_gain
            for trial, score in scores.items()
        ):
            break
        best_scores = {
            trial: max(score, best_scores.get(trial, -1))
            for trial, score in scores.items()
        }
        skip_move = (
            pmod(xxhash64("station_id", lit(iteration)), _MOVE_SKIP_MODULUS) == 0
        )
        next_zone = when(skip_move, col("zone")).otherwise(col("best_zone"))
        assignments = evaluated.select(
            "trial", "station_id", "trips", next_zone.alias("zone")
        )
    _, trial, best = max(history, key=lambda entry: entry[0], default=(0, 0, evaluated))
    return _split_disconnected_zones(
        best.filter(col("trial") == trial), edges, total_degree
    )


def _init_grid_zones(nodes: DataFrame, stations: DataFrame) -> DataFrame:
    """Assign each station an initial ``zone`` from its grid cell, with one trial per grid."""
    geolocated = stations.filter(geo.has_coordinates())
    moments = [array(avg(c), stddev_pop(c)).alias(c) for c in ("latitude", "longitude")]
    coordinate_stats = geolocated.agg(*moments).first()

    def bucketize(coordinate: str, cuts: tuple[float, ...]) -> Column:
        mean, stddev = map(lit, coordinate_stats[coordinate])
        return sum((col(coordinate) > mean + cut * stddev).cast("long") for cut in cuts)

    cells = [
        bucketize("latitude", cuts) * (len(cuts) + 1) + bucketize("longitude", cuts)
        for cuts in _INITIAL_GRIDS
    ]
    zones = posexplode(array(*(coalesce(cell, lit(_NO_POSITION)) for cell in cells)))
    joined = nodes.join(geolocated, col("station_id") == col("id"), "left")
    return joined.select("station_id", "trips", zones.alias("trial", "zone"))


def _evaluate_zone_moves(
    assignments: DataFrame, edges: DataFrame, total_degree: int
) -> DataFrame:
    """Add each station's intra-zone rides (``inside``) and ``best_zone`` by modularity gain."""
    volume = F.sum("trips").over(Window.partitionBy("trial", "zone"))
    current_zones = assignments.withColumn("volume", volume)
    # Candidates are the neighbours' zones plus the current zone, whose row carries the trip count.
    candidates = (
        edges.join(
            current_zones.drop("trips").withColumnRenamed("station_id", "other"),
            "other",
        )
        .unionByName(current_zones, allowMissingColumns=True)
        .groupBy("trial", "station_id", "zone", "volume")
        .agg(
            coalesce_zero(F.sum("rides")).alias("rides"),
            F.max("trips").alias("own_trips"),
        )
        .withColumn(
            "trips", F.max("own_trips").over(Window.partitionBy("trial", "station_id"))
        )
    )
    is_current_zone = isnotnull("own_trips")
    expected_rides = col("trips") * (
        (col("volume") - coalesce_zero("own_trips")) / total_degree
    )
    sort_key = struct(col("rides") - expected_rides, is_current_zone, "zone")
    return candidates.groupBy("trial", "station_id", "trips").agg(
        F.max(when(is_current_zone, col("zone"))).alias("zone"),
        F.max(when(is_current_zone, col("rides"))).alias("inside"),
        F.max(sort_key)["zone"].alias("best_zone"),
    )


def _compute_modularity(assignments: DataFrame, total_degree: int) -> DataFrame:
    """Compute modularity per trial, using integer sums so that results are deterministic."""
    zones = assignments.groupBy("trial", "zone").agg(
        F.sum("inside").alias("inside"),
        F.sum("trips").cast("decimal(18,0)").alias("volume"),
    )
    expected_rides = F.sum(col("volume") * col("volume")).cast("double") / total_degree
    modularity = (F.sum("inside") - expected_rides) / total_degree
    return zones.groupBy("trial").agg(modularity.alias("modularity"))


def _split_disconnected_zones(
    assignments: DataFrame, edges: DataFrame, total_degree: int
) -> DataFrame:
    zones = assignments.select("station_id", "zone")
    intra_zone = edges.join(zones, "station_id").join(
        zones.toDF("other", "zone"), ["other", "zone"]
    )
    zone_edges = intra_zone.select("station_id", "other").toDF("a", "b")
    components = with_connected_component(
        assignments.drop("zone"), "station_id", zone_edges, "zone"
    )
    modularity = (
        _compute_modularity(components, total_degree).select("modularity").scalar()
    )
    return components.select(
        "station_id",
        "trips",
        col("zone").alias("zone_id"),
        modularity.alias("modularity"),
    )
