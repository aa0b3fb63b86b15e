"""Weighted PageRank over the station graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from spokehouse.functions import explode_records, trips
from spokehouse.runtime import checkpoint

_CHECKPOINT_INTERVAL = 7

# A node is a station or the pool, a virtual teleport node whose score is redistributed uniformly.
_NODE_KEYS = ["is_pool", "station_id"]
_TARGET_KEYS = ["to_pool", "to_station"]


def compute_station_pagerank(
    hires: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each station's PageRank, out-degree and in-degree over one-way hires.

    Edges are weighted by hire count. Teleport mass and the scores of dangling nodes (stations with
    no departures) are redistributed uniformly, so the scores sum to 1.
    """
    routes = checkpoint(hires.filter(trips.is_one_way()).groupBy(*trips.ROUTE).count())
    endpoints = explode_records(
        dict(station_id="start_station_id", sent="count"),
        dict(station_id="end_station_id", sent=None),
    )
    stations = checkpoint(
        routes.select(endpoints)
        .groupBy("station_id")
        .agg(
            F.sum("sent").alias("departures"),
            count("sent").alias("out_routes"),
            count_if(isnull("sent")).alias("in_routes"),
        )
    )
    transitions = checkpoint(_transitions(routes, stations, damping))

    # The teleport node's outgoing transitions give the uniform initial distribution.
    scores = (
        transitions.filter("is_pool")
        .select(*_TARGET_KEYS, "share")
        .toDF(*_NODE_KEYS, "score")
    )
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(scores.hint("shuffle_hash"), _NODE_KEYS)
            .groupBy(*_TARGET_KEYS)
            .agg(F.sum(col("score") * col("share")))
            .toDF(*_NODE_KEYS, "score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint(scores)
    station_scores = scores.filter(~col("is_pool")).join(stations, "station_id")
    return station_scores.select("station_id", "score", "out_routes", "in_routes")


def _transitions(routes: DataFrame, stations: DataFrame, damping: float) -> DataFrame:
    """Build the transition weights: the ``share`` of each node's score sent to each target.

    Score sent to a station also credits the teleport node with the fraction that the station will
    not forward along its routes. Each iteration is then one join and one aggregation, with no
    global total to collect in between.
    """
    start, end = trips.ROUTE
    route_edges = routes.join(stations, col(start) == col("station_id")).select(
        lit(False), start, lit(False), end, damping * col("count") / col("departures")
    )
    from_teleport = stations.select(
        lit(True), lit(0), lit(False), "station_id", lit(1 / max(stations.count(), 1))
    )
    to_stations = route_edges.union(from_teleport).toDF(
        *_NODE_KEYS, *_TARGET_KEYS, "share"
    )
    teleport_prob = when(col("out_routes") > 0, 1 - damping).otherwise(1.0)
    targets = stations.select(
        col("station_id").alias("to_station"), teleport_prob.alias("unsent")
    )
    to_teleport = (
        to_stations.join(targets, "to_station")
        .groupBy(*_NODE_KEYS)
        .agg(lit(True), lit(0), F.sum(col("share") * col("unsent")))
    )
    return to_stations.union(to_teleport)
