"""Single-source shortest paths over the station graph, weighted by ride time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from spokehouse.functions import trips
from spokehouse.operators.median import upper_half_value
from spokehouse.runtime import checkpoint


def timed_links(hires: DataFrame) -> DataFrame:
    """Build one edge per route with its ``rides`` count and exact lower median ``seconds``.

    The median is computed from counts per distinct duration, so a route has at most 86,400 rows.
    """
    durations = (
        hires.filter(trips.is_plausible_one_way_ride())
        .groupBy(*trips.ROUTE, "duration")
        .count()
    )
    return (
        durations.withColumn(
            "upper_half", upper_half_value("duration", "count", trips.ROUTE)
        )
        .groupBy(*trips.ROUTE)
        .agg(F.sum("count").alias("rides"), F.min("upper_half").alias("seconds"))
    )


def find_shortest_paths(edges: DataFrame, origin: int | None = None) -> DataFrame:
    """Find the shortest ride time to every reachable station, breaking ties by fewest hops.

    The origin defaults to the station with the most departures. Each iteration extends only the
    paths improved by the previous one, until the frontier is empty.
    """
    edges = checkpoint(edges)
    departures = edges.groupBy("start_station_id").agg(F.sum("rides").alias("rides"))
    busiest = departures.orderBy(desc("rides"), "start_station_id").limit(1)
    start_id = col("start_station_id") if origin is None else lit(origin).cast("long")
    zero = lit(0).cast("long")
    columns = ["origin_id", "station_id", "total_sec", "hops", "is_new"]
    paths = checkpoint(
        busiest.select(start_id, start_id, zero, zero, lit(True)).toDF(*columns)
    )

    while not (frontier := paths.filter("is_new")).isEmpty():
        candidates = frontier.join(
            edges, col("station_id") == col("start_station_id")
        ).select(
            "origin_id",
            "end_station_id",
            col("total_sec") + col("seconds"),
            col("hops") + 1,
            "is_new",
        )
        paths = checkpoint(
            paths.withColumn("is_new", lit(False))
            .union(candidates)
            .groupBy("origin_id", "station_id")
            .agg(F.min(struct("total_sec", "hops", "is_new")).alias("path"))
            .select("origin_id", "station_id", "path.*")
        )
    return paths.drop("is_new")
