"""Route volume, speed and round-trip reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, row_number, when

from spokehouse.functions import exact, explode_records, trips, utc
from spokehouse.models.bikes import UNKNOWN_MODEL
from spokehouse.models.rentals import filter_valid_one_way
from spokehouse.models.routes import (
    attach_route_endpoints,
    route_distance,
    aggregate_trip_durations,
)
from spokehouse.operators.frames import top_k_per_group
from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.settings import DEFAULT_TOP_K


def top_routes_by_segment(route_volume: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` routes per segment, with reverse-direction trip counts.

    Counts are summed across spelling variants of the station names.
    """
    start, end = trips.ROUTE
    both_directions = explode_records(
        {start: start, end: end, "there": "trip_count", "back": 0},
        {start: end, end: start, "there": 0, "back": "trip_count"},
    )
    routes = (
        route_volume.select("trip_segment", "straight_line_km", both_directions)
        .groupBy("trip_segment", start, end)
        .agg(
            F.sum("there").alias("trip_count"),
            F.sum("back").alias("reverse_trips"),
            F.max("straight_line_km").alias("straight_line_km"),
        )
        .filter(col("trip_count") > 0)
    )
    top_routes = top_k_per_group(
        routes, ["trip_segment"], [desc("trip_count"), start, end], k
    )
    return top_routes.select("trip_segment", "rank", *routes.columns[1:])


def heavy_routes(hires: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for more than ``min_share`` of a year's one-way hires.

    ``est_trips`` is exact. No sketch is needed because partial aggregation limits each task's
    shuffle output to one count per station pair and year, regardless of input size.
    """
    routes = (
        hires.filter(trips.is_one_way())
        .groupBy(utc.year("start_date").alias("year"), *trips.ROUTE)
        .agg(count("*").alias("est_trips"))
    )
    year_totals = routes.groupBy("year").agg(F.sum("est_trips").alias("year_trips"))
    return routes.join(year_totals, "year").filter(
        col("est_trips") / col("year_trips") > min_share
    )


def speed_by_model(fact: DataFrame, bikes: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate straight-line distance, hours and overall speed by model category and segment."""
    categories = broadcast_if_small(bikes.select("bike_id", "model_category"))
    group_keys = ["model_category", "trip_segment"]
    # Aggregate first so that distance is computed per route rather than per rental.
    routes = (
        filter_valid_one_way(fact)
        .join(categories, "bike_id", "left")
        .fillna({"model_category": UNKNOWN_MODEL})
        .groupBy(*group_keys, *trips.ROUTE)
        .agg(
            count("*").alias("trips"), F.sum(col("duration_sec") * 1.0).alias("seconds")
        )
    )
    return (
        attach_route_endpoints(routes, stations)
        .withColumn("km", route_distance())
        .filter(isnotnull("km"))
        .groupBy(*group_keys)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(col("trips") * col("km")).alias("total_km"),
            (F.sum("seconds") / utc.HOUR_SEC).alias("total_hours"),
        )
        .withColumn("speed_kmh", col("total_km") / col("total_hours"))
    )


def leisure_circuits(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank stations by round trips within the duration cap. Route reports exclude round trips."""
    is_round_trip = col("is_round_trip")
    round_trips = col("round_trips")
    count_conditions = {
        "leisure_trips": is_round_trip & (col("trip_segment") == "leisure"),
        "weekend_trips": is_round_trip & col("is_weekend"),
        "summer_trips": is_round_trip & (col("season") == "Summer"),
        "winter_trips": is_round_trip & (col("season") == "Winter"),
    }
    valid_trips = fact.filter(
        isnotnull(is_round_trip) & ~col("is_anomalous_duration")
    ).withColumns(
        {
            "id": col("start_station_id"),
            "duration_min": when(is_round_trip, col("duration_min")),
        }
    )
    counts = aggregate_trip_durations(
        valid_trips,
        ["id"],
        {"departures": lit(True), "round_trips": is_round_trip, **count_conditions},
    )
    rank_window = Window.orderBy(round_trips.desc(), "id")
    network_total = F.sum(round_trips).over(Window.partitionBy())
    return (
        counts.filter(round_trips > 0)
        .join(stations, "id", "left")
        .select(
            col("id").alias("station_id"),
            row_number().over(rank_window).cast("long").alias("rank"),
            col("name").alias("station_name"),
            "latitude",
            "longitude",
            "departures",
            round_trips,
            exact.percent(round_trips, col("departures")).alias("round_trip_pct"),
            exact.percent(round_trips, network_total).alias("network_pct"),
            *count_conditions,
            "avg_duration_min",
            "median_duration_min",
        )
    )
