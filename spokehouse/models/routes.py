"""The origin-destination mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    least,
    lit,
    row_number,
    shiftleft,
    shiftright,
)

from spokehouse.functions import exact, geo, coalesce_zero
from spokehouse.models.rentals import (
    aggregate_endpoints,
    filter_valid_one_way,
    explode_rental_endpoints,
)
from spokehouse.operators import runs
from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.operators.median import cumulative_counts, with_upper_half
from spokehouse.operators.timeline import num_partitions_for_count
from spokehouse.runtime import checkpoint

_NAMED_ROUTE_KEYS = (
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
)
# A route endpoint is identified by station id, station name variant and trip segment.
_ENDPOINT_COLUMNS = ("_id", "_name", "_segment")
_ROUTE_SEGMENT_KEY = "route_and_trip_segment"
_ENDPOINT_BITS = 32


def route_stats(fact: DataFrame, endpoint_totals: DataFrame | None = None) -> DataFrame:
    """Aggregate trip volume and duration per directed route and segment.

    If the output of ``rental_endpoint_totals`` is passed, the fact is read once instead of twice.
    """
    count_conditions = {
        "summer_trips": col("season") == "Summer",
        "winter_trips": col("season") == "Winter",
        "weekend_trips": col("is_weekend"),
    }
    rentals = filter_valid_one_way(fact)
    columns_by_side = {
        side: dict(
            zip(
                _ENDPOINT_COLUMNS,
                (f"{side}_station_id", f"{side}_station_name", "trip_segment"),
            )
        )
        for side in ("start", "end")
    }
    endpoints = (
        explode_rental_endpoints(fact, "trip_segment")
        if endpoint_totals is None
        else endpoint_totals
    )
    traffic = checkpoint(
        aggregate_endpoints(endpoints, "trip_segment").toDF(
            *_ENDPOINT_COLUMNS, "leaving", "coming"
        )
    )
    # Station names dominate the row size, so aggregate on a numeric surrogate key instead.
    surrogate_key = row_number().over(Window.orderBy(*_ENDPOINT_COLUMNS)).cast("long")
    key_lookup = broadcast_if_small(
        traffic.select(*_ENDPOINT_COLUMNS, surrogate_key.alias("number"))
    )
    for side, columns in columns_by_side.items():
        join_conditions = [
            equal_null(fact_col, lookup_col) for lookup_col, fact_col in columns.items()
        ]
        rentals = rentals.join(
            key_lookup.toDF(*_ENDPOINT_COLUMNS, side), join_conditions
        ).drop(*_ENDPOINT_COLUMNS)
    keyed = rentals.withColumns(
        {
            _ROUTE_SEGMENT_KEY: shiftleft("start", _ENDPOINT_BITS) + col("end"),
            **count_conditions,
        }
    )
    stats = aggregate_trip_durations(
        _repartition_unless_skewed(
            keyed.select(_ROUTE_SEGMENT_KEY, "duration_min", *count_conditions), traffic
        ),
        [_ROUTE_SEGMENT_KEY],
        {"trip_count": lit(True)} | {name: col(name) for name in count_conditions},
    ).withColumns(
        {
            "start": shiftright(_ROUTE_SEGMENT_KEY, _ENDPOINT_BITS),
            "end": col(_ROUTE_SEGMENT_KEY) % (1 << _ENDPOINT_BITS),
        }
    )
    for side, columns in columns_by_side.items():
        stats = stats.drop("trip_segment").join(
            key_lookup.toDF(*columns.values(), side), side
        )
    metric_columns = [
        "trip_count",
        "avg_duration_min",
        "median_duration_min",
        *count_conditions,
    ]
    return stats.select(*_NAMED_ROUTE_KEYS, "trip_segment", *metric_columns)


def aggregate_trip_durations(
    rentals: DataFrame, keys: Sequence[str], count_conditions: dict[str, Column]
) -> DataFrame:
    """Compute conditional counts and the mean and exact median duration per group.

    Rentals are pre-aggregated into 0.1-minute bins, with one row per range of consecutive bins.
    This is a plain hash aggregation and gives large groups far fewer rows than distinct durations.
    """
    hundredths = exact.to_scaled_int("duration_min", decimals=2)
    tenths = col("tenths")
    histogram = (
        rentals.withColumn(
            "tenths", exact.ratio_in_tenths(hundredths, 100).cast("long")
        )
        .groupBy(*keys, runs.start(tenths).alias("shortest"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            count("duration_min").alias("timed"),
            F.sum(hundredths).alias("hundredths"),
            cumulative_counts(tenths).alias("up_to"),
        )
    )
    return (
        with_upper_half(histogram, "shortest", "up_to", keys)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            exact.ratio(F.sum("hundredths"), 100 * F.sum("timed")).alias(
                "avg_duration_min"
            ),
            (F.min("upper_half") / 10).alias("median_duration_min"),
        )
    )


def attach_route_endpoints(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Add start and end coordinates from the station snapshot, null for unmatched ids."""
    for side in ("start", "end"):
        coords = stations.select(
            "id",
            col("latitude").alias(f"{side}_lat"),
            col("longitude").alias(f"{side}_lon"),
        )
        routes = routes.join(
            coords, col(f"{side}_station_id") == col("id"), "left"
        ).drop("id")
    return routes


def route_distance() -> Column:
    """Return the straight-line distance in kilometres between a route's endpoints."""
    return geo.distance_km("start_lat", "start_lon", "end_lat", "end_lon")


def mart_route_volume(
    fact: DataFrame, stations: DataFrame, endpoint_totals: DataFrame | None = None
) -> DataFrame:
    """Build the mart of trip volume, duration and straight-line distance per route."""
    routes = attach_route_endpoints(route_stats(fact, endpoint_totals), stations)
    return routes.withColumn("straight_line_km", F.round(route_distance(), 2))


def _repartition_unless_skewed(rentals: DataFrame, traffic: DataFrame) -> DataFrame:
    """Repartition by route so later steps share one shuffle, unless the key may be skewed.

    A route is a hot key if it could exceed one core's share of the rows. Map-side aggregation only
    helps for such routes, since each task sees few rentals of any other route.
    """
    spark = rentals.sparkSession
    # A route's rental count cannot exceed that of either endpoint.
    upper_bound = least(F.max("leaving"), F.max("coming")).alias("most")
    segments = traffic.groupBy("_segment").agg(
        upper_bound, F.sum("leaving").alias("rentals")
    )
    max_route_rows, total_rows = segments.agg(
        coalesce_zero(F.max("most")), coalesce_zero(F.sum("rentals"))
    ).first()
    if max_route_rows * spark.sparkContext.defaultParallelism > total_rows:
        return rentals
    return rentals.repartition(
        num_partitions_for_count(spark, total_rows), _ROUTE_SEGMENT_KEY
    )
