"""Reports on hourly demand, trip segments and trip durations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    percentile_approx,
    when,
)

from spokehouse.functions import exact, trips
from spokehouse.models.station_demand import DAY_TYPES
from spokehouse.operators.frames import top_k


def hourly_demand(station_demand: DataFrame, day_type: str | None = None) -> DataFrame:
    """Sum network-wide departures by hour and day type, optionally filtering to one day type."""
    if day_type is not None:
        if day_type not in DAY_TYPES:
            raise ValueError(f"day_type must be one of {DAY_TYPES}, not {day_type!r}")
        station_demand = station_demand.filter(col("day_type") == day_type)
    by_hour = station_demand.groupBy("hour_of_day", "day_type")
    return by_hour.agg(F.sum("departures").alias("total_departures"))


def pivot_hourly_demand(hourly: DataFrame) -> DataFrame:
    """Pivot hourly departures into weekday and weekend columns.

    A missing hour is null, but a day type with no data is filled with 0 so it can still be plotted.
    """
    wide = (
        hourly.groupBy("hour_of_day")
        .pivot("day_type", list(DAY_TYPES))
        .sum("total_departures")
    )
    global_window = Window.partitionBy()
    departure_columns = [
        when(count(day_type).over(global_window) == 0, 0)
        .otherwise(col(day_type))
        .alias(f"{day_type.lower()}_departures")
        for day_type in DAY_TYPES
    ]
    return wide.select("hour_of_day", *departure_columns)


def segment_share(fact: DataFrame, rentals: Column | None = None) -> DataFrame:
    """Rank segments by trip count, with each segment's percentage of all rentals.

    Also accepts the pre-aggregated ``hour_of_week_totals``, with ``rentals`` as its count column.
    """
    trip_count = trips.rental_count(rentals=rentals).alias("trip_count")
    counts = fact.groupBy("trip_segment").agg(trip_count)
    ranked = top_k(counts, [desc("trip_count"), "trip_segment"], len(trips.SEGMENTS))
    total_rentals = F.sum("trip_count").over(Window.partitionBy())
    return ranked.withColumn("pct", exact.percent("trip_count", total_rentals))


def duration_by_segment(fact: DataFrame, rentals: Column | None = None) -> DataFrame:
    """Rank segments by mean duration, excluding anomalies, and add their unweighted overall mean.

    Also accepts the pre-aggregated ``hour_of_week_totals``, with ``rentals`` as its count column.
    """
    segment_means = (
        fact.filter(~col("is_anomalous_duration"))
        .groupBy("trip_segment")
        .agg(
            trips.mean_minutes(rentals=rentals).alias("avg_min"),
            trips.rental_count(rentals=rentals).alias("trips"),
        )
    )
    ranked = top_k(
        segment_means, [desc("avg_min"), "trip_segment"], len(trips.SEGMENTS)
    )
    return ranked.withColumn(
        "overall_mean_min", avg("avg_min").over(Window.partitionBy())
    )


def duration_percentiles(fact: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 trip durations per start station and segment.

    Each is an observed duration with a rank error of at most 0.1 %. Tasks shuffle a bounded-size
    sketch per group, so busy stations do not skew the final aggregation.
    """
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    durations = percentile_approx(
        "duration_sec", probabilities, trips.QUANTILE_ACCURACY
    )
    return (
        fact.filter(isnotnull("start_station_id") & isnotnull("duration_sec"))
        .groupBy(col("start_station_id").alias("station_id"), "trip_segment")
        .agg(
            count("*").alias("trips"),
            *(
                durations[i].alias(f"p{percentile}_sec")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
