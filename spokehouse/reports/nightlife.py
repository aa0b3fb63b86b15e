"""Late-night demand reports: rental volume, top start stations and routes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    element_at,
    isnotnull,
    lit,
    when,
)

from spokehouse.functions import exact, trips, utc
from spokehouse.models.nightlife import filter_nightlife_trips
from spokehouse.operators.frames import top_k
from spokehouse.settings import DEFAULT_TOP_K

LAST_NIGHT_HOUR = 4

# Marker radius is BASE_RADIUS plus EXTRA_RADIUS scaled by departures relative to the top station.
BASE_RADIUS, EXTRA_RADIUS = 8, 18


def midnight_by_weekday(fact: DataFrame, rentals: Column | None = None) -> DataFrame:
    """Return rentals in the 00:00 and 02:00 hours and mean night trip duration by day of week.

    ``fact`` may also be the pre-aggregated ``hour_of_week_totals``, with ``rentals`` as its count.
    """
    hour = utc.hour("start_date")
    night_duration_min = when(hour <= LAST_NIGHT_HOUR, col("duration_min"))
    weekday_stats = fact.groupBy(utc.weekday("start_date").alias("dow_num")).agg(
        trips.rental_count(hour == 0, rentals).alias("midnight_rentals"),
        trips.rental_count(hour == 2, rentals).alias("twoam_rentals"),
        trips.mean_minutes(night_duration_min, rentals).alias("avg_nighttime_min"),
    )
    day_name = element_at(lit(list(utc.DAY_NAMES)), col("dow_num").cast("int"))
    return weekday_stats.select(day_name.alias("day_name"), "*")


def top_nightlife_stations(
    nightlife_demand: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` stations by nightlife departures, excluding null station names.

    Trip duration is an unweighted mean over the mart rows.
    """
    station_keys = ["station_name", "latitude", "longitude"]
    totals = (
        nightlife_demand.filter(isnotnull("station_name"))
        .groupBy(*station_keys)
        .agg(
            F.sum("departures").alias("total_nightlife_departures"),
            exact.mean("avg_duration_min", decimals=1).alias("avg_duration_min"),
        )
    )
    return top_k(
        totals,
        [desc("total_nightlife_departures"), *map(asc_nulls_last, station_keys)],
        k,
    )


def nightlife_hotspots(
    nightlife_demand: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` nightlife stations with a non-null latitude, adding a marker radius."""
    top_stations = top_nightlife_stations(
        nightlife_demand.filter(isnotnull("latitude")), k
    )
    departures = col("total_nightlife_departures")
    max_departures = F.max(departures).over(Window.partitionBy())
    return top_stations.withColumn(
        "radius", BASE_RADIUS + EXTRA_RADIUS * departures / max_departures
    )


def nightlife_routes(fact: DataFrame) -> DataFrame:
    """Return the count and mean duration of one-way nightlife trips per pair of station names."""
    return (
        filter_nightlife_trips(fact)
        .filter(trips.is_one_way())
        .groupBy("start_station_name", "end_station_name")
        .agg(
            count("*").alias("trip_count"),
            trips.mean_minutes().alias("avg_duration_min"),
        )
    )
