"""The nightlife mart: demand in the early hours of Friday and Saturday."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from spokehouse.functions import first_match, trips, utc


def filter_nightlife_trips(fact: DataFrame) -> DataFrame:
    """Filter to rentals in the nightlife segment."""
    return fact.filter(col("trip_segment") == "nightlife")


def nightlife_station_demand(fact: DataFrame) -> DataFrame:
    """Aggregate nightlife departures per station, hour, night and season."""
    weekday = utc.weekday("start_date")
    label = first_match({"Friday Night": weekday == utc.FRIDAY}, "Saturday Night")
    return (
        filter_nightlife_trips(fact)
        .filter(isnotnull("start_station_id"))
        .groupBy(
            col("start_station_id").alias("station_id"),
            col("start_station_name").alias("station_name"),
            utc.hour("start_date").alias("hour_of_day"),
            weekday.alias("day_of_week"),
            label.alias("night_label"),
            "season",
        )
        .agg(
            count("*").alias("departures"),
            trips.mean_minutes().alias("avg_duration_min"),
            count_if("is_round_trip").alias("round_trips"),
        )
    )


def attach_station_geo(demand: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's coordinates, dock count and imbalance flag, null for unmatched ids."""
    station_columns = [
        "latitude",
        "longitude",
        "docks_count",
        "is_structural_imbalance",
    ]
    return demand.join(
        stations.select("station_id", *station_columns), "station_id", "left"
    )


def mart_nightlife_demand(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the mart of nightlife demand per station, used to position bikes before midnight."""
    return attach_station_geo(nightlife_station_demand(fact), stations)
