"""Station demand mart: departures and arrivals by station, hour of day and day type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    isnull,
    struct,
    when,
)

from spokehouse.functions import first_match, coalesce_false, coalesce_zero, utc
from spokehouse.models.rentals import aggregate_endpoints, explode_rental_endpoints

DAY_TYPES = ("Weekday", "Weekend")
_STATION_HOUR_KEYS = ["station_id", "hour_of_day", "is_weekend"]


def hourly_station_counts(
    fact: DataFrame, endpoints: DataFrame | None = None
) -> DataFrame:
    """Return separate rows for departures (positive ``outflow``) and arrivals (negative).

    Both are grouped by the rental's start hour. If ``endpoints`` is supplied from
    ``rental_endpoint_totals``, the fact table is not read.
    """
    if endpoints is None:
        endpoints = explode_rental_endpoints(
            fact, utc.hour("start_date").alias("hour_of_day"), "is_weekend"
        )
    outflow = explode(array("leaving", -col("coming"))).alias("outflow")
    return (
        aggregate_endpoints(endpoints, "hour_of_day", "is_weekend")
        .select(*_STATION_HOUR_KEYS, "station_name", outflow)
        .filter(col("outflow") != 0)
    )


def hourly_net_flow(fact: DataFrame, endpoints: DataFrame | None = None) -> DataFrame:
    """Compute departures, arrivals and net flow by station, hour and day type.

    Counts are grouped by station name but matched on id, so a station with several name variants
    gets one row per departure/arrival name pair. Dates outside the calendar have a null weekend
    flag and remain unmatched.
    """
    outflow = col("outflow")
    name_outflow = struct("station_name", "outflow")
    paired_counts = (
        hourly_station_counts(fact, endpoints)
        .groupBy(*_STATION_HOUR_KEYS, isnull("is_weekend") & (outflow > 0))
        .agg(
            collect_list(when(outflow > 0, name_outflow)).alias("leaving"),
            collect_list(when(outflow < 0, name_outflow)).alias("coming"),
        )
        .withColumn("leaving", explode_outer("leaving"))
        .withColumn("coming", explode_outer("coming"))
    )
    departures = coalesce_zero("leaving.outflow")
    arrivals = -coalesce_zero("coming.outflow")
    return paired_counts.select(
        "station_id",
        coalesce("leaving.station_name", "coming.station_name").alias("station_name"),
        "hour_of_day",
        "is_weekend",
        first_match({"Weekend": col("is_weekend")}, "Weekday").alias("day_type"),
        departures.alias("departures"),
        arrivals.alias("arrivals"),
        (departures - arrivals).alias("net_flow"),
        (100 * (departures - arrivals) / (departures + arrivals)).alias(
            "hourly_imbalance_pct"
        ),
    )


def attach_station_capacity(demand: DataFrame, stations: DataFrame) -> DataFrame:
    """Join station flow role, coordinates and capacity, excluding stations listed with no docks."""
    station_attributes = stations.select(
        "station_id",
        "is_structural_imbalance",
        "flow_role",
        "latitude",
        "longitude",
        "docks_count",
        "has_capacity_error",
    )
    joined = demand.join(station_attributes, "station_id", "left")
    return joined.filter(~coalesce_false("has_capacity_error")).drop(
        "has_capacity_error"
    )


def mart_station_demand(
    fact: DataFrame, stations: DataFrame, endpoints: DataFrame | None = None
) -> DataFrame:
    """Build the mart of hourly net flow per station, enriched with station attributes."""
    return attach_station_capacity(hourly_net_flow(fact, endpoints), stations)
