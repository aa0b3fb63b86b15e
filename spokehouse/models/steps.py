"""Jobs that expose intermediate model results for debugging unexpected figures."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import (
    bikes,
    monthly,
    nightlife,
    rentals,
    routes,
    staging,
    station_demand,
    stations,
)
from spokehouse.models.star import Models
from spokehouse.sources.feeds import Sources


def station_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mapping from start station name to station id."""
    return staging.station_name_map(Sources(spark, source_dir).hires)


def flag_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return normalised and flagged hires, before start station ids are backfilled."""
    return Models.of(spark, source_dir).flagged_hires


def customer_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hires included in the fact table, before the calendar join can duplicate rows."""
    return rentals.filter_customer_trips(Models.of(spark, source_dir).stg_cycle_hire)


def usage_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hires that count towards bike wear."""
    return bikes.filter_usage_trips(flag_trips(spark, source_dir))


def bike_lifetime_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lifetime totals per bike that are checked against the retirement thresholds."""
    return bikes.bike_lifetime_stats(usage_trips(spark, source_dir))


def bike_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer usage per bike from the fact table."""
    return bikes.bike_usage(Models.of(spark, source_dir).fact_without_origin)


def serviced_bikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bikes that have a workshop record."""
    return bikes.get_serviced_bikes(flag_trips(spark, source_dir))


def station_flow_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lifetime flow totals per station id, including ids missing from the snapshot."""
    legs = stations.build_station_flow_legs(Sources(spark, source_dir).hires)
    return stations.compute_station_flow_totals(legs)


def hourly_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hourly net flow per station, including stations listed with no docks."""
    return station_demand.hourly_net_flow(Models.of(spark, source_dir).fact_rentals)


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly KPIs, before month-over-month comparisons are added."""
    return monthly.monthly_kpis(Models.of(spark, source_dir).fact_rentals)


def monthly_active_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of active stations and bikes per month."""
    return monthly.monthly_active_counts(Models.of(spark, source_dir).fact_rentals)


def nightlife_station_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return nightlife departures, before station attributes are joined."""
    return nightlife.nightlife_station_demand(Models.of(spark, source_dir).fact_rentals)


def route_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return volume and duration per route, before coordinates and distances are added."""
    return routes.route_stats(Models.of(spark, source_dir).fact_rentals)
