"""Job entry points that run each logistics analysis on a directory of source feeds."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.logistics import (
    bike_history,
    capacity,
    fleet,
    outages,
    rebalancing,
    renewal,
    tours,
)
from spokehouse.models.bikes import filter_usage_trips
from spokehouse.models.star import Models
from spokehouse.sources.feeds import Sources


def station_daily_swing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each station's intraday inventory swing."""
    sources = Sources(spark, source_dir)
    return capacity.station_daily_swing(sources.hires, sources.stations)


def nightlife_preposition_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the bikes to place at each station for 95th-percentile nightlife demand."""
    sources = Sources(spark, source_dir)
    return capacity.nightlife_preposition_plan(sources.hires, sources.stations)


def station_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the periods when each station was empty or full, and estimate the lost demand."""
    sources = Sources(spark, source_dir)
    return outages.estimate_lost_demand(
        outages.find_outage_periods(sources.readings), sources.hires
    )


def fleet_peak_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the peak number of concurrent hires per day."""
    return fleet.peak_in_use(Sources(spark, source_dir).hires)


def rolling_active_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active bikes per day and over trailing 7-day and 28-day windows."""
    return fleet.rolling_active_fleet(Sources(spark, source_dir).hires)


def bike_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer van relocations from station mismatches between each bike's consecutive hires."""
    return bike_history.infer_relocations(Sources(spark, source_dir).hires)


def bike_service_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each bike's usage between workshop visits."""
    return bike_history.compute_service_intervals(Sources(spark, source_dir).hires)


def bike_retirement_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the days until each active bike is due for retirement."""
    models = Models.of(spark, source_dir).pin("dim_bike")
    return renewal.retirement_schedule(
        models.dim_bike, filter_usage_trips(models.flagged_hires)
    )


def fleet_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the fraction of bikes still in service at each age."""
    return renewal.fleet_survival(Models.of(spark, source_dir).pin("dim_bike").dim_bike)


def rebalancing_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the nearest surplus stations for each deficit station."""
    return rebalancing.rebalancing_pairs(Models.of(spark, source_dir).dim_station)


def rebalancing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan bike moves from surplus to deficit stations with near-minimal total distance."""
    return rebalancing.rebalancing_plan(Models.of(spark, source_dir).dim_station)


def van_tour_plan(
    spark: SparkSession, source_dir: str, policy: tours.VanPolicy = tours.VanPolicy()
) -> DataFrame:
    """Plan each day's van tours using only earlier hires."""
    sources = Sources(spark, source_dir)
    return tours.plan_tours(
        tours.compute_shift_flows(sources.hires), sources.stations, policy
    )
