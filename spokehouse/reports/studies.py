"""Five studies, each a set of tables answering one business question, with the main table first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from spokehouse.models.star import Models
from spokehouse.reports import demand, fleet, nightlife, seasonality, stations
from spokehouse.sources.outbox import Outbox

Study = dict[str, DataFrame]

# Sort keys for each published table (ascending, nulls last).
SORT_COLUMNS = {
    "demand_patterns_study": ("hour_of_day",),
    "segment_share": ("rank",),
    "station_flow_study": ("priority",),
    "top_imbalanced_stations": ("priority",),
    "station_flow_profile": ("station_name", "day_type", "hour_of_day"),
    "seasonality_study": ("month_start", "season"),
    "flagged_months": ("month_start", "season", "flag"),
    "annual_kpis": ("year",),
    "nightlife_study": ("rank",),
    "midnight_by_weekday": ("dow_num",),
    "duration_by_segment": ("rank",),
    "bike_utilisation_study": ("total_bikes",),
    "usage_histogram": ("measure", "bin"),
    "top_bikes": ("rank",),
    "maintenance_summary": ("workshop_name", "rank"),
    "maintenance_crosstab": ("workshop_name",),
}


def demand_patterns(models: Models) -> Study:
    """Build the study of weekday versus weekend demand and market segment shares."""
    hourly = demand.hourly_demand(models.mart_station_demand)
    return {
        "demand_patterns_study": demand.pivot_hourly_demand(hourly),
        "segment_share": demand.segment_share(*models.counted_rentals),
    }


def station_flow(models: Models) -> Study:
    """Build the study of persistently imbalanced stations and their hourly net flow."""
    top_names = stations.find_top_source_and_sink(models.dim_station)
    return {
        "station_flow_study": stations.redistribution_priority(models.dim_station),
        "top_imbalanced_stations": stations.top_imbalanced_stations(models.dim_station),
        "station_flow_profile": stations.station_flow_profile(
            models.mart_station_demand, top_names
        ),
    }


def seasonal_trends(models: Models) -> Study:
    """Build the study of anomalous months and their causes."""
    monthly = models.mart_monthly_trends
    return {
        "seasonality_study": seasonality.rolling_sigma_bands(monthly),
        "flagged_months": seasonality.flagged_months(monthly),
        "annual_kpis": seasonality.annual_kpis(monthly),
    }


def nightlife_market(models: Models) -> Study:
    """Build the study of late-night demand and the stations where it is highest."""
    return {
        "nightlife_study": nightlife.top_nightlife_stations(
            models.mart_nightlife_demand
        ),
        "midnight_by_weekday": nightlife.midnight_by_weekday(*models.counted_rentals),
        "duration_by_segment": demand.duration_by_segment(*models.counted_rentals),
    }


def bike_utilisation(models: Models) -> Study:
    """Build the study of fleet wear and maintenance coverage."""
    utilisation = models.mart_bike_utilisation
    maintenance = models.mart_maintenance_trips
    return {
        "bike_utilisation_study": fleet.fleet_risk_totals(utilisation),
        "usage_histogram": fleet.usage_histogram(utilisation),
        "top_bikes": fleet.top_bikes(utilisation),
        "maintenance_summary": fleet.maintenance_summary(maintenance),
        "maintenance_crosstab": fleet.maintenance_crosstab(maintenance),
    }


STUDIES = (
    demand_patterns,
    station_flow,
    seasonal_trends,
    nightlife_market,
    bike_utilisation,
)


def sort_study_table(name: str, df: DataFrame) -> DataFrame:
    """Sort a study table in a single partition. No study table is larger than the station list."""
    return df.repartition(1).sortWithinPartitions(
        *map(asc_nulls_last, SORT_COLUMNS[name])
    )


def publish_study(study: Study, folder: str) -> DataFrame:
    """Sort each study table, overwrite ``<folder>/<name>`` with it, and return the main table."""
    main_name = next(iter(study))
    tables = {name: sort_study_table(name, df) for name, df in study.items()}
    return Outbox(study[main_name].sparkSession, folder).publish_all(tables)[main_name]
