"""Jobs that build a single model from a directory of source feeds, publish it and read it back.

They publish to the dev target of the warehouse under ``output_dir``. To build all models in
dependency order, or with other settings, use ``spokehouse.plans.warehouse.build``.
"""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.star import Models
from spokehouse.plans.warehouse import Warehouse
from spokehouse.runtime import resolve_output_folder
from spokehouse.settings import DEFAULTS, Settings


def stg_cycle_hire(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the staging view of normalised hires with data quality flags."""
    return _publish(Models.of(spark, source_dir, settings), "staging", "stg_cycle_hire")


def stg_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging view of stations with data quality flags."""
    return _publish(Models.of(spark, source_dir), "staging", "stg_stations")


def dim_date(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the calendar dimension with seasons, holidays and disruptions."""
    return _publish(
        Models.of(spark, source_dir, settings), "dimensions", "dim_date", output_dir
    )


def dim_station(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the station dimension with lifetime flow and imbalance."""
    return _publish(
        Models.of(spark, source_dir), "dimensions", "dim_station", output_dir
    )


def dim_bike(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the bike dimension with lifetime usage and the retirement flag."""
    return _publish(
        Models.of(spark, source_dir, settings), "dimensions", "dim_bike", output_dir
    )


def fact_rentals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table of valid customer rentals as a full load."""
    return _publish(Models.of(spark, source_dir), "facts", "fact_rentals", output_dir)


def mart_station_demand(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish hourly departures and arrivals per station."""
    return _publish(
        Models.of(spark, source_dir), "marts", "mart_station_demand", output_dir
    )


def mart_monthly_trends(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly KPIs and their month-over-month changes."""
    return _publish(
        Models.of(spark, source_dir), "marts", "mart_monthly_trends", output_dir
    )


def mart_nightlife_demand(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish departures per station in the early hours of Friday and Saturday."""
    return _publish(
        Models.of(spark, source_dir), "marts", "mart_nightlife_demand", output_dir
    )


def mart_route_volume(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish trip volume, duration and distance per route."""
    return _publish(
        Models.of(spark, source_dir), "marts", "mart_route_volume", output_dir
    )


def mart_bike_utilisation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish usage, retirement risk and service history per bike."""
    return _publish(
        Models.of(spark, source_dir), "marts", "mart_bike_utilisation", output_dir
    )


def mart_maintenance_trips(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the trips that end at a workshop."""
    return _publish(
        Models.of(spark, source_dir), "marts", "mart_maintenance_trips", output_dir
    )


def mart_incomplete_trips(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish unreturned hires with their status and each bike's next hire."""
    return _publish(
        Models.of(spark, source_dir), "marts", "mart_incomplete_trips", output_dir
    )


def _publish(
    models: Models, layer: str, name: str, output_dir: str | None = None
) -> DataFrame:
    spark = models.sources.spark
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    warehouse.publish(layer, name, models[name])
    return warehouse.read(layer, name)
