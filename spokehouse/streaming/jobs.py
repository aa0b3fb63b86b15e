"""Entry points that run each streaming job over the data available in a feed directory.

When rerun with the same ``output_dir``, a job processes only files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.star import Models
from spokehouse.runtime import resolve_output_folder
from spokehouse.sources.feeds import Sources
from spokehouse.streaming.bike_risk import BikeRisk
from spokehouse.streaming.corrected_totals import CorrectedMonthlyTotals
from spokehouse.streaming.fact_ingest import FactIngest
from spokehouse.streaming.hourly_flow import StationHourlyFlow
from spokehouse.streaming.overdue import OverdueHires
from spokehouse.streaming.quality_monitor import QualityMonitor


def stream_fact_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new hires to the fact table."""
    sources = Sources(spark, source_dir)
    job = FactIngest(
        spark, resolve_output_folder(spark, output_dir, "fact_ingest"), Models(sources)
    )
    return job.catch_up(sources.stream("cycle_hire")).select(
        "rental_id",
        "bike_id",
        "start_date",
        "end_date",
        "start_station_id",
        "end_station_id",
        "duration_sec",
        "trip_segment",
        "season",
        "disruption_type",
    )


def stream_station_hourly_flow(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each station's departures and arrivals per clock hour."""
    job = StationHourlyFlow(
        spark, resolve_output_folder(spark, output_dir, "station_hourly_flow")
    )
    return job.catch_up(Sources(spark, source_dir).stream("cycle_hire"))


def stream_bike_risk(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each bike's usage totals and risk tier."""
    job = BikeRisk(spark, resolve_output_folder(spark, output_dir, "bike_risk"))
    return job.catch_up(Sources(spark, source_dir).stream("cycle_hire"))


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the feed's data quality metrics and alerts over sliding seven-day windows."""
    job = QualityMonitor(
        spark, resolve_output_folder(spark, output_dir, "quality_monitor")
    )
    return job.catch_up(Sources(spark, source_dir).stream("cycle_hire"))


def stream_overdue_hires(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the list of hires that were not returned within a day."""
    job = OverdueHires(spark, resolve_output_folder(spark, output_dir, "overdue_hires"))
    return job.catch_up(Sources(spark, source_dir).stream("cycle_hire"))


def stream_corrected_monthly_totals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the new corrections to the stored hires and to their totals per month and station."""
    sources = Sources(spark, source_dir)
    job = CorrectedMonthlyTotals(
        spark, resolve_output_folder(spark, output_dir, "corrected_totals")
    )
    job.seed(sources.hires)
    return job.catch_up(sources.stream("hire_updates"))
