"""Job entry points that run the daily demand analyses on a source directory of feeds."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.star import Models
from spokehouse.settings import HOLDOUT_YEAR
from spokehouse.sources.feeds import Sources
from spokehouse.timeseries import anomalies, change_points, forecast


def station_daily_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect station-days with an outage or a demand surge."""
    return anomalies.detect_station_daily_anomalies(Sources(spark, source_dir).hires)


def feed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find date ranges that are entirely missing from the hire feed."""
    return anomalies.find_feed_gaps(Sources(spark, source_dir).hires)


def disruption_demand_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the effect of each holiday and event on that day's demand."""
    sources = Sources(spark, source_dir)
    return anomalies.estimate_disruption_effect(
        sources.hires, sources.holidays, sources.events
    )


def station_demand_forecast(
    spark: SparkSession, source_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return each station's out-of-sample forecast and actual daily departures for ``year``."""
    sources = Sources(spark, source_dir)
    predictions = forecast.forecast_departures(
        sources.hires, sources.holidays, sources.events, year
    )
    return forecast.with_actuals(predictions, sources.hires, year)


def demand_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect change points in each station's demand and match them to explanatory events."""
    sources = Sources(spark, source_dir)
    # Use staged hires: in the raw feed, a run of missing start station ids looks like a demand drop.
    staged_hires = Models(sources).stg_cycle_hire
    return change_points.detect_demand_change_points(
        staged_hires, sources.holidays, sources.events
    )
