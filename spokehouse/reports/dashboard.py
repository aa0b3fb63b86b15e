"""Build the six dashboard feeds and export them as JSON Lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from spokehouse.functions import coalesce_zero
from spokehouse.models.star import Models
from spokehouse.operators.frames import union_all
from spokehouse.reports import demand, fleet, nightlife, seasonality, stations
from spokehouse.sources.outbox import Outbox


def build_feeds(models: Models) -> dict[str, DataFrame]:
    """Build the feed for each chart, sorted in display order where required."""
    hourly = demand.hourly_demand(models.mart_station_demand)
    monthly = seasonality.monthly_feed(models.mart_monthly_trends)
    weekdays = nightlife.midnight_by_weekday(*models.counted_rentals)
    hotspots = nightlife.nightlife_hotspots(models.mart_nightlife_demand)
    return {
        "demand": hourly.orderBy("hour_of_day", "day_type"),
        "stations": stations.station_feed(models.dim_station).drop("station_id"),
        "monthly": monthly.orderBy("position").drop("position"),
        "nightlife_dow": weekdays.select(
            "day_name", "dow_num", "midnight_rentals"
        ).sort("dow_num"),
        "nightlife_stations": hotspots.orderBy("rank").drop("rank", "radius"),
        "bikes": fleet.bike_feed(models.mart_bike_utilisation),
    }


def export_feeds(models: Models, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite each feed at ``<output_dir>/<feed>`` and read it back. Null fields are written."""
    return Outbox(models.sources.spark, output_dir, "json").publish_all(
        build_feeds(models)
    )


def compute_control_totals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Compute the record count, null count and control total for each field of the exported files.

    The total sums numbers by value, booleans as 0 or 1, and strings by length.
    """
    return union_all(
        _compute_feed_control_totals(name, df) for name, df in feeds.items()
    )


def _compute_feed_control_totals(feed_name: str, df: DataFrame) -> DataFrame:
    def build_field_totals(field: str, dtype: str) -> Column:
        numeric_value = length(field) if dtype == "string" else col(field)
        return struct(
            lit(feed_name).alias("feed"),
            lit(field).alias("field"),
            count("*").alias("records"),
            count_if(isnull(field)).alias("nulls"),
            coalesce_zero(F.sum(numeric_value.cast("double"))).alias("total"),
        )

    field_totals = array(
        *(build_field_totals(field, dtype) for field, dtype in df.dtypes)
    )
    return df.agg(field_totals.alias("fields")).select(inline("fields"))
