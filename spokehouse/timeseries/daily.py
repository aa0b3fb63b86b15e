"""Daily hire counts and calendar flags from the manually maintained holiday and event lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from spokehouse.functions import coalesce_false, utc


def count_daily_hires(hires: DataFrame) -> DataFrame:
    """Count ``hires`` per ``day``, omitting days with no hires."""
    return hires.groupBy(utc.day("start_date").alias("day")).agg(
        count("*").alias("hires")
    )


def count_daily_station_departures(hires: DataFrame) -> DataFrame:
    """Count ``departures`` per station and ``day``, omitting station-days with no departures."""
    return (
        hires.filter(isnotnull("start_station_id"))
        .groupBy(
            col("start_station_id").alias("station_id"),
            utc.day("start_date").alias("day"),
        )
        .agg(count("*").alias("departures"))
    )


def get_holiday_and_event_days(holidays: DataFrame, events: DataFrame) -> DataFrame:
    """Combine holidays and events, deduplicated to one row per ``day``."""
    true_literal = lit(True)
    entries = holidays.select(
        col("holiday_date").alias("day"), true_literal.alias("is_holiday")
    )
    entries = entries.unionByName(
        events.select(
            col("event_date").alias("day"), true_literal.alias("is_event"), "event_type"
        ),
        allowMissingColumns=True,
    )
    return (
        entries.filter(isnotnull("day"))
        .groupBy("day")
        .agg(
            *(
                coalesce_false(F.max(flag)).alias(flag)
                for flag in ("is_holiday", "is_event")
            ),
            F.max("event_type").alias("disruption_type"),
        )
    )
