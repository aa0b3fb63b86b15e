"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    format_string,
    isnotnull,
    lit,
    month,
    quarter,
    year,
)

from spokehouse.functions import first_match, trips, utc
from spokehouse.settings import DEFAULTS, Settings

# The meteorological seasons of the northern hemisphere and their months.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

# Accepted event types in the disruption list.
DISRUPTION_TYPES = (
    "lockdown",
    "lockdown_ease",
    "royal_event",
    "bank_holiday",
    "strike",
)


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one row per ``date`` from ``start_date`` to ``end_date`` inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date")
    )


def calendar_attributes(spine: DataFrame) -> DataFrame:
    """Derive the date key, date parts and labels for each ``date``."""
    weekday = dayofweek("date")
    season = first_match(
        {name: month("date").isin(*months) for name, months in SEASONS.items()}
    )
    return spine.select(
        utc.date_id("date").alias("date_id"),
        "date",
        year("date").cast("long").alias("year"),
        month("date").cast("long").alias("month"),
        date_format("date", "MMMM").alias("month_name"),
        date_format("date", "MMM").alias("month_abbr"),
        dayofmonth("date").cast("long").alias("day_of_month"),
        weekday.cast("long").alias("day_of_week_num"),
        date_format("date", "EEEE").alias("day_of_week_name"),
        date_format("date", "EEE").alias("day_of_week_abbr"),
        weekday.isin(*utc.WEEKEND).alias("is_weekend"),
        season.alias("season"),
        quarter("date").cast("long").alias("quarter"),
        format_string("Q%d %d", quarter("date"), year("date")).alias("quarter_label"),
    )


def mark_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flag the public holidays."""
    return calendar.join(holidays, col("date") == col("holiday_date"), "left").select(
        *calendar.columns, isnotnull("holiday_date").alias("is_uk_bank_holiday")
    )


def mark_disruptions(calendar: DataFrame, events: DataFrame) -> DataFrame:
    """Join disruption details to the calendar. Each event applies only to its ``event_date``."""
    return calendar.join(events, col("date") == col("event_date"), "left").select(
        *calendar.columns,
        isnotnull("event_date").alias("is_disrupted_period"),
        col("event_name").alias("disruption_name"),
        col("event_type").alias("disruption_type"),
        col("expected_impact").alias("disruption_impact"),
    )


def dim_date(
    holidays: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the calendar dimension with season, holiday and disruption attributes.

    A date listed twice produces two rows, which doubles that day's rentals in the fact table. The
    lists are maintained manually, so duplicates are left for the uniqueness checks to report
    rather than resolved arbitrarily.
    """
    spine = date_spine(
        holidays.sparkSession, settings.calendar_start, settings.calendar_end
    )
    calendar = mark_disruptions(
        mark_holidays(calendar_attributes(spine), holidays), events
    )
    return calendar.withColumn(
        "is_nightlife_day", dayofweek("date").isin(*trips.NIGHTLIFE_DAYS)
    )
