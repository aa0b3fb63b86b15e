"""The central fact table: valid customer rentals with market segment and calendar attributes."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from spokehouse.functions import ColumnOrName, exact, explode_records, trips, utc
from spokehouse.operators.lookup import Lookup, materialize_lookup

# Staging flags that exclude a hire from the fact table, most informative first.
EXCLUDING_FLAGS = (
    "is_incomplete_trip",
    "is_maintenance_trip",
    "is_invalid_duration",
    "is_end_before_start",
    "is_ghost_end",
)
CALENDAR_COLUMNS = (
    "is_weekend",
    "is_uk_bank_holiday",
    "is_disrupted_period",
    "disruption_type",
    "season",
)
FACT_COLUMNS = (
    "rental_id",
    "bike_id",
    "start_station_id",
    "end_station_id",
    "date_id",
    "start_date",
    "end_date",
    "start_station_name",
    "end_station_name",
    "duration_sec",
    "duration_min",
    "is_round_trip",
    "trip_segment",
    "is_anomalous_duration",
    "is_missing_end_id",
    "is_unknown_bike",
    "start_id_was_resolved",
    "bike_model",
    *CALENDAR_COLUMNS,
)


def all_flags_false(flags: Iterable[str]) -> Column:
    """Return a predicate that is true only if every flag is false (not null)."""
    return reduce(operator.and_, (~col(flag) for flag in flags))


def filter_customer_trips(staged: DataFrame) -> DataFrame:
    """Filter staged hires to valid customer trips.

    A hire without an end station name is also excluded, since it may be a maintenance trip.
    """
    return staged.filter(all_flags_false(EXCLUDING_FLAGS))


def add_trip_keys(
    hires: DataFrame, rules: Sequence[trips.SegmentRule] = trips.SEGMENT_RULES
) -> DataFrame:
    """Add the grouping columns: date key, round-trip flag and segment."""
    return hires.withColumns(
        {
            "date_id": utc.date_id(utc.day("start_date")),
            "is_round_trip": ~trips.is_one_way(),
            "trip_segment": trips.trip_segment(rules),
        }
    )


def calendar_lookup(calendar: DataFrame) -> Lookup:
    """Materialise a lookup of the calendar columns included in the fact table."""
    return materialize_lookup(calendar.select("date", *CALENDAR_COLUMNS))


def attach_calendar(hires: DataFrame, calendar: Lookup) -> DataFrame:
    """Join calendar attributes on the start date; they are null for dates outside the calendar."""
    return hires.join(calendar.rows, utc.day("start_date") == col("date"), "left").drop(
        "date"
    )


def fact_rentals(staged: DataFrame, calendar: Lookup) -> DataFrame:
    """Build the fact table: one row per customer trip and calendar row matching its start date."""
    return add_trip_keys(
        attach_calendar(filter_customer_trips(staged), calendar)
    ).select(*FACT_COLUMNS)


def annotate_fact_rows(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the trip keys and ``fact_rows``, the number of fact rows each staged hire produces.

    This lets staging and fact metrics be computed in a single scan.
    """
    duplicate_dates = materialize_lookup(
        calendar.groupBy("date").count().filter(col("count") > 1)
    )
    fact_rows = when(
        all_flags_false(EXCLUDING_FLAGS), coalesce("count", lit(1))
    ).otherwise(0)
    annotated = attach_calendar(staged, duplicate_dates).withColumn(
        "fact_rows", fact_rows
    )
    return add_trip_keys(annotated.drop("count"))


def filter_valid_one_way(fact: DataFrame) -> DataFrame:
    """Filter to rentals known to be one-way and within the duration cap."""
    return fact.filter(all_flags_false(["is_anomalous_duration", "is_round_trip"]))


def explode_rental_endpoints(
    fact: DataFrame, *extra_columns: ColumnOrName
) -> DataFrame:
    """Explode valid one-way rentals into departure (``leaving``) and arrival (``coming``) rows."""
    endpoints = explode_records(
        dict(
            station_id="start_station_id",
            station_name="start_station_name",
            leaving=1,
            coming=0,
        ),
        dict(
            station_id="end_station_id",
            station_name="end_station_name",
            leaving=0,
            coming=1,
        ),
    )
    return filter_valid_one_way(fact).select(*extra_columns, endpoints)


def aggregate_endpoints(endpoints: DataFrame, *keys: str) -> DataFrame:
    """Sum endpoint rows, or finer-grained totals, by station id, station name and ``keys``."""
    return endpoints.groupBy("station_id", "station_name", *keys).agg(
        F.sum("leaving").alias("leaving"), F.sum("coming").alias("coming")
    )


def rental_endpoint_totals(fact: DataFrame) -> DataFrame:
    """Aggregate endpoints to the coarsest grain that serves both the demand and route marts."""
    hour = utc.hour("start_date").alias("hour_of_day")
    endpoints = explode_rental_endpoints(fact, hour, "is_weekend", "trip_segment")
    return aggregate_endpoints(endpoints, "hour_of_day", "is_weekend", "trip_segment")


def hour_of_week_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table to a few rows per hour of the week, each with a ``rentals`` count.

    Rows are also grouped by segment, anomaly flag and whether the duration is non-null.
    ``start_date`` is the group's earliest start and ``duration_min`` is its total duration.
    """
    return fact.groupBy(
        utc.hour_of_week("start_date").alias("hour_of_week"),
        "trip_segment",
        "is_anomalous_duration",
        isnotnull("duration_min").alias("is_timed"),
    ).agg(
        count("*").alias("rentals"),
        F.min("start_date").alias("start_date"),
        (F.sum(exact.to_scaled_int("duration_min", decimals=2)) / 100).alias(
            "duration_min"
        ),
    )
