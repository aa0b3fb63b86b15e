"""Fuzzy-match misspelt station names and track name changes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lower,
    struct,
)

from spokehouse.functions import explode_records, utc
from spokehouse.operators.similarity import find_closest_matches
from spokehouse.runtime import checkpoint


def extract_station_references(hires: DataFrame) -> DataFrame:
    """Unpivot start and end stations into nullable ``station_id`` and ``station_name`` columns."""
    return hires.select(
        explode_records(
            dict(station_id="start_station_id", station_name="start_station_name"),
            dict(station_id="end_station_id", station_name="end_station_name"),
        )
    )


def match_unknown_names(hires: DataFrame, max_edits: int = 2) -> DataFrame:
    """Match names never seen with an id to the closest known name by edit distance, ignoring case."""
    names = checkpoint(
        extract_station_references(hires)
        .filter(isnotnull("station_name"))
        .groupBy("station_name")
        .agg(count("*").alias("mentions"), F.min("station_id").alias("station_id"))
        .withColumn("text", lower("station_name"))
    )
    known = names.filter(isnotnull("station_id"))
    unknown = names.filter(isnull("station_id"))
    matches = (
        find_closest_matches(unknown, known, max_edits)
        .join(known, col("right_text") == col("text"))
        .groupBy("left_text")
        .agg(F.min(struct("distance", "station_name", "station_id")).alias("match"))
    )
    return unknown.join(matches, col("text") == col("left_text"), "left").select(
        "station_name",
        "mentions",
        col("match.station_name").alias("matched_name"),
        col("match.station_id").alias("matched_id"),
        "match.distance",
    )


def build_name_history(hires: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of start station names; current names have a null ``valid_to``.

    Each month uses its most frequent name, so an occasional misspelling does not start a period.
    """
    most_common_name = F.min(struct(-col("count"), "start_station_name"))[
        "start_station_name"
    ]
    monthly_names = (
        hires.filter(isnotnull("start_station_id") & isnotnull("start_station_name"))
        .groupBy(
            "start_station_id",
            utc.month("start_date").alias("month"),
            "start_station_name",
        )
        .count()
        .groupBy(col("start_station_id").alias("station_id"), "month")
        .agg(most_common_name.alias("station_name"), F.sum("count").alias("hires"))
    )
    by_station = Window.partitionBy("station_id")
    by_month = by_station.orderBy("month")
    name_changed = col("station_name") != lag("station_name").over(by_month)
    periods = (
        monthly_names.withColumn("period", count_if(name_changed).over(by_month))
        .groupBy("station_id", "period", "station_name")
        .agg(F.min("month").alias("valid_from"), F.sum("hires").alias("hires"))
    )
    valid_to = (
        lead("valid_from").over(by_station.orderBy("valid_from")).alias("valid_to")
    )
    return periods.select("station_id", "station_name", "valid_from", valid_to, "hires")
