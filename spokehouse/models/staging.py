"""Staging models: normalise the raw feeds and add data quality flags without dropping rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, rint, struct, when

from spokehouse.functions import coalesce_false, text, trips
from spokehouse.operators.lookup import Lookup
from spokehouse.settings import DEFAULTS

STATION_FLAGS = (
    "has_capacity_error",
    "install_date_unknown",
    "is_removed",
    "is_not_installed",
)


def normalise_trips(hires: DataFrame) -> DataFrame:
    """Select the required hire columns, trim the model name and add the duration in minutes."""
    # Whole seconds never fall halfway between two hundredths of a minute, so rint is exact.
    minutes = rint(col("duration") * 100.0 / 60) / 100
    return hires.select(
        "rental_id",
        "bike_id",
        text.trim_to_null("bike_model").alias("bike_model"),
        "start_date",
        "end_date",
        "start_station_id",
        "start_station_name",
        "end_station_id",
        "end_station_name",
        col("duration").alias("duration_sec"),
        minutes.alias("duration_min"),
    )


def flag_trips(
    normalised: DataFrame, duration_cap_sec: int = DEFAULTS.duration_cap_sec
) -> DataFrame:
    """Add one flag per type of data quality issue.

    Two flags can be null, which downstream models treat as a reason to exclude the hire:
    ``is_maintenance_trip`` without an end name and ``is_anomalous_duration`` without a duration.
    """
    seconds = col("duration_sec")
    at_workshop = trips.ends_at_workshop()
    return normalised.withColumns(
        {
            "is_incomplete_trip": trips.never_returned("duration_sec"),
            "is_invalid_duration": coalesce_false(seconds <= 0),
            "is_end_before_start": coalesce_false(trips.ends_before_start()),
            "is_maintenance_trip": at_workshop,
            "is_anomalous_duration": (seconds > duration_cap_sec)
            & ~coalesce_false(at_workshop),
            "is_missing_end_id": isnull("end_station_id")
            & isnotnull("end_station_name"),
            "is_ghost_end": trips.has_ghost_end(),
            "is_unknown_bike": isnull("bike_id"),
        }
    )


def station_name_map(hires: DataFrame) -> DataFrame:
    """Map each start station name to the id it was first used with, breaking ties by lowest id."""
    # Pre-aggregating by name and id keeps the full scan of hires a plain hash aggregation.
    first_uses = (
        hires.filter(isnotnull("start_station_name") & isnotnull("start_station_id"))
        .groupBy(col("start_station_name").alias("station_name"), "start_station_id")
        .agg(F.min("start_date").alias("first_use"))
    )
    earliest = F.min(struct("first_use", "start_station_id"))
    return first_uses.groupBy("station_name").agg(
        earliest["start_station_id"].alias("resolved_id")
    )


def backfill_start_ids(hires: DataFrame, name_map: Lookup) -> DataFrame:
    """Backfill null start station ids from the station name, and flag the backfilled rows."""
    is_missing_id = isnull("start_station_id")
    join_condition = when(is_missing_id, col("start_station_name")) == col(
        "station_name"
    )
    # Deduplicating the join key lets Spark eliminate the join from queries that read no start id.
    name_lookup = name_map.rows.dropDuplicates(["station_name"])
    if name_map.is_small:
        joined = hires.join(name_lookup, join_condition, "left")
    else:
        # Shuffle only the few hires without an id; the rest bypass the join.
        looked_up = hires.filter(is_missing_id).join(
            name_lookup, join_condition, "left"
        )
        joined = looked_up.unionByName(
            hires.filter(~is_missing_id), allowMissingColumns=True
        )
    return joined.withColumns(
        {
            "start_id_was_resolved": is_missing_id & isnotnull("resolved_id"),
            "start_station_id": coalesce("start_station_id", "resolved_id"),
        }
    ).drop("station_name", "resolved_id")


def stg_cycle_hire(
    hires: DataFrame,
    name_map: Lookup,
    duration_cap_sec: int = DEFAULTS.duration_cap_sec,
) -> DataFrame:
    """Normalise and flag every raw hire, backfilling start station ids by name where possible."""
    flagged = flag_trips(normalise_trips(hires), duration_cap_sec)
    columns = flagged.columns
    columns.insert(columns.index("end_station_id"), "start_id_was_resolved")
    return backfill_start_ids(flagged, name_map).select(*columns)


def stg_stations(stations: DataFrame) -> DataFrame:
    """Flag stations that have no docks, have no install date or are out of service."""
    return stations.withColumnRenamed("nbEmptyDocks", "empty_docks").withColumns(
        {
            "has_capacity_error": col("docks_count") == 0,
            "install_date_unknown": isnull("install_date"),
            "is_removed": isnotnull("removal_date"),
            "is_not_installed": ~col("installed"),
        }
    )
