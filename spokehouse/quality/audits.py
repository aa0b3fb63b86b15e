"""Audits that find inconsistent records in the raw feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, when

from spokehouse.functions import first_match, coalesce_zero, trips, utc
from spokehouse.operators.intervals import find_overlapping_pairs
from spokehouse.operators.timeline import Timeline


def audit_station_usage(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Check the station ids in hires against the snapshot and its install and removal dates."""
    daily_uses = (
        hires.select(explode(array(*trips.ROUTE)).alias("station_id"), "start_date")
        .filter(isnotnull("station_id"))
        .groupBy("station_id", utc.day("start_date").alias("day"))
        .count()
    )
    snapshot = stations.select(
        col("id").alias("station_id"),
        col("id").alias("listed"),
        "install_date",
        "removal_date",
    )

    def count_uses_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("count"))))

    status_conditions = {
        "unknown_station": isnull("listed"),
        "unused": col("uses") == 0,
        "used_while_closed": col("uses_before_install") + col("uses_after_removal") > 0,
    }
    return (
        daily_uses.join(snapshot, "station_id", "full")
        .groupBy("station_id", "listed")
        .agg(
            coalesce_zero(F.sum("count")).alias("uses"),
            F.min("day").alias("first_use"),
            F.max("day").alias("last_use"),
            count_uses_where(col("day") < col("install_date")).alias(
                "uses_before_install"
            ),
            count_uses_where(col("day") > col("removal_date")).alias(
                "uses_after_removal"
            ),
        )
        .withColumn("status", first_match(status_conditions, "ok"))
        .drop("listed")
    )


def find_overlapping_hires(hires: DataFrame) -> DataFrame:
    """Return each pair of overlapping hires of the same bike, with the overlap duration."""
    timeline = Timeline.fitted_to(hires, "bike_id")
    valid_hires = hires.filter(
        isnotnull("bike_id") & (col("end_date") > col("start_date"))
    )
    intervals = (
        timeline.gather(valid_hires)
        .groupBy("bike_id", "rental_id")
        .agg(F.min("start_date").alias("start"), F.max("end_date").alias("end"))
    )
    return find_overlapping_pairs(intervals, timeline, "rental_id")
