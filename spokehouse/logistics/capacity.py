"""Bike and dock capacity requirements per station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dayofweek,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from spokehouse.functions import coalesce_zero, trips, utc
from spokehouse.models.stations import get_timed_movements


def station_daily_swing(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the bikes and free docks a station needs at midnight to avoid rebalancing that day."""
    station_day_keys = ["station_id", "day"]
    sum_exprs = [F.sum(name).alias(name) for name in ("departures", "arrivals")]
    # Net simultaneous movements first. Each window partition covers only one station-day.
    timestamp_totals = (
        get_timed_movements(hires).groupBy("station_id", "moved_at").agg(*sum_exprs)
    )
    running_window = Window.partitionBy(*station_day_keys).orderBy("moved_at")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swings = (
        timestamp_totals.withColumn("day", utc.day("moved_at"))
        .withColumn(
            "balance", F.sum(col("arrivals") - col("departures")).over(running_window)
        )
        .groupBy(*station_day_keys)
        .agg(
            *sum_exprs,
            greatest(-F.min("balance"), lit(0)).alias("bikes_needed"),
            greatest(F.max("balance"), lit(0)).alias("free_docks_needed"),
        )
    )
    exceeds_docks = col("bikes_needed") + col("free_docks_needed") > col("docks_count")
    return _join_dock_counts(swings, stations).select(
        *swings.columns, exceeds_docks.alias("exceeds_docks")
    )


def nightlife_preposition_plan(
    hires: DataFrame, stations: DataFrame, percentile: int = 95
) -> DataFrame:
    """Compute the bikes to place per station and weekday for a percentile of nightlife demand."""
    station_weekday_keys = ["station_id", "day_of_week"]
    demand = (
        hires.filter(
            (trips.trip_segment() == "nightlife") & isnotnull("start_station_id")
        )
        .groupBy(
            col("start_station_id").alias("station_id"),
            utc.day("start_date").alias("day"),
        )
        .count()
        .withColumn("day_of_week", dayofweek("day").cast("long"))
    )
    # Rank by descending demand so that zero-demand nights need no rows.
    rank_window = Window.partitionBy(*station_weekday_keys).orderBy(desc("count"))
    max_shortfall_nights = col("nights") - ceil(col("nights") * percentile / 100)
    covered_demand = when(col("rank") > max_shortfall_nights, col("count"))
    percentile_col = f"p{percentile}_demand"
    plan = (
        demand.withColumn("rank", row_number().over(rank_window))
        .join(_count_observed_nights(hires), "day_of_week")
        .groupBy(*station_weekday_keys, "nights")
        .agg(
            F.sum("count").alias("departures"),
            F.max("count").alias("peak_demand"),
            coalesce_zero(F.max(covered_demand)).alias(percentile_col),
        )
    )
    bikes_to_place = least(percentile_col, "docks_count").alias("bikes_to_place")
    return _join_dock_counts(plan, stations).select(*plan.columns, bikes_to_place)


def _count_observed_nights(hires: DataFrame) -> DataFrame:
    date_range = sequence(utc.day(F.min("start_date")), utc.day(F.max("start_date")))
    days = hires.agg(date_range.alias("span")).select(explode("span").alias("day"))
    weekday = dayofweek("day").cast("long").alias("day_of_week")
    return days.groupBy(weekday).agg(count("*").alias("nights"))


def _join_dock_counts(df: DataFrame, stations: DataFrame) -> DataFrame:
    docks = stations.select(col("id").alias("station_id"), "docks_count")
    return df.join(docks, "station_id", "left")
