"""Change point detection on seasonally adjusted station demand."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    struct,
    trunc,
    try_divide,
)

from spokehouse.functions import first_match, coalesce_zero
from spokehouse.runtime import checkpoint, repartition_and_group
from spokehouse.timeseries.daily import count_daily_station_departures
from spokehouse.timeseries.rhythm import (
    LASTING_EVENTS,
    LOCKED_DOWN,
    ORDINARY,
    fit_network_seasonality,
)

_CHANGE_POINT_SCHEMA = "station_id long, change_date date, level_before double, level_after double, weeks long"


def detect_demand_change_points(
    hires: DataFrame,
    holidays: DataFrame,
    events: DataFrame,
    min_weeks: int = 6,
    min_change_pct: float = 15,
    tolerance_days: int = 21,
) -> DataFrame:
    """Detect sustained level shifts in demand, returning one row per station and week of change.

    Levels are seasonally adjusted departures per day, and ``weeks`` is the duration of the new
    level. Openings and closures appear as shifts from or to about 0. ``is_explained`` is true if a
    lockdown began or eased within ``tolerance_days`` and demand moved in the expected direction.
    Holidays, one-day events and feed gaps are excluded from the series.
    """
    daily_departures = checkpoint(count_daily_station_departures(hires))
    daily_totals = daily_departures.groupBy("day").agg(
        F.sum("departures").alias("hires")
    )
    seasonality = fit_network_seasonality(daily_totals, holidays, events)
    eligible_days = checkpoint(
        seasonality.where(
            col("is_observed") & col("kind").isin(ORDINARY, LOCKED_DOWN)
        ).select(
            "day",
            trunc("day", "week").alias("week"),
            col("usual").cast("decimal(24,6)"),
        )
    )
    change_points = repartition_and_group(
        _build_weekly_series(daily_departures, eligible_days), "station_id"
    ).applyInPandas(
        lambda series: _detect_station_change_points(series, min_weeks),
        _CHANGE_POINT_SCHEMA,
    )
    before = col("level_before")
    after = col("level_after")
    large_changes = change_points.where(
        100 * F.abs(after - before) >= min_change_pct * before
    ).withColumns(
        {
            "change_pct": try_divide(100 * (after - before), before),
            "direction": first_match({"up": after > before}, "down"),
        }
    )
    return _with_matching_event(large_changes, events, tolerance_days)


def find_segment_starts(
    counts: np.ndarray, exposure: np.ndarray, min_length: int
) -> list[int]:
    """Return the start index of each constant-rate segment in a count series, beginning with 0.

    Uses optimal partitioning (Jackson et al., 2005) with a Poisson likelihood. The penalty per
    change point scales with the series' overdispersion, estimated from first differences.
    """
    size = len(counts)
    if size < 2 * min_length:
        return [0]
    rates = counts / exposure
    variance = counts.sum() / exposure.sum() * (1 / exposure[1:] + 1 / exposure[:-1])
    dispersion = max(1.0, np.mean(np.diff(rates) ** 2 / np.maximum(variance, 1e-12)))
    penalty = 1.5 * dispersion * np.log(size)

    cum_counts = np.append(0, counts.cumsum())
    cum_exposure = np.append(0, exposure.cumsum())
    best_score = np.append(0.0, np.full(size, -np.inf))
    best_start = np.zeros(size + 1, dtype=int)
    for end in range(min_length, size + 1):
        candidates = slice(0, end - min_length + 1)
        total = cum_counts[end] - cum_counts[candidates]
        rate = np.maximum(total, 1) / (cum_exposure[end] - cum_exposure[candidates])
        scores = best_score[candidates] + total * np.log(rate) - penalty
        best_start[end] = scores.argmax()
        best_score[end] = scores[best_start[end]]
    segment_starts = [int(best_start[size])]
    while segment_starts[0]:
        segment_starts.insert(0, int(best_start[segment_starts[0]]))
    return segment_starts


def _build_weekly_series(
    daily_departures: DataFrame, eligible_days: DataFrame
) -> DataFrame:
    """Return zero-filled weekly departures per station, with the network baseline for each week."""
    weekly_baseline = eligible_days.groupBy("week").agg(
        count("*").alias("days"), F.sum("usual").cast("double").alias("usual")
    )
    first_week, last_week = (
        eligible_days.agg(agg_fn("week")).scalar() for agg_fn in (F.min, F.max)
    )
    weekly_departures = (
        daily_departures.join(eligible_days, "day")
        .groupBy("station_id", "week")
        .agg(F.sum("departures").alias("departures"))
    )
    return (
        weekly_departures.select("station_id")
        .distinct()
        .withColumn(
            "all_weeks", sequence(first_week, last_week, make_dt_interval(lit(7)))
        )
        .select("station_id", explode("all_weeks").alias("week"))
        .join(weekly_baseline, "week")
        .join(weekly_departures, ["station_id", "week"], "left")
        .withColumn("departures", coalesce_zero("departures"))
    )


def _detect_station_change_points(series: pd.DataFrame, min_weeks: int) -> pd.DataFrame:
    series = series.sort_values("week")
    counts = series["departures"].to_numpy()
    baseline = series["usual"].to_numpy()
    exposure_days = baseline * series["days"].sum() / baseline.sum()
    starts = find_segment_starts(counts, exposure_days, min_weeks)
    levels = np.add.reduceat(counts, starts) / np.add.reduceat(exposure_days, starts)
    return pd.DataFrame(
        {
            "station_id": series["station_id"].to_numpy()[starts[1:]],
            "change_date": series["week"].to_numpy()[starts[1:]],
            "level_before": levels[:-1],
            "level_after": levels[1:],
            "weeks": np.diff([*starts, len(counts)])[1:],
        }
    )


def _with_matching_event(
    change_points: DataFrame, events: DataFrame, tolerance_days: int
) -> DataFrame:
    direction_rules = {
        direction: col("event_type") == event_type
        for event_type, direction in LASTING_EVENTS.items()
    }
    event_columns = ["event_date", "event_type", "event_name"]
    nearest_events = (
        events.withColumn("direction", first_match(direction_rules))
        .withColumn(
            "offset", explode(sequence(lit(-tolerance_days), lit(tolerance_days)))
        )
        .groupBy(date_add("event_date", "offset").alias("change_date"), "direction")
        .agg(F.min(struct(F.abs("offset"), *event_columns)).alias("event"))
    )
    return change_points.join(
        nearest_events, ["change_date", "direction"], "left"
    ).select(
        *change_points.columns,
        isnotnull("event").alias("is_explained"),
        *(f"event.{name}" for name in event_columns),
    )
