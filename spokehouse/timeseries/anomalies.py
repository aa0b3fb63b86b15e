"""Anomaly detection for daily demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    unix_date,
    when,
)

from spokehouse.functions import coalesce_zero
from spokehouse.timeseries.daily import (
    get_holiday_and_event_days,
    count_daily_hires,
    count_daily_station_departures,
)


def detect_station_daily_anomalies(
    hires: DataFrame,
    weeks: int = 12,
    min_weeks: int = 6,
    z_threshold: int = 3,
    min_change: int = 2,
) -> DataFrame:
    """Detect station outages and surges against a trailing baseline for the same weekday.

    A day is flagged if it differs from the mean by more than ``z_threshold`` sample standard
    deviations and more than ``min_change`` hires. Days without hires count as 0 between a station's
    first and last active day.
    """
    weekday_window = Window.partitionBy("station_id", pmod("number", 7)).orderBy(
        "number"
    )
    baseline_window = weekday_window.rangeBetween(-7 * weeks, -7)
    daily_stats = _with_zero_hire_days(
        count_daily_station_departures(hires), weeks, min_change
    ).withColumns(
        {
            "n": least(floor((col("number") - col("first")) / 7), lit(weeks)),
            "total": coalesce_zero(F.sum("departures").over(baseline_window)),
            "squares": coalesce_zero(
                F.sum(F.pow("departures", 2)).over(baseline_window)
            ),
        }
    )
    # Cross-multiply both tests to whole numbers, so rounding cannot flag a day exactly at a threshold.
    n = col("n")
    scaled_deviation = n * col("departures") - col("total")
    scaled_variance = greatest(n * col("squares") - F.pow("total", 2), lit(0))
    exceeds_min_change = F.abs(scaled_deviation) > min_change * n
    is_outlier = (
        F.pow(scaled_deviation, 2) * (n - 1) > z_threshold**2 * n * scaled_variance
    )
    return daily_stats.filter(
        (n >= min_weeks) & exceeds_min_change & is_outlier
    ).select(
        "station_id",
        date_from_unix_date("number").alias("day"),
        "departures",
        (col("total") / n).alias("baseline_mean"),
        sqrt(scaled_variance / (n * (n - 1))).alias("baseline_std"),
        when(scaled_deviation > 0, "high").otherwise("low").alias("direction"),
    )


def _with_zero_hire_days(
    daily_counts: DataFrame, weeks: int, min_change: int
) -> DataFrame:
    """Add epoch day numbers and zero-fill the missing days that could be outages.

    A zero-hire day contributes nothing to baseline sums. It needs a row only if its own baseline may
    exceed ``min_change``, which avoids generating a full calendar for low-volume stations.
    """
    station_window = Window.partitionBy("station_id")
    weekday_window = Window.partitionBy("station_id", pmod("seen", 7)).orderBy("seen")
    last_busy_day = F.max(when(col("departures") > min_change, col("seen"))).over(
        weekday_window
    )
    fill_until = least(
        greatest(last_busy_day + 7 * weeks, "seen"),
        lead("seen").over(weekday_window) - 7,
        F.max("seen").over(station_window),
    )
    is_missing_day = col("number") > col("seen")
    return (
        daily_counts.withColumn("seen", unix_date("day"))
        .repartition("station_id")
        .withColumns({"first": F.min("seen").over(station_window), "until": fill_until})
        .withColumn("number", explode(sequence("seen", "until", lit(7))))
        .withColumn("departures", when(is_missing_day, 0).otherwise(col("departures")))
    )


def find_feed_gaps(hires: DataFrame, nearby_days: int = 7) -> DataFrame:
    """Find date ranges with no hires and estimate the missing volume from surrounding days.

    Row-level checks cannot detect a missing delivery, which only shows up as a gap in the dates.
    """
    day_window = Window.orderBy("day")
    missing_days = datediff(lead("day").over(day_window), "day") - 1
    avg_daily_hires = avg("hires").over(
        day_window.rowsBetween(1 - nearby_days, nearby_days)
    )
    gaps = count_daily_hires(hires).select(
        date_add("day", 1).alias("first_day"),
        date_add("day", missing_days).alias("last_day"),
        missing_days.cast("long").alias("days"),
        (missing_days * avg_daily_hires).alias("expected_hires"),
    )
    return gaps.filter(col("days") > 0)


def estimate_disruption_effect(
    hires: DataFrame, holidays: DataFrame, events: DataFrame, weeks: int = 4
) -> DataFrame:
    """Compare demand on each holiday or event day with the same weekday in surrounding weeks.

    Holidays, event days and days without hires are excluded from the baseline.
    """
    daily_counts = count_daily_hires(hires)
    disruption_days = get_holiday_and_event_days(holidays, events)
    offsets = [7 * week for week in range(-weeks, weeks + 1) if week]
    baselines = (
        daily_counts.join(disruption_days, "day", "anti")
        .withColumn("offset", explode(lit(offsets)))
        .groupBy(date_add("day", "offset").alias("day"))
        .agg(count("*").alias("baseline_days"), avg("hires").alias("baseline_hires"))
    )
    change_pct = 100 * (col("hires") - col("baseline_hires")) / col("baseline_hires")
    return (
        disruption_days.join(daily_counts, "day", "left")
        .join(baselines, "day", "left")
        .fillna(0, ["hires", "baseline_days"])
        .withColumn("change_pct", change_pct)
    )
