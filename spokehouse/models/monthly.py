"""The monthly KPI mart.

Its grain is month and season. A month only partially covered by the calendar has two rows, since
the uncovered days have a null season.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    month,
    struct,
    when,
)

from spokehouse.functions import exact, trips, utc
from spokehouse.operators.median import upper_half_value

DURATION_ALERT_PCT = 15

_PERIOD_KEYS = ("month_start", "season")
_ACTIVE_COUNTS = {
    "active_start_stations": "start_station_id",
    "active_end_stations": "end_station_id",
    "unique_bikes": "bike_id",
}
_DISRUPTION_COLUMNS = ("is_disrupted_month", "disruption_type")


def month_order_window() -> WindowSpec:
    """Return a window ordered by month and season.

    It needs no partitioning: the row count depends on the number of months, not the fact's size.
    """
    return Window.orderBy("month_start", asc_nulls_last("season"))


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Aggregate volume by segment, trip duration and disruptions per month.

    Rentals are pre-aggregated into 0.1-minute bins, which gives the exact rounded median.
    """
    count_conditions = {
        "total_rentals": lit(True),
        **{f"{name}_rentals": col("trip_segment") == name for name in trips.SEGMENTS},
        "round_trips": col("is_round_trip"),
        "anomalous_trips": col("is_anomalous_duration"),
    }
    minutes = exact.round_to_tenths("duration_min", decimals=2).alias("minutes")
    histogram = fact.groupBy(*_period_columns(), "disruption_type", minutes).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        count("duration_min").alias("timed"),
        F.sum(exact.to_scaled_int("duration_min", decimals=2)).alias("hundredths"),
        F.max("is_disrupted_period").alias("is_disrupted"),
    )
    return (
        histogram.withColumn(
            "upper_half", upper_half_value("minutes", "timed", _PERIOD_KEYS)
        )
        .groupBy(*_PERIOD_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            exact.ratio(F.sum("hundredths"), 100 * F.sum("timed")).alias(
                "avg_duration_min"
            ),
            F.min("upper_half").alias("median_duration_min"),
            F.max("is_disrupted").alias("is_disrupted_month"),
            F.max("disruption_type").alias("disruption_type"),
        )
    )


def monthly_active_counts(fact: DataFrame) -> DataFrame:
    """Compute exact distinct counts of active stations and bikes per month."""
    counts = [
        count_distinct(column).alias(name) for name, column in _ACTIVE_COUNTS.items()
    ]
    return fact.groupBy(*_period_columns()).agg(*counts)


def month_over_month(
    monthly: DataFrame, alert_pct: int = DURATION_ALERT_PCT
) -> DataFrame:
    """Compare each row with the previous row, even across a month without hires."""
    rentals = col("total_rentals")
    prev_rentals = col("prev_month_rentals")
    prev_tenths = exact.to_scaled_int("prev_month_avg_min", decimals=1)
    delta_tenths = exact.to_scaled_int("avg_duration_min", decimals=1) - prev_tenths
    exceeds_threshold = 100 * F.abs(delta_tenths) > alert_pct * prev_tenths
    return monthly.select(
        "*",
        lag(rentals).over(month_order_window()).alias("prev_month_rentals"),
        lag("avg_duration_min").over(month_order_window()).alias("prev_month_avg_min"),
    ).select(
        "*",
        exact.percent(rentals - prev_rentals, prev_rentals).alias(
            "mom_rental_change_pct"
        ),
        exact.percent(delta_tenths, prev_tenths).alias("mom_duration_change_pct"),
        when(prev_tenths != 0, exceeds_threshold).alias("duration_anomaly_flag"),
    )


def mart_monthly_trends(fact: DataFrame) -> DataFrame:
    """Build monthly KPIs with month-over-month changes and an anomaly flag for mean duration."""
    kpis = monthly_kpis(fact)
    # A struct join key is null-safe for season. Deduplicating on it lets Spark eliminate the join
    # and its fact table scan for queries that read none of the distinct counts.
    period = struct(*_PERIOD_KEYS).alias("period")
    active = (
        monthly_active_counts(fact)
        .select(period, *_ACTIVE_COUNTS)
        .dropDuplicates(["period"])
    )
    metrics = kpis.select("*", period).join(active, "period", "left")
    return month_over_month(
        metrics.select(
            "month_start",
            utc.year("month_start").alias("year"),
            month(utc.day("month_start")).cast("long").alias("month"),
            *kpis.drop("month_start", *_DISRUPTION_COLUMNS).columns,
            *_ACTIVE_COUNTS,
            *_DISRUPTION_COLUMNS,
        )
    )


def _period_columns() -> list[Column]:
    return [utc.midnight(utc.month("start_date")).alias("month_start"), col("season")]
