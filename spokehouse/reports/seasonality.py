"""Monthly and annual trend reports, built from the monthly mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    lit,
    row_number,
    stddev_samp,
    when,
)

from spokehouse.functions import exact, explode_matching_labels, text, utc
from spokehouse.models.monthly import month_order_window

_HEADLINE_COLUMNS = (
    "total_rentals",
    "avg_duration_min",
    "is_disrupted_month",
    "disruption_type",
    "duration_anomaly_flag",
    "mom_rental_change_pct",
)


def rolling_sigma_bands(
    monthly: DataFrame, window_size: int = 12, min_rows: int = 6, sigmas: int = 3
) -> DataFrame:
    """Return monthly rentals with a rolling mean and standard deviation bands.

    The window covers the last ``window_size`` rows, including the current row.
    """
    rolling_window = month_order_window().rowsBetween(1 - window_size, 0)
    has_min_rows = count("*").over(rolling_window) >= min_rows
    mean = when(has_min_rows, avg("total_rentals").over(rolling_window))
    stddev = when(has_min_rows, stddev_samp("total_rentals").over(rolling_window))
    return monthly.select(
        "month_start",
        "season",
        *_HEADLINE_COLUMNS,
        mean.alias("rolling_mean"),
        stddev.alias("rolling_std"),
        (mean + sigmas * stddev).alias(f"upper_{sigmas}sigma"),
        (mean - sigmas * stddev).alias(f"lower_{sigmas}sigma"),
    )


def annual_kpis(monthly: DataFrame) -> DataFrame:
    """Aggregate the monthly mart by year.

    Trip duration is an unweighted mean of monthly means, and ``unique_bikes`` is in bike-months.
    """
    annual = monthly.groupBy("year").agg(
        F.sum("total_rentals").alias("total_rentals"),
        exact.mean("avg_duration_min", decimals=1).alias("avg_duration_min"),
        F.sum("unique_bikes").alias("unique_bikes"),
    )
    return annual.orderBy("year")


def monthly_feed(monthly: DataFrame) -> DataFrame:
    """Return the dashboard's monthly time series, with months formatted as yyyy-MM."""
    return monthly.select(
        row_number().over(month_order_window()).cast("long").alias("position"),
        date_format(utc.day("month_start"), "yyyy-MM").alias("month"),
        *_HEADLINE_COLUMNS,
    )


def flagged_months(monthly: DataFrame) -> DataFrame:
    """Return chart annotations, with one row per disruption or duration anomaly flag."""
    flags = {
        "disrupted": col("is_disrupted_month"),
        "duration_anomaly": col("duration_anomaly_flag"),
    }
    disruption_label = coalesce(
        text.empty_to_null("disruption_type"), lit("Disruption")
    )
    return monthly.withColumn("flag", explode_matching_labels(flags)).select(
        "flag",
        "month_start",
        "season",
        "total_rentals",
        "avg_duration_min",
        when(col("flag") == "disrupted", disruption_label).alias("label"),
    )
