"""Rejected hires and row count reconciliation for the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    trunc,
)

from spokehouse.functions import first_match, coalesce_zero, utc
from spokehouse.models.rentals import EXCLUDING_FLAGS


def rejection_reason() -> Column:
    """Return a staged hire's highest-priority rejection reason, or null if it is accepted."""
    reasons = {flag.removeprefix("is_"): col(flag) for flag in EXCLUDING_FLAGS}
    return first_match(reasons | {"missing_end_name": isnull("end_station_name")})


def get_rejected_hires(staged: DataFrame) -> DataFrame:
    """Return the staged hires excluded from the fact table, with their rejection reasons."""
    return staged.select(
        "rental_id",
        "bike_id",
        "start_date",
        "end_date",
        "start_station_id",
        "end_station_id",
        "end_station_name",
        "duration_sec",
        rejection_reason().alias("reason"),
    ).filter(isnotnull("reason"))


def reconcile_monthly_counts(
    staged: DataFrame, calendar: DataFrame, fact: DataFrame
) -> DataFrame:
    """Reconcile raw and fact row counts for each month.

    Rejections drop rows and duplicate calendar dates cause join fan-out. Both are derived from
    staging and the calendar while the fact table is counted independently, so a stale or corrupt
    fact table shows as ``fact_rows != raw_rows - rejected_rows + calendar_extra_rows``.
    """
    month = utc.month("start_date").alias("month_start")
    date_fanout = calendar.groupBy("date").agg((count("*") - 1).alias("spare_copies"))
    daily_counts = staged.groupBy(utc.day("start_date").alias("date")).agg(
        count("*").alias("raw_rows"),
        count_if("start_id_was_resolved").alias("resolved_start_ids"),
        count_if(isnull("start_station_id")).alias("unresolved_start_ids"),
        count(rejection_reason()).alias("rejected_rows"),
    )
    extra_rows = (col("raw_rows") - col("rejected_rows")) * coalesce_zero(
        "spare_copies"
    )
    expected = (
        daily_counts.join(date_fanout, "date", "left")
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            *(
                F.sum(column).alias(column)
                for column in daily_counts.drop("date").columns
            ),
            F.sum(extra_rows).alias("calendar_extra_rows"),
        )
    )
    rentals = staged.groupBy(month).agg(
        count_distinct("rental_id").alias("distinct_rentals")
    )
    actual = fact.groupBy(month).agg(
        count("*").alias("fact_rows"),
        count_if(isnull("season")).alias("outside_calendar_rows"),
    )
    reconciled = expected.join(rentals, "month_start", "left").join(
        actual, "month_start", "left"
    )
    leading_columns = ["month_start", "raw_rows", "distinct_rentals"]
    return reconciled.select(
        *leading_columns, *reconciled.drop(*leading_columns).columns
    ).fillna(0)
