"""Fleet renewal: retirement forecasts from usage limits, and bike survival analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    least,
    lit,
    product,
)

from spokehouse.functions import first_match, coalesce_zero, utc
from spokehouse.settings import DEFAULTS, Settings


def retirement_schedule(
    bikes: DataFrame,
    usage: DataFrame,
    settings: Settings = DEFAULTS,
    lookback_days: int = 365,
) -> DataFrame:
    """Estimate the days until each active bike reaches a retirement limit at its recent usage rate.

    The rate is measured over the last ``lookback_days`` of data, or the bike's lifetime if shorter.
    A bike that has already reached a limit has 0 days left.

    Args:
        bikes: The bike dimension.
        usage: The hires used to build the bike dimension.
    """
    recent_usage = (
        usage.filter(_days_before_latest_activity("start_date", bikes) < lookback_days)
        .groupBy("bike_id")
        .agg(
            count("*").alias("recent_rentals"),
            (F.sum(col("duration_sec") * 1.0) / utc.HOUR_SEC).alias("recent_hours"),
        )
    )
    days_observed = least(
        _days_before_latest_activity("first_seen", bikes) + 1, lit(lookback_days)
    )

    def days_until_limit(limit: int, total_col: str, recent_col: str) -> Column:
        return ceil(
            greatest(limit - coalesce_zero(total_col), lit(0))
            * days_observed
            / col(recent_col)
        )

    days_by_rentals = days_until_limit(
        settings.retirement_rentals, "total_rentals", "recent_rentals"
    )
    days_by_hours = days_until_limit(
        settings.retirement_hours, "total_hours_ridden", "recent_hours"
    )
    return bikes.join(recent_usage, "bike_id").select(
        "bike_id",
        "total_rentals",
        "total_hours_ridden",
        "recent_rentals",
        "recent_hours",
        least(days_by_rentals, days_by_hours).alias("days_left"),
        first_match({"hours": days_by_hours < days_by_rentals}, "rentals").alias(
            "first_limit"
        ),
    )


def fleet_survival(
    bikes: DataFrame, bucket_days: int = 30, idle_days: int = 180
) -> DataFrame:
    """Estimate the fraction of bikes still in service at each age as a Kaplan-Meier curve.

    A bike counts as withdrawn once it has not been seen for more than ``idle_days``. All other
    bikes are right-censored, so a simple mean would underestimate the lifespan.
    """
    age_bucket = floor(col("active_lifespan_days") / bucket_days) * bucket_days
    life_table = (
        bikes.withColumn(
            "is_withdrawn", _days_before_latest_activity("last_seen", bikes) > idle_days
        )
        .groupBy(age_bucket.alias("age_days"))
        .agg(count("*").alias("bikes"), count_if("is_withdrawn").alias("withdrawn"))
        .withColumn("at_risk", F.sum("bikes").over(Window.orderBy(desc("age_days"))))
    )
    survival = product(1 - col("withdrawn") / col("at_risk")).over(
        Window.orderBy("age_days")
    )
    return life_table.select(
        "age_days", "at_risk", "withdrawn", survival.alias("survival")
    )


def _days_before_latest_activity(timestamp_col: str, bikes: DataFrame) -> Column:
    """Return the days from ``timestamp_col`` to the last day on which any bike was seen."""
    return datediff(
        bikes.agg(utc.day(F.max("last_seen"))).scalar(), utc.day(timestamp_col)
    )
