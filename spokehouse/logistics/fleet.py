"""Fleet sizing metrics: peak concurrent hires and rolling active bike counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spokehouse.functions import coalesce_zero, explode_records, utc


def peak_in_use(hires: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent hires and when it was first reached.

    A hire that runs past midnight is reopened on the next day, so days are independent. A sweep
    line then runs within each hour, and only the hourly totals and peaks are rolled up to the day.
    """
    duration_sec = utc.seconds_between("start_date", "end_date")
    valid_hires = hires.filter((duration_sec > 0) & (duration_sec <= utc.DAY_SEC))
    midnight = utc.midnight(date_add(utc.day("start_date"), 1))
    events = explode_records(
        dict(at="start_date", change=+1, hires=1),
        dict(at=when(col("end_date") >= midnight, midnight), change=+1, hires=0),
        dict(at="end_date", change=-1, hires=0),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("change", "hires")]
    timestamp_totals = (
        valid_hires.select("rental_id", "start_date", "end_date")
        .distinct()
        .select(events)
        .filter(isnotnull("at"))
        .groupBy("at")
        .agg(*sum_exprs)
        .withColumn("hour", utc.hour_start("at"))
    )
    # The minimum struct has the highest level, with ties broken by earliest timestamp.
    peak = F.min(struct(-col("level"), "at", "level")).alias("peak")
    hourly_peaks = (
        timestamp_totals.withColumn(
            "level", F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
        )
        .groupBy("hour")
        .agg(*sum_exprs, peak)
        .select(
            utc.day("hour").alias("day"), "change", "hires", "peak.at", "peak.level"
        )
    )
    open_at_hour_start = F.sum("change").over(
        Window.partitionBy("day").orderBy("at")
    ) - col("change")
    return (
        hourly_peaks.withColumn("level", col("level") + open_at_hour_start)
        .groupBy("day")
        .agg(F.sum("hires").alias("hires"), peak)
        .filter(col("hires") > 0)
        .select("day", "hires", "peak.level", "peak.at")
        .withColumnsRenamed({"level": "peak_open", "at": "peak_at"})
    )


def rolling_active_fleet(
    hires: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return exact distinct counts of active bikes per day and per trailing window.

    A bike is counted on a given day only through its most recent active day. Each active day is
    tagged with how long it remains the most recent, so additive counts can replace distinct counts.
    """
    max_days = max(window_days)
    bike_window = Window.partitionBy("bike_id").orderBy("day")
    cohorts = (
        hires.filter(isnotnull("bike_id"))
        .select("bike_id", utc.day("start_date").alias("day"))
        .distinct()
        .select(
            "day",
            least(datediff(lead("day").over(bike_window), "day"), lit(max_days)).alias(
                "lasts"
            ),
            isnull(lag("day").over(bike_window)).alias("is_first"),
        )
        .groupBy("day", "lasts")
        .agg(count("*").alias("bikes"), count_if("is_first").alias("new_bikes"))
    )
    age = col("age")
    return (
        cohorts.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            F.sum(when(age == 0, col("new_bikes"))).alias("new_bikes"),
            *(
                coalesce_zero(F.sum(when(age < days, col("bikes")))).alias(
                    f"bikes_{days}d"
                )
                for days in (1, *window_days)
            ),
        )
        .filter(col("bikes_1d") > 0)
    )
