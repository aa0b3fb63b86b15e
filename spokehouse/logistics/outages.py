"""Station outage detection from occupancy readings, and lost demand estimates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spokehouse.functions import coalesce_false, coalesce_zero, explode_records, utc
from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.runtime import checkpoint

# Outage bit flags, and the state names indexed by bitmask.
NO_BIKES, NO_DOCKS = 1, 2
STATES = ("normal", "empty", "full", "out_of_service")

_HOUR_MICROS = utc.HOUR_SEC * utc.MICROS_PER_SEC
_WEEK_MICROS = 7 * 24 * _HOUR_MICROS


def find_outage_periods(readings: DataFrame, ttl_hours: int = 6) -> DataFrame:
    """Return each contiguous period when a station was empty, full or both, with its reading count.

    A reading is valid until the next one, for at most ``ttl_hours``. Readings with a null or
    negative count are dropped, and duplicates on station and timestamp resolve to the highest
    ``reading_id``.

    Readings are partitioned by station and week, spreading busy stations over many tasks to avoid
    skew. Only periods that touch a week boundary are regrouped and merged across weeks.
    """
    if not 0 < ttl_hours * _HOUR_MICROS <= _WEEK_MICROS:
        raise ValueError("A reading must hold for more than no time and at most a week")
    bikes, docks, ts, week = map(col, ("bikes_count", "empty_docks", "at", "week"))
    outage_flags = NO_BIKES * (bikes == 0).cast("int") + NO_DOCKS * (docks == 0).cast(
        "int"
    )
    expiry = ts + ttl_hours * _HOUR_MICROS
    week_start = week * _WEEK_MICROS
    week_end = (week + 1) * _WEEK_MICROS
    next_ts = lead(ts).over(Window.partitionBy("station_id", week).orderBy(ts))
    intervals = (
        readings.filter(isnotnull("station_id") & (bikes >= 0) & (docks >= 0))
        .groupBy("station_id", unix_micros("reported_at").alias("at"))
        .agg(max_by(outage_flags, "reading_id").alias("lacks"))
        .withColumn(
            "week",
            explode(
                sequence(
                    _period_index(ts, _WEEK_MICROS),
                    _period_index(expiry - 1, _WEEK_MICROS),
                )
            ),
        )
        .withColumns(
            {"start": greatest(ts, week_start), "end": least(next_ts, expiry, week_end)}
        )
        .withColumn("readings", (ts >= week_start).cast("long"))
        .filter((col("lacks") > 0) & (col("start") < col("end")))
    )
    interior_week = when((col("start") > week_start) & (col("end") < week_end), week)
    return _merge_adjacent_periods(
        _merge_adjacent_periods(intervals).withColumn("week", interior_week)
    ).select(
        "station_id",
        timestamp_micros("start").alias("outage_start"),
        timestamp_micros("end").alias("outage_end"),
        get(lit(list(STATES)), "lacks").alias("state"),
        "readings",
    )


def estimate_lost_demand(
    periods: DataFrame, hires: DataFrame, lookback_weeks: int = 4
) -> DataFrame:
    """Add ``turned_away``, the estimated demand lost during each outage.

    The estimate is the mean count of the blocked movement types (departures, arrivals or both)
    during the same period in each of the previous ``lookback_weeks`` weeks.
    """
    periods = checkpoint(periods)
    outage_keys = ["station_id", "outage_start"]
    start, end = (
        unix_micros(name) - col("back") for name in ("outage_start", "outage_end")
    )
    lookback_buckets = periods.withColumn(
        "back",
        explode(lit([week * _WEEK_MICROS for week in range(1, lookback_weeks + 1)])),
    ).select(
        *outage_keys,
        (array_position(lit(list(STATES)), col("state")) - 1).alias("lacks"),
        start.alias("start"),
        end.alias("end"),
        explode(
            sequence(
                _period_index(start, _HOUR_MICROS), _period_index(end - 1, _HOUR_MICROS)
            )
        ).alias("hour"),
    )
    movements = explode_records(
        dict(station_id="start_station_id", moved_at="start_date", needs=NO_BIKES),
        dict(station_id="end_station_id", moved_at="end_date", needs=NO_DOCKS),
    )
    ts = unix_micros("moved_at")
    historical_counts = (
        hires.select(movements)
        .withColumn("hour", _period_index(ts, _HOUR_MICROS))
        .join(broadcast_if_small(lookback_buckets), ["station_id", "hour"])
        .filter((ts >= col("start")) & (ts < col("end")))
        .filter(col("lacks").bitwiseAND(col("needs")) > 0)
        .groupBy(*outage_keys)
        .count()
    )
    lost_demand = (coalesce_zero("count") / lookback_weeks).alias("turned_away")
    return periods.join(historical_counts, outage_keys, "left").select(
        *periods.columns, lost_demand
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge adjacent periods with the same state within each station and ``week``."""
    window = Window.partitionBy("station_id", "week").orderBy("start")
    previous = lag(struct("end", "lacks")).over(window)
    is_continuation = (previous["end"] == col("start")) & (
        previous["lacks"] == col("lacks")
    )
    return (
        periods.withColumn("is_new", ~coalesce_false(is_continuation))
        .withColumn("run", count_if("is_new").over(window))
        .groupBy("station_id", "week", "run", "lacks")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("readings").alias("readings"),
        )
    )


def _period_index(micros: Column, period_micros: int) -> Column:
    return ((micros - pmod(micros, period_micros)) / period_micros).cast("long")
