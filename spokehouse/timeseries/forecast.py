"""Year-ahead forecast of daily departures per station."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    datediff,
    dayofweek,
    desc,
    element_at,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    try_divide,
    when,
    zip_with,
)

from spokehouse.functions import coalesce_zero, utc
from spokehouse.runtime import checkpoint
from spokehouse.timeseries.daily import (
    count_daily_hires,
    count_daily_station_departures,
)
from spokehouse.timeseries.rhythm import fit_network_seasonality

HALF_LIFE_DAYS = 365

# Prior strength: at this many hires, a station's weekday profile weighs as much as the network's.
_WEEKDAY_PRIOR_HIRES = 200

# A station is treated as closed after this many inactive days and this many missed expected hires.
_CLOSURE_DAYS, _CLOSURE_HIRES = 42, 8

# Weights are integers up to this value, so their sums do not depend on row order.
_FULL_WEIGHT = 1_024


def forecast_departures(
    hires: DataFrame, holidays: DataFrame, events: DataFrame, year: int
) -> DataFrame:
    """Return ``predicted`` daily departures in ``year`` for stations active in the previous year.

    The network forecast applies the fitted seasonality to the previous year's level, assuming
    holidays and events are known in advance. Each station is allocated its recent share of network
    demand for that weekday. Only hires before ``year`` are used.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    history = hires.filter(col("start_date") < utc.midnight_literal(year_start))
    daily_hires = checkpoint(
        count_daily_hires(history.filter(isnotnull("start_station_id")))
    )
    share = element_at("shares", dayofweek("day"))
    return (
        _estimate_weekday_shares(
            _aggregate_station_history(
                count_daily_station_departures(history), daily_hires, year_start
            )
        )
        .withColumn("day", explode(sequence(lit(year_start), lit(year_end))))
        .join(_forecast_network_demand(daily_hires, holidays, events, year_end), "day")
        .select(
            "station_id", "day", (share * col("network_forecast")).alias("predicted")
        )
    )


def with_actuals(forecast: DataFrame, hires: DataFrame, year: int) -> DataFrame:
    """Join the ``actual`` departures onto a forecast for ``year``."""
    recent_hires = hires.filter(
        col("start_date") >= utc.midnight_literal(date(year, 1, 1))
    )
    return forecast.join(
        count_daily_station_departures(recent_hires), ["station_id", "day"], "left"
    ).select(
        "station_id", "day", coalesce_zero("departures").alias("actual"), "predicted"
    )


def _forecast_network_demand(
    daily_hires: DataFrame, holidays: DataFrame, events: DataFrame, end_date: date
) -> DataFrame:
    """Project network seasonality through ``end_date``, scaled to the previous year's level."""
    seasonality = fit_network_seasonality(daily_hires, holidays, events, until=end_date)
    is_observed_last_year = col("is_observed") & (F.year("day") == end_date.year - 1)

    def running_total(column: str) -> Column:
        return F.sum(when(is_observed_last_year, col(column))).over(
            Window.orderBy("day")
        )

    level = try_divide(running_total("hires"), running_total("expected"))
    return seasonality.select(
        "day", (level * col("expected")).alias("network_forecast")
    )


def _aggregate_station_history(
    daily_departures: DataFrame, daily_hires: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate the hire history of each station active in the year before ``as_of``.

    ``own`` and ``everyone`` are the station's and the network's recency-weighted hires since the
    station opened, as arrays from Sunday to Saturday. ``hires_since`` counts network hires after
    the station's last active day.
    """
    weight = ceil(
        _FULL_WEIGHT * F.pow(0.5, datediff(lit(as_of), "day") / HALF_LIFE_DAYS)
    )
    reverse_window = Window.orderBy(desc("day"))
    network_totals = array(
        *(
            total.over(reverse_window)
            for total in _sum_per_weekday(weight * col("hires"))
        )
    )
    hires_since_opening = daily_hires.select("day", network_totals).toDF(
        "first_day", "everyone"
    )
    hires_since_last_active = daily_hires.select(
        col("day").alias("last_day"),
        (F.sum("hires").over(reverse_window) - col("hires")).alias("hires_since"),
    )
    return (
        daily_departures.groupBy("station_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            array(*_sum_per_weekday(weight * col("departures"))).alias("own"),
        )
        .filter(F.year("last_day") == as_of.year - 1)
        .withColumn("silent_days", datediff(lit(as_of), "last_day"))
        .join(hires_since_opening, "first_day")
        .join(hires_since_last_active, "last_day")
    )


def _estimate_weekday_shares(station_history: DataFrame) -> DataFrame:
    """Estimate each station's share of network hires per weekday, from Sunday to Saturday."""
    # Floor the denominator: a first hire just before year end is weak evidence, so it should yield
    # no more than an average share.
    min_network_total = _FULL_WEIGHT * count("*").over(Window.partitionBy())
    weekly_share = _week_total("own") / greatest(
        _week_total("everyone"), min_network_total
    )
    overall_share = col("overall")
    missed_hires = overall_share * col("hires_since")
    is_closed = (col("silent_days") >= _CLOSURE_DAYS) & (missed_hires >= _CLOSURE_HIRES)
    prior = _WEEKDAY_PRIOR_HIRES * _FULL_WEIGHT / 7

    def smoothed_share(station_hires: Column, network_hires: Column) -> Column:
        return when(is_closed, 0.0).otherwise(
            (station_hires + prior) / (network_hires + prior / overall_share)
        )

    return station_history.withColumn("overall", weekly_share).select(
        "station_id", zip_with("own", "everyone", smoothed_share).alias("shares")
    )


def _sum_per_weekday(amount: Column) -> list[Column]:
    return [
        F.sum(when(dayofweek("day") == day, amount).otherwise(0)) for day in range(1, 8)
    ]


def _week_total(array_column: str) -> Column:
    return sum(col(array_column)[index] for index in range(7))
