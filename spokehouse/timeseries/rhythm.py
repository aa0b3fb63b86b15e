"""Network-wide seasonality model: time-of-year, weekday, holiday and event effects on demand."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    date_add,
    dayofweek,
    dayofyear,
    explode,
    floor,
    greatest,
    last,
    least,
    lit,
    lower,
    sequence,
    trim,
    trunc,
    when,
    year,
)

from spokehouse.functions import first_match, coalesce_zero
from spokehouse.timeseries.daily import get_holiday_and_event_days

# Event types with a sustained effect, mapped to the expected direction of the change in demand.
LASTING_EVENTS = {"lockdown": "down", "lockdown_ease": "up"}
ORDINARY = "ordinary day"
LOCKED_DOWN = "locked down"

# Pseudocount, in hires, that shrinks every factor towards 1.
_PRIOR_HIRES = 100


def fit_network_seasonality(
    daily_hires: DataFrame,
    holidays: DataFrame,
    events: DataFrame,
    until: date | None = None,
    open_lockdown_days: int = 180,
) -> DataFrame:
    """Fit a multiplicative seasonal model to daily hires and evaluate it for every calendar day.

    Args:
        daily_hires: Hire counts per day, used as training data.
        until: Optional later date to extend the result to.
        open_lockdown_days: Assumed duration of a lockdown with no subsequent easing in the manually
            maintained event list. Other lockdowns last until their easing, with no limit.

    Returns:
        One row per calendar ``day``, so the result is small. Columns are ``hires``, the day category
        ``kind``, ``is_observed`` (a whole week without hires is treated as a feed gap), the
        ``usual`` baseline for the season and weekday, and ``expected``, which also adjusts for the
        day category.
    """
    date_range = sequence(F.min("day"), greatest(F.max("day"), lit(until)))
    date_spine = daily_hires.agg(date_range.alias("span")).select(
        explode("span").alias("day")
    )
    week_window = Window.partitionBy(year("day"), trunc("day", "week"))
    calendar = (
        _with_day_category(
            date_spine.join(daily_hires, "day", "left"),
            holidays,
            events,
            open_lockdown_days,
        )
        .fillna(0, ["hires"])
        .withColumn("is_observed", F.sum("hires").over(week_window) > 0)
    )
    is_ordinary = col("is_observed") & (col("kind") == ORDINARY)
    level = avg(when(col("is_observed"), col("hires"))).over(Window.partitionBy())
    week_of_year = least(floor(dayofyear("day") / 7), lit(51))
    return (
        calendar.withColumn("level", coalesce_zero(level))
        .withColumn("seasonal", _apply_group_factor("level", week_of_year, is_ordinary))
        .withColumn(
            "usual", _apply_group_factor("seasonal", dayofweek("day"), is_ordinary)
        )
        .withColumn(
            "expected", _apply_group_factor("usual", col("kind"), col("is_observed"))
        )
        .select("day", "hires", "kind", "is_observed", "usual", "expected")
    )


def _with_day_category(
    days: DataFrame, holidays: DataFrame, events: DataFrame, open_lockdown_days: int
) -> DataFrame:
    """Classify each day, in order of precedence, as lockdown, holiday, an event type or ordinary."""
    day = col("day")
    starts_lockdown = col("locks")
    next_easing = F.min(when(~starts_lockdown, day)).over(Window.orderBy(day.desc()))
    transitions = (
        events.filter(col("event_type").isin(*LASTING_EVENTS))
        .groupBy(col("event_date").alias("day"))
        .agg(bool_or(col("event_type") == "lockdown").alias("locks"))
        .select(
            day,
            coalesce(next_easing, date_add(day, open_lockdown_days + 1)).alias(
                "free_from"
            ),
        )
    )
    in_lockdown = day < last("free_from", ignorenulls=True).over(Window.orderBy(day))
    category = coalesce(
        first_match({LOCKED_DOWN: in_lockdown, "bank_holiday": col("is_holiday")}),
        lower(trim("disruption_type")),
        lit(ORDINARY),
    )
    flagged_days = days.join(
        get_holiday_and_event_days(holidays, events), "day", "left"
    ).join(transitions, "day", "left")
    return flagged_days.select(*days.columns, category.alias("kind"))


def _apply_group_factor(
    estimate_column: str, group_key: Column, is_training_day: Column
) -> Column:
    """Scale an estimate by its group's smoothed actual-to-estimate ratio on training days."""
    group_window = Window.partitionBy(group_key).orderBy("day")
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def smoothed_total(column: str) -> Column:
        return (
            coalesce_zero(F.sum(when(is_training_day, col(column))).over(group_window))
            + _PRIOR_HIRES
        )

    return (
        col(estimate_column) * smoothed_total("hires") / smoothed_total(estimate_column)
    )
