"""Business rules for rentals, shared by batch and streaming jobs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, lower, when

from spokehouse.functions import (
    ColumnOrName,
    nested_literal,
    exact,
    first_match,
    coalesce_false,
    coalesce_zero,
    utc,
)

WORKSHOP_KEYWORD = "workshop"
ROUTE = ("start_station_id", "end_station_id")

# At this accuracy the quantile sketch has a rank error of at most 0.1% (exact for small groups).
QUANTILE_ACCURACY = 1_000


class SegmentRule(NamedTuple):
    """A rule that assigns a segment by start weekday and an inclusive range of start hours."""

    segment: str
    weekdays: tuple[int, ...]
    first_hour: int
    last_hour: int

    def covers(self, weekday: int, hour: int) -> bool:
        """Check whether the rule matches the given weekday and hour."""
        return weekday in self.weekdays and self.first_hour <= hour <= self.last_hour


# These are calendar days: early Friday and Saturday correspond to Thursday and Friday nights.
NIGHTLIFE_DAYS = (utc.FRIDAY, utc.SATURDAY)

# The market segments by UTC start time, in order of precedence.
SEGMENT_RULES = (
    SegmentRule("nightlife", NIGHTLIFE_DAYS, 0, 4),
    SegmentRule("commute_am", utc.WORKDAYS, 6, 9),
    SegmentRule("commute_pm", utc.WORKDAYS, 16, 19),
    SegmentRule("leisure", utc.WEEKEND, 9, 18),
    SegmentRule("night", utc.WORKDAYS + utc.WEEKEND, 0, 5),
)
OTHER_SEGMENT = "daytime"
SEGMENTS = ("commute_am", "commute_pm", "leisure", "nightlife", "night", "daytime")


def trip_segment(rules: Sequence[SegmentRule] = SEGMENT_RULES) -> Column:
    """Return the segment of the first rule matching ``start_date``, using one lookup per row."""
    segment_lookup = [
        next(
            (rule.segment for rule in rules if rule.covers(weekday, hour)),
            OTHER_SEGMENT,
        )
        for weekday in range(utc.SUNDAY, utc.SATURDAY + 1)
        for hour in range(24)
    ]
    return get(
        nested_literal(segment_lookup, "array<string>"), utc.hour_of_week("start_date")
    )


def ends_at_workshop() -> Column:
    """Check whether the rental ended at a workshop; null if ``end_station_name`` is null."""
    return lower("end_station_name").contains(WORKSHOP_KEYWORD)


def is_ride() -> Column:
    """Check whether a raw rental adds bike wear: positive duration, not a known workshop trip."""
    return (col("duration") > 0) & ~coalesce_false(ends_at_workshop())


def is_one_way() -> Column:
    """Check whether the start and end station ids differ; null if either is null."""
    return col("start_station_id") != col("end_station_id")


def is_plausible_one_way_ride() -> Column:
    """Check whether a raw rental is one-way and lasted between one second and one day."""
    return is_one_way() & col("duration").between(1, utc.DAY_SEC)


def never_returned(duration_col: str = "duration") -> Column:
    """Check whether the duration and ``end_date`` are both null."""
    return col(duration_col).isNull() & col("end_date").isNull()


def ends_before_start() -> Column:
    """Check whether ``end_date`` precedes ``start_date``; null if either is null."""
    return col("end_date") < col("start_date")


def has_ghost_end() -> Column:
    """Check whether the rental has an end time but no end station id or name."""
    is_station_missing = (
        col("end_station_id").isNull() & col("end_station_name").isNull()
    )
    return col("end_date").isNotNull() & is_station_missing


def rental_count(
    condition: Column | bool = True, rentals: Column | None = None
) -> Column:
    """Count the rentals matching ``condition``, weighting each row by ``rentals`` if given."""
    predicate = lit(condition)
    return (
        count_if(predicate)
        if rentals is None
        else coalesce_zero(F.sum(when(predicate, rentals)))
    )


def mean_minutes(
    minutes: ColumnOrName = "duration_min", rentals: Column | None = None
) -> Column:
    """Compute the mean trip duration in minutes, rounded to one decimal place.

    For pre-aggregated rows, ``rentals`` is the number of rentals in each row's total.
    """
    return exact.mean(minutes, decimals=2, summed=rentals)


def risk_tier(is_worn: Column, has_workshop_record: Column) -> Column:
    """Classify a bike's maintenance risk; a null ``is_worn`` is treated as safe."""
    return first_match(
        {"High Risk": is_worn & ~has_workshop_record, "Over Threshold": is_worn}, "Safe"
    )
