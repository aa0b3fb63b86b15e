"""The mart of hires that were never returned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spokehouse.functions import first_match, trips
from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.operators.timeline import Timeline

_OPEN_HIRE_KEYS = ["bike_id", "rental_id", "start_date"]


def mart_incomplete_trips(hires: DataFrame) -> DataFrame:
    """List unreturned hires with their status and the time and station of the bike's next hire."""
    unreturned = hires.filter(trips.never_returned()).select(
        *_OPEN_HIRE_KEYS, "start_station_id"
    )
    closed_rentals = (
        hires.filter(isnotnull("end_date"))
        .join(
            broadcast_if_small(unreturned.select("rental_id").distinct()),
            "rental_id",
            "semi",
        )
        .select("rental_id", lit(True).alias("is_closed"))
        .distinct()
    )
    status_rules = {
        "closed_elsewhere": col("is_closed"),
        "unknown_bike": isnull("bike_id"),
        "reappeared": isnotnull("next_hire"),
    }
    return (
        unreturned.join(_find_next_hires(hires), _OPEN_HIRE_KEYS, "left")
        .join(closed_rentals, "rental_id", "left")
        .select(
            "rental_id",
            "bike_id",
            "start_date",
            "start_station_id",
            col("next_hire.start_date").alias("next_start_date"),
            col("next_hire.start_station_id").alias("next_station_id"),
            first_match(status_rules, "missing").alias("status"),
        )
    )


def _find_next_hires(hires: DataFrame) -> DataFrame:
    """For each open hire, find the bike's first strictly later hire with a different rental id.

    This acts as a forward as-of join. Every record adds an event to its bike's timeline, and an
    open hire also adds a probe row (``is_question``) sorted after events with the same timestamp.
    The probe matches the next event or, if that belongs to the same rental, the first event after
    the rental id changes.
    """
    timeline = Timeline.fitted_to(hires, "bike_id")
    probe_flags = when(trips.never_returned(), lit([False, True])).otherwise(
        lit([False])
    )
    is_event = ~col("is_question")
    entries = (
        timeline.gather(hires.filter(isnotnull("bike_id")), "start_date")
        .withColumn("is_question", explode(probe_flags))
        .withColumn("start_station_id", when(is_event, col("start_station_id")))
        .select(*_OPEN_HIRE_KEYS, "is_question", "start_station_id")
        .distinct()
        .withColumn("lacks_station", isnull("start_station_id"))
    )
    sort_keys = [
        "start_date",
        "is_question",
        "lacks_station",
        "start_station_id",
        "rental_id",
    ]
    event = when(is_event, struct(*sort_keys))
    next_if_different = when(
        col("following.rental_id") != col("rental_id"), col("following")
    )
    rental_change = when(is_event, next_if_different)

    entries = timeline.so_far(entries, sort_keys, F.min, backward=True, following=event)
    entries = timeline.so_far(
        entries, sort_keys, F.min, backward=True, next_handover=rental_change
    )
    next_hire = coalesce(next_if_different, "next_handover")
    return entries.filter("is_question").select(
        *_OPEN_HIRE_KEYS, next_hire.alias("next_hire")
    )
