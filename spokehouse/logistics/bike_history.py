"""Van relocations and service intervals derived from each bike's hire history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct, when

from spokehouse.functions import coalesce_false, coalesce_zero, explode_records, trips
from spokehouse.operators.timeline import Timeline


def infer_relocations(hires: DataFrame) -> DataFrame:
    """Aggregate inferred bike relocations by station pair.

    A relocation is inferred when a hire starts somewhere other than where the bike's previous
    hire ended.
    """
    timeline = Timeline.fitted_to(hires, "bike_id")
    order_cols = ["start_date", "rental_id", *trips.ROUTE]
    records = hires.filter(isnotnull("bike_id")).select("bike_id", *order_cols)
    distinct_hires = timeline.gather(records, "start_date").distinct()
    moves = timeline.so_far(
        distinct_hires, order_cols, F.max, previous=struct(*order_cols)
    ).filter(
        (col("previous.rental_id") != col("rental_id"))
        & (col("previous.end_station_id") != col("start_station_id"))
    )
    endpoint_cols = {
        "from_station_id": col("previous.end_station_id"),
        "to_station_id": col("start_station_id"),
    }
    # The distinct bike count needs a group per station pair and bike, which is nearly one per move.
    by_pair_and_bike = timeline.dealt(
        moves.withColumns(endpoint_cols), *endpoint_cols, "bike_id"
    )
    return by_pair_and_bike.groupBy(*endpoint_cols).agg(
        count("*").alias("moves"),
        count_distinct("bike_id").alias("bikes"),
        F.max("start_date").alias("last_move"),
    )


def compute_service_intervals(hires: DataFrame) -> DataFrame:
    """Aggregate each bike's rides into intervals before, between and after its workshop visits."""
    timeline = Timeline.fitted_to(hires, "bike_id")
    records = hires.filter(isnotnull("bike_id")).select(
        "bike_id",
        "start_date",
        coalesce_false(trips.ends_at_workshop()).alias("is_visit"),
        when(trips.is_ride(), col("duration")).alias("ridden_sec"),
    )
    timestamp_totals = (
        timeline.gather(records, "start_date")
        .groupBy("bike_id", "start_date")
        .agg(
            F.max("is_visit").cast("long").alias("visits"),
            count("ridden_sec").alias("rides"),
            F.sum("ridden_sec").alias("ridden_sec"),
        )
    )
    with_visit_counts = timeline.so_far(
        timestamp_totals, ["start_date"], F.sum, earlier_visits=col("visits")
    )

    # Every row belongs to an interval. A visit opens a new interval and closes the previous one.
    interval_no = coalesce_zero("earlier_visits") + col("visits")
    is_visit = col("visits") > 0
    is_closing = col("closes")
    entries = explode_records(
        dict(interval_no=interval_no, closes=False),
        dict(interval_no=when(is_visit, interval_no - 1), closes=True),
    )
    return (
        with_visit_counts.select("*", entries)
        .filter(isnotnull("interval_no"))
        .groupBy("bike_id", "interval_no")
        .agg(
            F.max(when(is_visit & ~is_closing, col("start_date"))).alias("opened_at"),
            F.max(when(is_closing, col("start_date"))).alias("closed_at"),
            coalesce_zero(F.sum(when(~is_closing, col("rides")))).alias("rides"),
            coalesce_zero(F.sum(when(~is_closing, col("ridden_sec")))).alias(
                "ridden_sec"
            ),
        )
    )
