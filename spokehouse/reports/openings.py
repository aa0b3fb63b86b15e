"""Effect of station openings on demand, from a before/after comparison with a control group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from spokehouse.functions import exact, geo, coalesce_false, utc
from spokehouse.operators.frames import union_all
from spokehouse.operators.nearest import find_k_nearest
from spokehouse.runtime import checkpoint


def opening_effect(
    fact: DataFrame, stations: DataFrame, window_days: int = 91, num_neighbours: int = 5
) -> DataFrame:
    """Estimate the departures ``gained`` by each new station and ``taken`` from its neighbours.

    Compares the ``window_days`` before the opening with the ``window_days`` starting on it for
    three groups: the station, its nearest neighbours that were open throughout, and all other
    stations. The last group is the control, whose growth is the baseline for the other two.
    Only openings whose full window lies within the data's date range are included. The fact
    table is scanned once and aggregated to departures per station and day.
    """
    departures = fact.filter(isnotnull("start_station_id"))
    daily = departures.groupBy(
        col("start_station_id").alias("id"), utc.day("start_date").alias("day")
    )
    daily = checkpoint(daily.count())
    first_day, last_day = (
        lit(day).cast("date") for day in daily.agg(F.min("day"), F.max("day")).first()
    )

    def get_window_bounds(date_column: str) -> tuple[Column, Column]:
        return date_sub(date_column, window_days), date_add(
            date_column, window_days - 1
        )

    def is_open_throughout(start: Column, end: Column) -> Column:
        return ~coalesce_false(
            (col("place.install_date") > start) | (col("place.removal_date") < end)
        )

    geolocated = stations.filter(geo.has_coordinates())
    geolocated = geolocated.select(
        "id", "latitude", "longitude", "install_date", "removal_date"
    )
    window_start, window_end = get_window_bounds("install_date")
    openings = geolocated.filter((window_start >= first_day) & (window_end <= last_day))
    neighbours = find_k_nearest(
        openings,
        geolocated,
        num_neighbours,
        admits=is_open_throughout(*get_window_bounds("point.install_date")),
        always=is_open_throughout(first_day, last_day),
    )
    openings = openings.select(col("id").alias("station_id"), "install_date")
    neighbours = checkpoint(
        neighbours.select("point_id", "place_id").toDF("station_id", "id")
    )

    date_spine = openings.withColumn("day", explode(sequence(window_start, window_end)))
    scopes = {
        "own": date_spine.withColumn("id", col("station_id")).join(
            daily, ["id", "day"]
        ),
        "neighbour": date_spine.join(neighbours, "station_id").join(
            daily, ["id", "day"]
        ),
        "network": date_spine.join(
            daily.groupBy("day").agg(F.sum("count").alias("count")), "day"
        ),
    }
    period_label = when(col("day") < col("install_date"), "before").otherwise("after")
    metric_columns = [
        f"{scope}_{period}" for scope in scopes for period in ("before", "after")
    ]
    labelled = union_all(
        df.select(
            "station_id",
            concat_ws("_", lit(scope), period_label).alias("figure"),
            "count",
        )
        for scope, df in scopes.items()
    )
    counts = (
        openings.join(
            neighbours.groupBy("station_id").agg(count("*").alias("neighbours")),
            "station_id",
            "left",
        )
        .join(
            labelled.groupBy("station_id").pivot("figure", metric_columns).sum("count"),
            "station_id",
            "left",
        )
        .fillna(0, ["neighbours", *metric_columns])
    )
    for period in ("before", "after"):
        own, neighbour, network = (col(f"{scope}_{period}") for scope in scopes)
        counts = counts.withColumn(f"control_{period}", network - own - neighbour).drop(
            f"network_{period}"
        )
    return _with_effects(counts)


def _with_effects(counts: DataFrame) -> DataFrame:
    before, after = (
        col(f"control_{period}").cast("decimal(16,0)") for period in ("before", "after")
    )
    # Both numerators are scaled by control_before so that they remain integers.
    gained = col("own_after") * before - col("own_before") * after
    taken = col("neighbour_before") * after - col("neighbour_after") * before
    return counts.withColumns(
        {
            "gained": exact.decimal_ratio(gained, before),
            "taken": exact.decimal_ratio(taken, before),
            "new_hires": exact.decimal_ratio(gained - taken, before),
            "taken_pct": when(before > 0, exact.decimal_ratio(100 * taken, gained)),
        }
    )
