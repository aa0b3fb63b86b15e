"""Station imbalance reports for bike redistribution and the flow map."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, greatest, least, lit, row_number

from spokehouse.functions import exact, first_match, geo, coalesce_false
from spokehouse.models.stations import filter_redistribution_candidates
from spokehouse.operators.frames import top_k, top_k_per_group
from spokehouse.settings import DEFAULT_TOP_K

# Redistribution action for each flow role.
ACTIONS = {
    "source": "Restock daily (bikes leave)",
    "sink": "Empty daily (bikes pile up)",
}

# Marker radius is absolute net flow divided by BIKES_PER_PIXEL, clamped to the range below.
BIKES_PER_PIXEL = 800
SMALLEST_RADIUS, LARGEST_RADIUS = 5.0, 22.0


def redistribution_priority(stations: DataFrame) -> DataFrame:
    """Rank redistribution candidates by descending absolute net flow and assign each an action."""
    action = first_match(
        {label: col("flow_role") == role for role, label in ACTIONS.items()}
    )
    return filter_redistribution_candidates(stations).select(
        row_number()
        .over(Window.orderBy(*_imbalance_sort_order()))
        .cast("long")
        .alias("priority"),
        "station_id",
        "station_name",
        *_flow_metric_columns(),
        action.alias("redistribution_action"),
    )


def top_imbalanced_stations(stations: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` redistribution candidates by absolute net flow."""
    candidates = filter_redistribution_candidates(stations).select(
        "station_id", "station_name", *_flow_metric_columns()
    )
    return top_k(candidates, _imbalance_sort_order(), k, rank="priority")


def find_top_source_and_sink(stations: DataFrame) -> list[str]:
    """Return the names of the stations with the largest net outflow and the largest net inflow."""
    top_per_role = top_k_per_group(
        filter_redistribution_candidates(stations),
        ["flow_role"],
        _imbalance_sort_order(),
        1,
    )
    return [
        row.station_name for row in top_per_role.select("station_name").dropna().take(2)
    ]


def station_flow_profile(station_demand: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return hourly net flow for stations matching ``names`` exactly. Positive means outflow."""
    return (
        station_demand.filter(col("station_name").isin(list(names)))
        .groupBy("station_name", "hour_of_day", "day_type")
        .agg(F.sum("net_flow").alias("net_flow"))
        .orderBy("station_name", "day_type", "hour_of_day")
    )


def station_feed(stations: DataFrame) -> DataFrame:
    """Return flow metrics for stations that have coordinates."""
    geolocated = stations.filter(geo.has_coordinates())
    return geolocated.select(
        "station_id", "station_name", "latitude", "longitude", *_flow_metric_columns()
    )


def highlight_stations(feed: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Size markers by net flow and flag stations sharing a name with the ``k`` most imbalanced."""
    top_stations = top_k(feed, _imbalance_sort_order(), k)
    top_names = top_stations.select(
        col("station_name").alias("leader"), lit(True).alias("is_top")
    )
    radius = greatest(F.abs("net_outflow") / BIKES_PER_PIXEL, lit(SMALLEST_RADIUS))
    join_condition = col("station_name").eqNullSafe(col("leader"))
    return feed.join(top_names.distinct(), join_condition, "left").select(
        *feed.columns,
        coalesce_false("is_top").alias("is_top"),
        least(radius, lit(LARGEST_RADIUS)).alias("radius"),
    )


def _imbalance_sort_order() -> list[Column]:
    return [F.abs("net_outflow").desc(), asc("station_id")]


def _flow_metric_columns() -> list[Column | str]:
    traffic = col("total_departures") + col("total_arrivals")
    pct = coalesce(exact.percent("net_outflow", traffic), lit(0.0)).alias(
        "imbalance_pct"
    )
    return [
        "total_departures",
        "total_arrivals",
        "net_outflow",
        pct,
        "flow_role",
        "docks_count",
    ]
