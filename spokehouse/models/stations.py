"""Station dimension with lifetime flow totals and source/sink classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from spokehouse.functions import first_match, coalesce_zero, explode_records, trips
from spokehouse.models.staging import STATION_FLAGS

STRUCTURAL_IMBALANCE_PCT = 10
FLOW_ROLES = ("source", "sink", "balanced")


def build_station_flow_legs(
    hires: DataFrame, of_every_start: Sequence[str] = ()
) -> DataFrame:
    """Explode each one-way hire into a departure leg and an arrival leg.

    The arrival's ``moved_at`` is null if the hire has no end time. Columns in ``of_every_start``
    are carried on the departure leg. If any are given, all other hires also produce legs, which
    count as neither departures nor arrivals.
    """
    if of_every_start:
        move_count = coalesce_zero(trips.is_one_way().cast("int"))
    else:
        hires = hires.filter(trips.is_one_way())
        move_count = 1
    start = dict(
        station_id="start_station_id",
        moved_at="start_date",
        departures=move_count,
        arrivals=0,
    )
    end = dict(
        station_id="end_station_id",
        moved_at="end_date",
        departures=0,
        arrivals=move_count,
    )
    for name in of_every_start:
        start[name], end[name] = name, None
    return hires.select(explode_records(start, end))


def get_timed_movements(hires: DataFrame) -> DataFrame:
    """Return departures and arrivals with a non-null timestamp."""
    return build_station_flow_legs(hires).filter(isnotnull("moved_at"))


def aggregate_station_traffic(hires: DataFrame, *start_keys: str) -> DataFrame:
    """Aggregate one-way leg counts and the earliest timestamp by station id and start name.

    Start legs are also grouped by ``start_keys``. ``legs`` counts all legs, one-way or not.
    """
    keys = ["start_station_name", *start_keys]
    return (
        build_station_flow_legs(hires, of_every_start=keys)
        .groupBy("station_id", *keys)
        .agg(
            F.min("moved_at").alias("start_date"),
            *(F.sum(name).alias(name) for name in ("departures", "arrivals")),
            count("*").alias("legs"),
        )
    )


def compute_station_flow_totals(legs: DataFrame) -> DataFrame:
    """Compute lifetime departures, arrivals, net outflow and imbalance per station id."""
    departures = F.sum("departures")
    arrivals = F.sum("arrivals")
    return legs.groupBy("station_id").agg(
        departures.alias("total_departures"),
        arrivals.alias("total_arrivals"),
        (departures - arrivals).alias("net_outflow"),
        (100 * (departures - arrivals) / (departures + arrivals)).alias(
            "imbalance_pct"
        ),
    )


def attach_flows(stations: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join flow totals onto stations, defaulting missing totals to 0."""
    measures = [name for name in totals.columns if name != "station_id"]
    joined = stations.join(totals, "station_id", "left")
    return joined.withColumns({name: coalesce_zero(name) for name in measures})


def classify_flow(
    stations: DataFrame, threshold_pct: int = STRUCTURAL_IMBALANCE_PCT
) -> DataFrame:
    """Classify stations as source, sink or balanced, and flag imbalances above the threshold."""
    net_outflow = col("net_outflow")
    traffic = col("total_departures") + col("total_arrivals")
    return stations.withColumns(
        {
            "is_structural_imbalance": 100 * F.abs(net_outflow)
            > threshold_pct * traffic,
            "flow_role": first_match(
                {"source": net_outflow > 0, "sink": net_outflow < 0}, "balanced"
            ),
        }
    )


def dim_station(staged_stations: DataFrame, legs: DataFrame) -> DataFrame:
    """Build the station dimension from the station snapshot and lifetime flow totals.

    ``legs`` comes from raw hires, since a record with data quality issues still moves a bike.
    """
    stations = staged_stations.select(
        col("id").alias("station_id"),
        col("name").alias("station_name"),
        "latitude",
        "longitude",
        "docks_count",
        "bikes_count",
        "empty_docks",
        "installed",
        "temporary",
        "terminal_name",
        "install_date",
        "removal_date",
        *STATION_FLAGS,
    )
    return classify_flow(attach_flows(stations, compute_station_flow_totals(legs)))


def filter_redistribution_candidates(stations: DataFrame) -> DataFrame:
    """Filter the dimension to structurally imbalanced stations that are known to have docks."""
    return stations.filter(col("is_structural_imbalance") & ~col("has_capacity_error"))
