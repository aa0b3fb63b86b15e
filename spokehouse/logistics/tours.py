"""Van tour planning to keep stations from running empty or full during peak hours.

Vans run twice a day, before the morning and evening peaks. A station gets a service request when
its cumulative net inflow, plus a forecast from the same shift in recent weeks, would move its
inventory too far from the baseline. Each shift is therefore planned only from data available before
it starts. The requests for each shift, at most one per station, are then routed into tours.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_from_unix_date,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    pmod,
    when,
)

from spokehouse.functions import coalesce_false, explode_records, utc
from spokehouse.functions.geo import AXES, arc_km, cartesian_km, has_finite_coordinates
from spokehouse.models.stations import get_timed_movements
from spokehouse.runtime import checkpoint, repartition_and_group

# The UTC hours by which the two shifts must be complete.
MORNING_PEAK, EVENING_PEAK = 6, 16

_SHIFTS_PER_WEEK, _WEEKS_RECALLED = 14, 4
_STOP_SCHEMA = "shift long, tour long, stop long, station_id long, bikes long, load long, leg_km double"


@dataclass(frozen=True)
class VanPolicy:
    """Constraints for tour planning.

    Attributes:
        van_capacity: Maximum number of bikes per van.
        stops_per_tour: Maximum number of stops a crew can make in one shift.
        km_per_tour: Maximum total length of the straight-line legs from the first stop to the last.
        reserve_share: Minimum fraction of a station's docks to keep filled, and also to keep free.
    """

    van_capacity: int = 20
    stops_per_tour: int = 12
    km_per_tour: float = 25.0
    reserve_share: float = 0.2

    def __post_init__(self) -> None:
        limits = (self.van_capacity, self.stops_per_tour, self.km_per_tour)
        if min(limits) <= 0 or not 0 <= self.reserve_share <= 0.5:
            raise ValueError(f"No tour can be planned within {self}")


def compute_shift_flows(hires: DataFrame) -> DataFrame:
    """Compute each station's ``net_inflow`` between consecutive peaks.

    ``shift`` counts half days since the epoch, so even shifts correspond to the morning peak.
    """
    hours = utc.epoch_period_index("moved_at", utc.HOUR_SEC) - MORNING_PEAK
    is_evening = pmod(hours, 24) >= EVENING_PEAK - MORNING_PEAK
    shift = 2 * floor(hours / 24) + is_evening.cast("long")
    return (
        get_timed_movements(hires)
        .groupBy("station_id", shift.alias("shift"))
        .agg(F.sum(col("arrivals") - col("departures")).alias("net_inflow"))
    )


def compute_service_requests(
    flows: DataFrame, stations: DataFrame, policy: VanPolicy = VanPolicy()
) -> DataFrame:
    """Compute the ``bikes`` to pick up per station before each ``shift``; negative for a delivery.

    A station's drift is its cumulative net inflow plus half of the forecast inflow for the shift.
    Its threshold is the gap between half full and the reserve. Whenever the drift reaches another
    multiple of the threshold, a request covers the difference, capped at the dock count. Stations
    that are closed that day or have no docks are skipped. The plan ends with the shift after the
    last flow.
    """
    # Store drift in fixed-point units so that half of the mean inflow is an integer.
    scale, shift = 2 * _WEEKS_RECALLED, col("shift")
    lag_weights = explode_records(
        dict(delay=1, weight=scale),
        *(
            dict(delay=week * _SHIFTS_PER_WEEK + offset, weight=weight)
            for week in range(1, _WEEKS_RECALLED + 1)
            for offset, weight in ((0, 1), (1, -1))
        ),
    )
    day, docks = _shift_date(), col("docks_count")
    is_open = ~coalesce_false(
        ~col("installed") | (day < col("install_date")) | (day >= col("removal_date"))
    )
    stations_with_docks = stations.filter(docks > 0).withColumnRenamed(
        "id", "station_id"
    )
    station_window = Window.partitionBy("station_id").orderBy(shift)
    threshold = greatest(floor(docks * (0.5 - policy.reserve_share) + 1e-9), lit(1))
    level, prev_level = (
        col(name) / (scale * threshold) for name in ("drift", "drift_before")
    )
    crossed_level = when(floor(level) > floor(prev_level), floor(level))
    crossed_level = crossed_level.when(ceil(level) < ceil(prev_level), ceil(level))
    requested_bikes = col("fetched") - lag("fetched", default=0).over(station_window)
    flows = checkpoint(flows)
    return (
        flows.join(stations_with_docks, "station_id")
        .filter(is_open)
        .select("station_id", shift, "net_inflow")
        .repartition("station_id")
        .select("*", lag_weights)
        .groupBy("station_id", (shift + col("delay")).alias("shift"))
        .agg(F.sum(col("net_inflow") * col("weight")).alias("change"))
        .join(stations_with_docks, "station_id")
        .filter(is_open & (shift <= flows.agg(F.max(shift) + 1).scalar()))
        .select(
            "station_id",
            shift,
            docks,
            "change",
            F.sum("change").over(station_window).alias("drift"),
        )
        .withColumn("drift_before", col("drift") - col("change"))
        .withColumn("fetched", crossed_level * threshold)
        .filter(isnotnull("fetched"))
        .select(
            shift,
            "station_id",
            greatest(least(requested_bikes, docks), -docks).alias("bikes"),
        )
        .filter(col("bikes") != 0)
    )


def plan_tours(
    flows: DataFrame, stations: DataFrame, policy: VanPolicy = VanPolicy()
) -> DataFrame:
    """Route the requests from ``compute_service_requests`` into tours, returning one row per stop.

    Stations without valid coordinates are skipped. A van leaves the depot with the minimum load its
    tour needs and returns with any remaining bikes. ``van_load`` is the load after the stop and
    ``leg_km`` is the distance from the previous stop.
    """
    valid_stations = stations.filter(has_finite_coordinates())
    coords = valid_stations.withColumns(cartesian_km()).select(
        col("id").alias("station_id"), *AXES
    )
    requests_with_coords = compute_service_requests(flows, valid_stations, policy).join(
        coords, "station_id"
    )
    stops = repartition_and_group(requests_with_coords, "shift").applyInArrow(
        lambda requests: _plan_shift_tours(requests, policy), _STOP_SCHEMA
    )
    return stops.select(
        _shift_date().alias("day"),
        when(pmod("shift", 2) == 0, "morning").otherwise("evening").alias("peak"),
        "tour",
        "stop",
        "station_id",
        greatest("bikes", lit(0)).alias("picked_up"),
        greatest(-col("bikes"), lit(0)).alias("dropped_off"),
        col("load").alias("van_load"),
        F.round("leg_km", 2).alias("leg_km"),
    )


def _shift_date() -> Column:
    return date_from_unix_date(floor(col("shift") / 2).cast("int"))


def _plan_shift_tours(requests: pa.Table, policy: VanPolicy) -> pa.Table:
    """Build tours until all service requests for one shift are fulfilled."""
    requests = requests.sort_by("station_id")
    coords = np.column_stack([requests[axis].to_numpy() for axis in AXES])
    pending, stops, tour_no = requests["bikes"].to_numpy().copy(), [], 0
    while pending.any():
        tour_no += 1
        route = _build_greedy_tour(pending, coords, policy)
        stops += [
            (tour_no, stop_no, *stop) for stop_no, stop in enumerate(route, start=1)
        ]
    tour_numbers, stop_numbers, station_indices, bikes, legs_km, loads = map(
        np.array, zip(*stops)
    )
    requests = requests.take(station_indices)
    return pa.table(
        [
            requests["shift"],
            tour_numbers,
            stop_numbers,
            requests["station_id"],
            bikes,
            loads,
            legs_km,
        ],
        names=["shift", "tour", "stop", "station_id", "bikes", "load", "leg_km"],
    )


def _build_greedy_tour(
    pending: np.ndarray, coords: np.ndarray, policy: VanPolicy
) -> list[tuple]:
    """Build a nearest-neighbour tour within the policy limits, starting at the largest request.

    Subtracts the served quantities from ``pending`` in place. Returns a tuple of station index,
    bikes, leg distance and van load for each stop.
    """
    route = []
    net_loads = [0]
    remaining_km = policy.km_per_tour
    current_idx = np.abs(pending).argmax()
    while len(route) < policy.stops_per_tour:
        quantities = pending.clip(-policy.van_capacity, policy.van_capacity)
        next_loads = net_loads[-1] + quantities
        distances_km = arc_km(coords, coords[current_idx])
        # A feasible initial load exists as long as the load range does not exceed van capacity.
        load_range = np.maximum(next_loads, max(net_loads)) - np.minimum(
            next_loads, min(net_loads)
        )
        is_feasible = (
            (quantities != 0)
            & (load_range <= policy.van_capacity)
            & (distances_km <= remaining_km)
        )
        if not is_feasible.any():
            break
        current_idx = np.where(is_feasible, distances_km, np.inf).argmin()
        route.append((current_idx, quantities[current_idx], distances_km[current_idx]))
        net_loads.append(next_loads[current_idx])
        pending[current_idx] -= quantities[current_idx]
        remaining_km -= distances_km[current_idx]
    return [
        (*stop, net_load - min(net_loads))
        for stop, net_load in zip(route, net_loads[1:])
    ]
