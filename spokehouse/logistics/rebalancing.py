"""Bike rebalancing from stations with a chronic surplus (sinks) to those with a deficit (sources).

This is an unbalanced transportation problem. The side with the smaller total (the scarce side) is
served in full. Its stations are partitioned into districts that are solved in parallel and coupled
through shared dual prices on the stations of the other (ample) side: a station's price rises while
total demand from the districts exceeds its capacity.

The dual prices also bound the optimality gap. For any prices, the cost of assigning each scarce
station to its cheapest ample station, minus the price-weighted capacity of the ample side, is a
lower bound on the cost of any plan.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    least,
    ntile,
    rint,
    sort_array,
    struct,
    when,
)

from spokehouse.functions import coalesce_zero
from spokehouse.functions.geo import AXES, arc_km, cartesian_km, has_finite_coordinates
from spokehouse.models.stations import filter_redistribution_candidates
from spokehouse.operators.frames import union_all
from spokehouse.operators.nearest import find_k_nearest
from spokehouse.operators.transport import solve_min_cost_flow
from spokehouse.runtime import checkpoint

# The ample side's price vector is sent to every district, so its size is capped.
MAX_PRICED_STATIONS = 100_000

_STATIONS_PER_DISTRICT = 250
# Per attempt: the number of price updates, and the initial and final softness. Softness is the
# softmax temperature: the extra distance, in multiples of the mean distance, that reduces a
# station's weight to about a third.
_ATTEMPTS = ((12, 1, 0.07), (48, 6, 0.04), (192, 12, 0.015), (768, 24, 0.005))
_MOMENTUM = 0.8
_MOVE_SCHEMA = "sink_id long, source_id long, bikes long, distance_km double"


class _TransportProblem(NamedTuple):
    """Solver inputs: the scarce side (one ``stations`` row per ``district``) and the ample side."""

    districts: DataFrame
    ample: pd.DataFrame
    bikes: int

    def each_district(self, func: Callable[..., dict], schema: str) -> DataFrame:
        """Apply ``func(district, stations, distances)`` to each district on the executors.

        ``distances`` is the distance matrix to the ample side, in decametres.
        """
        ample_coords = self.ample[list(AXES)].to_numpy()

        def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for district, records in zip(batch["district"], batch["stations"]):
                    stations = pd.DataFrame(list(records))
                    distances_km = arc_km(
                        stations[list(AXES)].to_numpy()[:, None], ample_coords[None]
                    )
                    yield pd.DataFrame(
                        func(district, stations, np.floor(distances_km * 100 + 0.5))
                    )

        return self.districts.mapInPandas(process_batches, schema)


def rebalancing_pairs(stations: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest surplus stations per deficit station, with movable bike counts."""
    imbalanced = _select_imbalanced_stations(stations).withColumnRenamed(
        "station_id", "id"
    )
    sources = imbalanced.where(~col("is_sink"))
    sinks = imbalanced.where("is_sink")
    return (
        find_k_nearest(sources, sinks, k)
        .withColumnsRenamed({"point_id": "source_id", "place_id": "sink_id"})
        .join(sources.select("id", "bikes").toDF("source_id", "wanted"), "source_id")
        .join(sinks.select("id", "bikes").toDF("sink_id", "spare"), "sink_id")
        .withColumn("movable_bikes", least("wanted", "spare"))
        .select("source_id", "rank", "sink_id", "distance_km", "movable_bikes")
    )


def rebalancing_plan(stations: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Plan bike moves between stations until either supply or demand is exhausted.

    The plan's bike-kilometres are guaranteed to be within ``tolerance`` of the optimum. The solver
    retries with more iterations until the lower bound confirms this, and raises RuntimeError if no
    attempt succeeds.
    """
    imbalanced = _select_imbalanced_stations(stations)
    best_bound = 0.0
    mean_distance = None
    problem = _build_transport_problem(imbalanced)
    if problem is None:
        return imbalanced.sparkSession.createDataFrame([], _MOVE_SCHEMA)
    for attempt in _ATTEMPTS:
        demand, lower_bound = _run_sinkhorn(problem, *attempt, mean_distance)
        plans = [_plan_districts(problem, demand)]
        # Integer quotas may leave a few bikes unassigned. Solve these as a residual problem.
        while residual := _build_transport_problem(
            _get_remaining_imbalance(imbalanced, union_all(plans))
        ):
            plans.append(
                _plan_districts(residual, _run_sinkhorn(residual, *_ATTEMPTS[0])[0])
            )
        moves = (
            union_all(plans)
            .groupBy("sink_id", "source_id")
            .agg(
                F.sum("bikes").alias("bikes"), F.max("distance_km").alias("distance_km")
            )
        )
        cost = moves.agg(F.sum(col("bikes") * rint(100 * col("distance_km")))).first()[
            0
        ]
        best_bound = max(best_bound, lower_bound)
        mean_distance = cost / problem.bikes
        if cost <= (1 + tolerance) * best_bound:
            return moves
    raise RuntimeError(
        f"No plan was shown to be within {tolerance:.1%} of the shortest"
    )


def _select_imbalanced_stations(stations: DataFrame) -> DataFrame:
    """Return imbalanced stations that have valid coordinates, with their surplus or deficit."""
    return checkpoint(
        filter_redistribution_candidates(stations)
        .where(has_finite_coordinates())
        .select(
            "station_id",
            "latitude",
            "longitude",
            (col("flow_role") == "sink").alias("is_sink"),
            F.abs("net_outflow").alias("bikes"),
        )
    )


def _build_transport_problem(stations: DataFrame) -> _TransportProblem | None:
    """Build the problem, partitioning the scarce side into a grid of at least four compact tiles.

    Returns None if supply or demand is zero.
    """
    stations = stations.withColumns(cartesian_km())
    is_sink = col("is_sink")
    totals = (
        coalesce_zero(F.sum(when(side, col("bikes")))) for side in (is_sink, ~is_sink)
    )
    supply, demand, num_stations = stations.agg(*totals, count("*")).first()
    if not min(supply, demand):
        return None
    is_ample = is_sink == (supply >= demand)
    ample = stations.where(is_ample).limit(MAX_PRICED_STATIONS + 1).toPandas()
    if len(ample) > MAX_PRICED_STATIONS:
        raise ValueError(f"More than {MAX_PRICED_STATIONS} stations would need a price")

    num_strips = max(
        math.ceil(math.sqrt((num_stations - len(ample)) / _STATIONS_PER_DISTRICT)), 2
    )
    strip = ntile(num_strips).over(Window.orderBy("longitude", "station_id")) - 1
    tile = (
        ntile(num_strips).over(
            Window.partitionBy("strip").orderBy("latitude", "station_id")
        )
        - 1
    )
    districts = (
        stations.where(~is_ample)
        .withColumn("strip", strip)
        .withColumn("district", col("strip") * num_strips + tile)
        .groupBy("district")
        .agg(
            sort_array(collect_list(struct("station_id", "bikes", *AXES))).alias(
                "stations"
            )
        )
    )
    num_partitions = min(
        num_strips**2, stations.sparkSession.sparkContext.defaultParallelism
    )
    districts = checkpoint(districts.repartition(num_partitions))
    return _TransportProblem(
        districts, ample.sort_values("station_id"), min(supply, demand)
    )


def _run_sinkhorn(
    problem: _TransportProblem,
    steps: int,
    initial_softness: float,
    final_softness: float,
    mean_distance: float | None = None,
) -> tuple[pd.DataFrame, float]:
    """Return each district's final demand per ample station and the best lower bound found.

    Runs Sinkhorn iterations with momentum while annealing the softness (softmax temperature).
    """
    capacity = problem.ample["bikes"].to_numpy()
    prices = base_prices = np.zeros(len(capacity))
    _, lower_bound = _compute_district_demand(problem, prices, softness=1.0)
    distance_scale = mean_distance or max(2 * lower_bound / problem.bikes, 1.0)
    for step, softness in enumerate(
        distance_scale * np.geomspace(initial_softness, final_softness, steps)
    ):
        demand, min_cost = _compute_district_demand(problem, prices, softness)
        lower_bound = max(lower_bound, min_cost - capacity @ prices)
        log_demand_ratio = np.log(np.maximum(demand.sum().to_numpy() / capacity, 0.1))
        prev_base_prices = base_prices
        base_prices = np.maximum(prices + softness * log_demand_ratio, 0)
        base_prices -= base_prices.min()
        prices = np.maximum(
            base_prices
            + min(_MOMENTUM, step / (step + 3)) * (base_prices - prev_base_prices),
            0,
        )
    return demand, lower_bound


def _compute_district_demand(
    problem: _TransportProblem, prices: np.ndarray, softness: float
) -> tuple[pd.DataFrame, float]:
    """Return each district's demand per ample station and the minimum total cost at ``prices``."""

    def compute_demand(
        district: int, stations: pd.DataFrame, distances: np.ndarray
    ) -> dict:
        bikes = stations["bikes"].to_numpy()
        costs = distances + prices
        min_costs = costs.min(axis=1)
        weights = np.exp((min_costs[:, None] - costs) / softness)
        demand = (bikes / weights.sum(axis=1)) @ weights
        return {
            "district": [district],
            "outlay": [bikes @ min_costs],
            "claims": [demand],
        }

    results = problem.each_district(
        compute_demand, "district int, outlay double, claims array<double>"
    )
    districts, district_costs, demands = zip(*sorted(results.collect()))
    return pd.DataFrame(np.array(demands), districts), sum(district_costs)


def _plan_districts(problem: _TransportProblem, claims: pd.DataFrame) -> DataFrame:
    """Solve each district's min-cost flow exactly within its capacity quotas.

    Each ample station's capacity is allocated in proportion to the district demand in ``claims``.
    """
    ample_ids, capacity = (
        problem.ample[name].to_numpy() for name in ("station_id", "bikes")
    )
    endpoint_cols = (
        ["sink_id", "source_id"]
        if problem.ample["is_sink"].all()
        else ["source_id", "sink_id"]
    )
    cumulative_demand = (claims.to_numpy() + 1e-300).cumsum(axis=0)
    # Use a different rounding offset per station so that ties do not all favour one district.
    offsets = np.random.default_rng(0).uniform(0.25, 0.75, len(ample_ids))
    allocations = np.diff(
        np.floor(cumulative_demand / cumulative_demand[-1] * capacity + offsets),
        axis=0,
        prepend=0,
    )
    quotas = dict(zip(claims.index, allocations.astype(np.int64)))

    def solve_district(
        district: int, stations: pd.DataFrame, distances: np.ndarray
    ) -> dict:
        has_quota = quotas[district] > 0
        cost = distances[:, has_quota].T
        flows = solve_min_cost_flow(
            cost, quotas[district][has_quota], stations["bikes"].to_numpy()
        )
        ample_idx, scarce_idx = flows.nonzero()
        return {
            endpoint_cols[0]: ample_ids[has_quota][ample_idx],
            endpoint_cols[1]: stations["station_id"].to_numpy()[scarce_idx],
            "bikes": flows[ample_idx, scarce_idx],
            "distance_km": cost[ample_idx, scarce_idx] / 100,
        }

    return checkpoint(problem.each_district(solve_district, _MOVE_SCHEMA))


def _get_remaining_imbalance(stations: DataFrame, moves: DataFrame) -> DataFrame:
    endpoints = moves.select(
        explode(array("sink_id", "source_id")).alias("station_id"), "bikes"
    )
    return (
        stations.join(
            endpoints.groupBy("station_id").agg(F.sum("bikes").alias("moved")),
            "station_id",
            "left",
        )
        .withColumn("bikes", col("bikes") - coalesce_zero("moved"))
        .where(col("bikes") > 0)
        .drop("moved")
    )
