"""Test logistics plan constraints and sweep-line handling of tied timestamps."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from spokehouse.logistics import fleet, jobs, rebalancing, renewal, tours
from spokehouse.models.star import Models
from spokehouse.operators.transport import solve_min_cost_flow
from spokehouse.settings import Settings
from spokehouse.sources.feeds import Sources
from spokehouse.statements import expand_dependencies
from tests.brute_force import great_circle_km
from tests.compare import collect_dicts, run_sql, collect_sorted_tuples
from tests.feeds import parse_utc, make_feed_df, hire, make_station, write_feeds

IMBALANCED_STATIONS_SQL = """
    select station_id, net_outflow, latitude, longitude from dim_station
    where is_structural_imbalance and docks_count <> 0 and latitude + longitude is not null
"""


@pytest.fixture(scope="module")
def imbalanced(sample_dir):
    rows = collect_sorted_tuples(
        run_sql(sample_dir, expand_dependencies(IMBALANCED_STATIONS_SQL))
    )
    return {station_id: (net, position) for station_id, net, *position in rows}


def assert_plan_complete(plan, stations):
    bikes_moved = Counter()
    for sink, source, bikes, km in plan:
        assert bikes > 0 and stations[sink][0] < 0 < stations[source][0]
        assert km == round(great_circle_km(stations[sink][1], stations[source][1]), 2)
        bikes_moved.update({sink: bikes, source: bikes})
    assert len({row[:2] for row in plan}) == len(plan)
    assert all(
        bikes <= abs(stations[station_id][0])
        for station_id, bikes in bikes_moved.items()
    )
    net_outflows = np.array([net for net, _ in stations.values()])
    assert bikes_moved.total() / 2 == min(
        net_outflows[net_outflows > 0].sum(), -net_outflows[net_outflows < 0].sum()
    )


def assert_near_optimal_distance(plan, stations):
    assert_plan_complete(plan, stations)
    sinks, sources = (
        [station for station in stations.values() if sign * station[0] > 0]
        for sign in (-1, 1)
    )
    cost = np.array(
        [[round(100 * great_circle_km(a, b)) for _, b in sources] for _, a in sinks]
    )
    optimal_flows = solve_min_cost_flow(
        cost, *(np.array([abs(net) for net, _ in side]) for side in (sinks, sources))
    )
    assert (
        sum(bikes * round(100 * km) for *_, bikes, km in plan)
        <= 1.1 * (optimal_flows * cost).sum()
    )


def create_station_dimension_df(spark, stations):
    rows = [
        (station_id, net, *position, "source" if net > 0 else "sink", True, False)
        for station_id, (net, position) in stations.items()
    ]
    columns = ["station_id", "net_outflow", "latitude", "longitude", "flow_role"]
    return spark.createDataFrame(
        rows, [*columns, "is_structural_imbalance", "has_capacity_error"]
    )


def test_rebalancing_plan_is_within_ten_percent_of_optimal(
    spark, sample_dir, imbalanced
):
    assert_near_optimal_distance(
        collect_sorted_tuples(jobs.rebalancing_plan(spark, sample_dir)), imbalanced
    )


def test_rebalancing_plan_is_near_optimal_for_large_network(spark):
    rng = random.Random(1)
    network = {
        station_id: (
            rng.randint(1, 30) * (-1 if station_id % 5 < 3 else 1),
            [51 + rng.random() / 5, rng.random() / 3],
        )
        for station_id in range(2_200)
    }
    assert_near_optimal_distance(
        collect_sorted_tuples(
            rebalancing.rebalancing_plan(create_station_dimension_df(spark, network))
        ),
        network,
    )


@pytest.mark.parametrize(
    "network",
    [
        {1: (-5, [51.0, 0.0]), 2: (9, [51.1, 0.0])},
        {n: (1 if n % 2 else -1, [51.0 + n // 8, 0.0]) for n in range(16)},
        {n: (3 if n % 2 else -3, [51.0, n / 100]) for n in range(12)},
    ],
    ids=["one pair", "shared positions", "ties along a line"],
)
def test_rebalancing_plan_is_near_optimal_for_degenerate_network(spark, network):
    assert_near_optimal_distance(
        collect_sorted_tuples(
            rebalancing.rebalancing_plan(create_station_dimension_df(spark, network))
        ),
        network,
    )


def test_rebalancing_plan_raises_when_optimality_gap_exceeds_tolerance(
    spark, imbalanced, monkeypatch
):
    monkeypatch.setattr(rebalancing, "_ATTEMPTS", [(1, 1, 1)])
    with pytest.raises(RuntimeError, match="within 10.0%"):
        rebalancing.rebalancing_plan(create_station_dimension_df(spark, imbalanced))


def test_tours_respect_capacity_stop_and_distance_limits(spark, sample_dir):
    policy = tours.VanPolicy(
        van_capacity=8, stops_per_tour=3, km_per_tour=6, reserve_share=0.4
    )
    sql = "select id, docks_count, latitude, longitude from cycle_stations"
    stations = collect_sorted_tuples(run_sql(sample_dir, sql))
    docks = {station_id: count for station_id, count, *_ in stations}
    positions = {station_id: position for station_id, _, *position in stations}
    stops_by_tour = defaultdict(list)
    for stop in collect_dicts(
        jobs.van_tour_plan(spark, sample_dir, policy).orderBy("stop")
    ):
        stops_by_tour[stop["day"], stop["peak"], stop["tour"]].append(stop)

    assert max(map(len, stops_by_tour.values())) == policy.stops_per_tour
    for stops in stops_by_tour.values():
        load = stops[0]["van_load"] - stops[0]["picked_up"] + stops[0]["dropped_off"]
        prev_position = positions[stops[0]["station_id"]]
        assert 0 <= load <= policy.van_capacity
        legs = pairwise(positions[stop["station_id"]] for stop in stops)
        assert sum(great_circle_km(*leg) for leg in legs) <= policy.km_per_tour
        for stop_number, stop in enumerate(stops, 1):
            load_delta = stop["picked_up"] - stop["dropped_off"]
            stop_position = positions[stop["station_id"]]
            assert (
                stop["stop"] == stop_number
                and 0 < abs(load_delta) <= docks[stop["station_id"]]
            )
            assert 0 <= load + load_delta == stop["van_load"] <= policy.van_capacity
            assert stop["leg_km"] == round(
                great_circle_km(prev_position, stop_position), 2
            )
            load = load + load_delta
            prev_position = stop_position


def test_tour_rebalances_both_commute_stations_using_forecast_from_prior_weeks(spark):
    mondays = [date(2022, 5, 9) + timedelta(weeks=week) for week in range(5)]
    commutes = [("08:00", (1, 2)), ("17:00", (2, 1))] * 12
    hires = [
        hire(0, f"{day} {time}", route) for day in mondays for time, route in commutes
    ]
    stations_df = make_feed_df(
        spark, [make_station(1), make_station(2), make_station(3)], "cycle_stations"
    )
    stops_df = tours.plan_tours(
        tours.compute_shift_flows(make_feed_df(spark, hires)), stations_df
    )
    assert collect_sorted_tuples(
        stops_df.filter("day = '2022-06-06' and peak = 'morning'")
    ) == [
        (date(2022, 6, 6), "morning", 1, 1, 1, 0, 6, 0, 0.0),
        (date(2022, 6, 6), "morning", 1, 2, 2, 6, 0, 6, 1.11),
    ]


def test_requests_exceeding_van_capacity_are_split_across_tours(spark):
    peak_flows = [(1, 0, -60), (2, 0, 60)]
    flows_df = spark.createDataFrame(peak_flows, ["station_id", "shift", "net_inflow"])
    stations_df = make_feed_df(
        spark, [make_station(n, docks_count=100) for n in (1, 2)], "cycle_stations"
    )
    stops_df = tours.plan_tours(flows_df, stations_df, tours.VanPolicy(km_per_tour=0.5))
    assert collect_sorted_tuples(
        stops_df.groupBy("station_id").sum("picked_up", "dropped_off")
    ) == [
        (1, 0, 60),
        (2, 60, 0),
    ]
    assert collect_sorted_tuples(stops_df, "tour", "stop") == [
        (tour, 1) for tour in range(1, 7)
    ]


def test_service_requests_use_only_open_stations_and_past_flows(spark):
    stations = [
        make_station(1, install_date=date(1970, 1, 3)),
        make_station(2, removal_date=date(1970, 1, 2)),
        make_station(3, installed=False),
        make_station(4, docks_count=0),
    ]

    def collect_requests(last_inflow):
        rows = [
            (n, shift, 6 if shift < 6 else last_inflow)
            for n in range(5)
            for shift in range(7)
        ]
        flows_df = spark.createDataFrame(rows, ["station_id", "shift", "net_inflow"])
        return collect_sorted_tuples(
            tours.compute_service_requests(
                flows_df, make_feed_df(spark, stations, "cycle_stations")
            )
        )

    assert collect_requests(last_inflow=0) == [(1, 2, 6), (5, 1, 6), (6, 1, 6)]
    assert collect_requests(last_inflow=-50) == [
        (1, 2, 6),
        (5, 1, 6),
        (6, 1, 6),
        (7, 1, -20),
    ]


def test_tours_reduce_empty_or_full_stations_tenfold(spark, sample_dir):
    sql = """
        select id, docks_count from cycle_stations
        where installed and docks_count > 0 and latitude + longitude is not null
            and removal_date is null and coalesce(install_date < '2015-01-01', true)
    """
    docks = dict(collect_sorted_tuples(run_sql(sample_dir, sql)))
    flows = collect_sorted_tuples(
        tours.compute_shift_flows(Sources(spark, sample_dir).hires)
    )
    rider_events = [
        (shift, "riders", station_id, inflow) for station_id, shift, inflow in flows
    ]
    crew_events = [
        (
            2 * (day - date(1970, 1, 1)).days + (peak == "evening"),
            "crew",
            station_id,
            dropped_off - picked_up,
        )
        for day, peak, _, _, station_id, picked_up, dropped_off, *_ in collect_sorted_tuples(
            jobs.van_tour_plan(spark, sample_dir)
        )
    ]

    def count_empty_or_full_shifts(events):
        stock = {station_id: count // 2 for station_id, count in docks.items()}
        failures = 0
        for _, event_type, station_id, delta in sorted(
            event for event in events if event[2] in docks
        ):
            stock[station_id] = min(
                max(stock[station_id] + delta, 0), docks[station_id]
            )
            failures += event_type == "riders" and stock[station_id] in (
                0,
                docks[station_id],
            )
        return failures

    assert (
        count_empty_or_full_shifts(rider_events + crew_events)
        < count_empty_or_full_shifts(rider_events) / 10
    )


def test_renewal_uses_recent_usage_rate_and_accounts_for_new_bikes(spark, tmp_path):
    hires = [
        hire(1, "2020-01-01", bike_id=1),
        hire(2, "2020-02-15", bike_id=1),
        hire(3, "2020-01-01", bike_id=2),
        hire(4, "2022-06-10", bike_id=2),
        hire(5, "2022-06-01", bike_id=3, duration=4 * 3_600),
    ]
    models = Models.of(spark, write_feeds(tmp_path, cycle_hire=hires))
    settings = Settings(retirement_rentals=5, retirement_hours=10)
    schedule_df = renewal.retirement_schedule(
        models.dim_bike, models.flagged_hires, settings
    )
    assert collect_sorted_tuples(
        schedule_df, "bike_id", "days_left", "first_limit"
    ) == [
        (2, 3 * 365, "rentals"),
        (3, 15, "hours"),
    ]
    assert collect_sorted_tuples(renewal.fleet_survival(models.dim_bike)) == [
        (0, 3, 0, 1.0),
        (30, 2, 1, 0.5),
        (870, 1, 0, 0.5),
    ]


def test_peak_in_use_counts_hires_spanning_midnight(spark):
    hires = [
        hire(1, "2022-06-05 23:55"),
        hire(1, "2022-06-05 23:55"),
        hire(2, "2022-06-05 23:56"),
        hire(3, "2022-06-05 23:50"),
        hire(4, "2022-06-06 00:05"),
        hire(5, "2022-06-06 23:59", duration=86_400),
        hire(6, "2022-06-06 00:00", duration=86_401),
    ]
    assert collect_sorted_tuples(fleet.peak_in_use(make_feed_df(spark, hires))) == [
        (date(2022, 6, 5), 3, 3, parse_utc("2022-06-05 23:56")),
        (date(2022, 6, 6), 2, 2, parse_utc("2022-06-06 00:00")),
    ]
