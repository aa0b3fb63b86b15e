"""Test the graph jobs against pure Python reference implementations."""

import heapq
from collections import Counter, defaultdict
from itertools import chain

import pytest

from spokehouse.network import jobs, paths, zones
from spokehouse.sources.feeds import Sources
from spokehouse.statements import expand_dependencies, load_statement
from tests.brute_force import components
from tests.compare import (
    assert_matches_sql,
    collect_as_map,
    run_sql,
    collect_sorted_tuples,
)
from tests.feeds import make_feed_df, hire, make_station


def count_routes(source_dir):
    sql = expand_dependencies(
        "select start_station_id, end_station_id from one_way_hires"
    )
    return Counter(collect_sorted_tuples(run_sql(source_dir, sql)))


def compute_modularity(routes, zone_by_station):
    volumes, intra_zone_rides = Counter(), 0
    for (start, end), count in routes.items():
        volumes.update({zone_by_station[start]: count})
        volumes.update({zone_by_station[end]: count})
        intra_zone_rides += count * (zone_by_station[start] == zone_by_station[end])
    return intra_zone_rides / routes.total() - sum(
        (v / volumes.total()) ** 2 for v in volumes.values()
    )


def test_pagerank(spark, sample_dir):
    routes = count_routes(sample_dir)
    departures = Counter(start for start, _ in routes.elements())
    stations = sorted({station for route in routes for station in route})
    assert set(stations) - set(departures)
    scores = dict.fromkeys(stations, 1 / len(stations))
    for _ in range(20):
        dangling_mass = sum(
            score for station, score in scores.items() if station not in departures
        )
        contributions = dict.fromkeys(stations, dangling_mass / len(stations))
        for (start, end), count in routes.items():
            contributions[end] += scores[start] * count / departures[start]
        scores = {
            station: 0.15 / len(stations) + 0.85 * contributions[station]
            for station in stations
        }

    out_degree, in_degree = map(Counter, zip(*routes))
    assert collect_sorted_tuples(jobs.station_pagerank(spark, sample_dir)) == [
        (
            station,
            pytest.approx(score, rel=1e-10),
            out_degree[station],
            in_degree[station],
        )
        for station, score in scores.items()
    ]


def test_edge_weight_is_lower_median_ride_time(spark, dirty_dir):
    edges_df = paths.timed_links(Sources(spark, dirty_dir).hires)
    assert_matches_sql(edges_df, dirty_dir, load_statement("timed_links"))


def test_shortest_paths_from_busiest_station_match_dijkstra(spark, sample_dir):
    adjacency = defaultdict(list)
    departures = Counter()
    for start, end, rides, seconds in collect_sorted_tuples(
        run_sql(sample_dir, load_statement("timed_links"))
    ):
        adjacency[start].append((end, seconds))
        departures[start] += rides
    origin = max(departures, key=departures.get)
    shortest_paths, queue = {}, [(0, 0, origin)]
    while queue:
        total_seconds, hops, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (origin, node, total_seconds, hops)
            for neighbour, seconds in adjacency[node]:
                heapq.heappush(queue, (total_seconds + seconds, hops + 1, neighbour))
    assert collect_sorted_tuples(
        jobs.ride_time_shortest_paths(spark, sample_dir)
    ) == sorted(shortest_paths.values())


def test_shortest_paths_are_directed_and_break_ties_by_fewest_hops(spark):
    duration_by_route = {
        (1, 2): 10,
        (2, 3): 10,
        (1, 3): 20,
        (3, 4): 5,
        (1, 4): 26,
        (5, 1): 1,
        (4, 6): 86_401,
    }
    hires_df = make_feed_df(
        spark,
        [hire(1, route=route, duration=n) for route, n in duration_by_route.items()],
    )
    paths_df = paths.find_shortest_paths(paths.timed_links(hires_df), origin=1)
    assert collect_sorted_tuples(paths_df) == [
        (1, 1, 0, 0),
        (1, 2, 10, 1),
        (1, 3, 20, 1),
        (1, 4, 25, 2),
    ]


@pytest.mark.parametrize("feeds", ["sample_dir", "dirty_dir"])
def test_zones_are_connected_and_have_higher_modularity_than_quadrants(
    request, spark, feeds
):
    source_dir = request.getfixturevalue(feeds)
    routes = count_routes(source_dir)
    rows = collect_sorted_tuples(jobs.station_zones(spark, source_dir))
    zone_by_station = {station: zone for station, _, zone, _ in rows}
    quadrant_sql = """
        select id, (latitude > avg(latitude) over (), longitude > avg(longitude) over ())::varchar
        from cycle_stations where latitude + longitude is not null
    """
    quadrant_by_station = defaultdict(
        str, collect_sorted_tuples(run_sql(source_dir, quadrant_sql))
    )

    assert {row[0]: row[1] for row in rows} == Counter(chain(*routes.elements()))
    assert zone_by_station == components(
        zone_by_station,
        [(a, b) for a, b in routes if zone_by_station[a] == zone_by_station[b]],
    )
    assert [row[3] for row in rows] == pytest.approx(
        [compute_modularity(routes, zone_by_station)] * len(rows)
    )
    assert compute_modularity(routes, zone_by_station) > compute_modularity(
        routes, quadrant_by_station
    )


def test_zones_cluster_by_ride_volume_rather_than_location(spark):
    communities = [(1, 2, 3, 7), (4, 5, 6, 8)]
    routes = [
        (a, b) for community in communities for a in community for b in community
    ] * 3 + [(3, 4)]
    hires_df = make_feed_df(spark, [hire(1, route=route) for route in routes])
    stations_df = make_feed_df(
        spark,
        [make_station(station_id) for station_id in range(1, 8)],
        "cycle_stations",
    )
    expected = {
        station_id: community[0]
        for community in communities
        for station_id in community
    }
    assert (
        collect_as_map(
            zones.assign_station_zones(hires_df, stations_df), "station_id", "zone_id"
        )
        == expected
    )
