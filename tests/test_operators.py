"""Test the generic operators against brute-force reference implementations."""

import random
from datetime import timedelta
from itertools import combinations, permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse.operators.components import with_connected_component
from spokehouse.operators.histogram import compute_histogram
from spokehouse.operators.intervals import find_overlapping_pairs
from spokehouse.operators.kmeans import kmeans
from spokehouse.operators.lookup import BROADCAST_LIMIT_SETTING, materialize_lookup
from spokehouse.operators.nearest import find_k_nearest
from spokehouse.operators.similarity import (
    find_closest_matches,
    join_within_edit_distance,
)
from spokehouse.operators.timeline import HOT_KEY_ROWS_SETTING, Timeline
from spokehouse.operators.transport import solve_min_cost_flow
from tests.brute_force import components, edit_distance, great_circle_km
from tests.compare import collect_as_map, collect_sorted_tuples
from tests.feeds import parse_utc

TIMELINES = [Timeline("key", hot_keys) for hot_keys in ((), (1,), None)]


def timestamp_at_minute(minute):
    return parse_utc("1969-12-31 20:00") + timedelta(minutes=minute)


def test_lookup_size_is_measured_in_bytes(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 1_000)
    assert materialize_lookup(
        spark.createDataFrame([("short",), (None,)], "name string")
    ).is_small
    assert not materialize_lookup(
        spark.createDataFrame([("é" * 600,)], "name string")
    ).is_small


def test_hot_keys_are_listed_unless_count_exceeds_limit(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, 2)
    few_keys_df = spark.createDataFrame(
        [(1,)] * 3 + [(2,)] * 2 + [(None,)] * 3, "key long"
    )
    many_keys_df = spark.range(6_000).select((col("id") % 2_000).alias("key"))
    assert Timeline.fitted_to(few_keys_df, "key").busy_keys == (1,)
    assert Timeline.fitted_to(many_keys_df, "key").busy_keys is None


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("timeline", TIMELINES)
def test_time_bucketing_does_not_change_running_sum(spark, timeline, backward):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 1, 2]),
            timestamp_at_minute(rng.randrange(20) * 30),
            tiebreaker,
            rng.choice([None, 1, 5]),
        )
        for tiebreaker in range(120)
    ]
    expected = {}
    for key in (1, 2):
        total = None
        for _, _, tiebreaker, value in sorted(
            (row for row in rows if row[0] == key), reverse=backward
        ):
            expected[tiebreaker] = total
            total = total if value is None else (total or 0) + value
    df = spark.createDataFrame(rows, "key long, at timestamp, tie long, value long")
    running_sum_df = timeline.so_far(
        df, ["at", "tie"], F.sum, backward, total=col("value")
    )
    assert collect_as_map(running_sum_df, "tie", "total") == expected


@pytest.mark.parametrize("timeline", TIMELINES)
def test_overlapping_pairs(spark, timeline):
    rng = random.Random(2)
    intervals = []
    for interval_id in range(150):
        start = rng.randrange(200) * 10
        length = rng.choice([10, 10, 20, 600])
        intervals.append(
            (
                rng.choice([1, 1, 2]),
                interval_id,
                timestamp_at_minute(start),
                timestamp_at_minute(start + length),
            )
        )
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    df = spark.createDataFrame(
        intervals, "key long, id long, start timestamp, end timestamp"
    )
    assert collect_sorted_tuples(find_overlapping_pairs(df, timeline, "id")) == sorted(
        expected
    )


def test_open_ended_interval_overlaps_all_others(spark):
    intervals = [
        (1, n, timestamp_at_minute(n), timestamp_at_minute(n + 1))
        for n in range(1, 10_000)
    ]
    intervals.append((1, 0, timestamp_at_minute(0), parse_utc("9999-01-01")))
    df = spark.createDataFrame(
        intervals, "key long, id long, start timestamp, end timestamp"
    )
    pairs_df = find_overlapping_pairs(df, Timeline("key"), "id")
    assert collect_sorted_tuples(pairs_df, "id_a", "id_b") == [
        (0, n) for n in range(1, 10_000)
    ]


def test_fuzzy_join_matches_within_edit_distance_two(spark):
    # The strings and their typos are synthetic test data.
    rng = random.Random(3)
    alphabet = "abé🚲"

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    right = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(25)] * 2 + [90]
    }
    left = {add_typos(text) for text in sorted(right) for _ in range(8)}
    candidate_pairs = [
        (a, b) for a, b in product(left, right) if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (a, b, edits) for a, b in candidate_pairs if (edits := edit_distance(a, b)) <= 2
    ]
    input_dfs = [
        spark.createDataFrame([(text,) for text in side], ["text"])
        for side in (left, right)
    ]
    assert collect_sorted_tuples(join_within_edit_distance(*input_dfs, 2)) == sorted(
        expected
    )
    min_edits = {
        a: edits for a, _, edits in sorted(expected, key=lambda pair: -pair[2])
    }
    assert collect_sorted_tuples(find_closest_matches(*input_dfs, 2)) == sorted(
        p for p in expected if p[2] == min_edits[p[0]]
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
    ]
    edges += [(rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(50)] * 2
    nodes = range(-100, 510)
    labelled_df = with_connected_component(
        spark.range(nodes.start, nodes.stop),
        "id",
        spark.createDataFrame(edges, ["a", "b"]),
        "root",
    )
    assert collect_as_map(labelled_df, "id", "root") == components(nodes, edges)


@pytest.mark.parametrize("place_count", [2, 120])
def test_k_nearest_matches_brute_force_for_global_coordinates(spark, place_count):
    rng = random.Random(5)
    centres = [
        (51.5, 0.0, 0.001),
        (0.0, 180.0, 0.1),
        (89.0, 0.0, 0.9),
        (0.0, 0.0, 80.0),
    ]

    def generate_points(count):
        sampled_centres = enumerate(rng.choices(centres, k=count))
        return [
            (n, y + rng.uniform(-r, r), x + rng.uniform(-r, r))
            for n, (y, x, r) in sampled_centres
        ]

    points = generate_points(60)
    places = generate_points(place_count)
    points.append((99, *places[0][1:]))
    expected = []
    for point_id, *point_coords in points:
        ranked = sorted(
            (round(great_circle_km(point_coords, place_coords), 2), place_id)
            for place_id, *place_coords in places
        )
        expected += [
            (point_id, place_id, km, rank)
            for rank, (km, place_id) in enumerate(ranked[:3], 1)
        ]
    columns = ["id", "latitude", "longitude"]
    input_dfs = [spark.createDataFrame(side, columns) for side in (points, places)]
    assert collect_sorted_tuples(find_k_nearest(*input_dfs, k=3)) == sorted(expected)


def test_min_cost_flow_matches_brute_force_assignment_cost():
    rng = np.random.default_rng(6)
    for _ in range(150):
        supply, demand = (rng.integers(1, 3, rng.integers(1, 5)) for _ in range(2))
        cost = rng.integers(0, 9, (len(supply), len(demand)))
        unit_costs = cost.repeat(supply, axis=0).repeat(demand, axis=1)
        unit_costs = (
            unit_costs if len(unit_costs) <= len(unit_costs.T) else unit_costs.T
        ).tolist()
        assignments = permutations(range(len(unit_costs[0])), len(unit_costs))
        min_cost = min(
            sum(map(list.__getitem__, unit_costs, assignment))
            for assignment in assignments
        )

        flows = solve_min_cost_flow(cost, supply, demand)
        assert (flows >= 0).all() and flows.sum() == len(unit_costs)
        assert (flows.sum(axis=1) <= supply).all() and (
            flows.sum(axis=0) <= demand
        ).all()
        assert (flows * cost).sum() == min_cost


@pytest.mark.parametrize("distinct", [1, 3, 4, 6])
def test_kmeans_avoids_empty_clusters_when_possible(spark, distinct):
    vectors = [[1 / 3, 0.0]] * 40 + [[1 / 3, n / 7] for n in range(distinct)]
    poorly_seeded_rows = [(vector, [0, n % 2]) for n, vector in enumerate(vectors)]
    points_df = spark.createDataFrame(poorly_seeded_rows, ["vector", "splits"])
    assert len(set(collect_sorted_tuples(kmeans(points_df, 4), "cluster"))) == min(
        distinct, 4
    )


def test_kmeans_raises_when_not_converged(spark):
    points_df = spark.createDataFrame(
        [([n / 20], [int(n > 0)]) for n in range(20)], ["vector", "splits"]
    )
    with pytest.raises(RuntimeError, match="not converged"):
        kmeans(points_df, 2, max_passes=1)


def test_histogram_assigns_edges_to_upper_bin_and_pads_constant_column_range(spark):
    df = spark.createDataFrame(
        [(0.1, 7, None), (0.3, 7, None), (0.7, None, None)],
        "spread double, same long, none long",
    )
    assert collect_sorted_tuples(
        compute_histogram(df, df.columns, bins=3, decimals=1)
    ) == [
        ("same", 1, 6.5, pytest.approx(6.5 + 1 / 3), 0),
        ("same", 2, pytest.approx(6.5 + 1 / 3), pytest.approx(6.5 + 2 / 3), 2),
        ("same", 3, pytest.approx(6.5 + 2 / 3), 7.5, 0),
        ("spread", 1, 0.1, 0.3, 1),
        ("spread", 2, 0.3, 0.5, 1),
        ("spread", 3, 0.5, 0.7, 1),
    ]
