"""Test fuzzy name matching against brute force, and repairs against hand-computed results."""

from collections import Counter, defaultdict

from spokehouse.repair import jobs, station_ids, station_names
from spokehouse.statements import load_statement
from tests.brute_force import edit_distance
from tests.compare import run_sql, collect_sorted_tuples
from tests.feeds import make_feed_df, hire, make_station


def test_unknown_names_match_closest_known_name_by_edit_distance(spark, sample_dir):
    name_counts = Counter()
    ids_by_name = defaultdict(set)
    for station_id, name in collect_sorted_tuples(
        run_sql(sample_dir, load_statement("station_mentions"))
    ):
        if name is not None:
            name_counts[name] += 1
            ids_by_name[name] |= {station_id} - {None}
    expected = []
    for name in sorted(name for name in name_counts if not ids_by_name[name]):
        candidates = (
            other
            for other in ids_by_name
            if ids_by_name[other] and abs(len(other) - len(name)) <= 2
        )
        distances = (
            (edit_distance(name.lower(), other.lower()), other) for other in candidates
        )
        min_distance, best_name = min(distances, default=(3, None))
        match = (
            (best_name, min(ids_by_name[best_name]), min_distance)
            if min_distance <= 2
            else (None, None, None)
        )
        expected.append((name, name_counts[name], *match))
    assert (
        collect_sorted_tuples(jobs.match_unknown_station_names(spark, sample_dir))
        == expected
    )


def test_long_and_empty_names_are_matched_on_full_string(spark):
    # These names and their misspellings are synthetic test data.
    long_prefix = "Quay " * 400
    ids_by_name = {"ab": 4, "AC": 5, long_prefix + "North": 6}
    unknown_names = ["", "X" + long_prefix.upper() + "Nort", long_prefix + "Other"]
    names = [*ids_by_name, *unknown_names]
    hires = [
        hire(1, end_station_name=name, end_station_id=ids_by_name.get(name))
        for name in names
    ]
    matches_df = station_names.match_unknown_names(make_feed_df(spark, hires))
    assert collect_sorted_tuples(
        matches_df, "station_name", "matched_id", "distance"
    ) == sorted(zip(unknown_names, [5, 6, None], [2, 2, None]))


def test_end_station_name_resolves_to_id_as_of_hire_time(spark):
    id_history = [(8, "2020-01-01"), (7, "2021-01-01"), (6, "2021-01-01")]
    hires = [
        hire(0, start, end_station_id=station_id) for station_id, start in id_history
    ]
    start_dates = ["2019-12-31", "2020-12-31 23:59", "2021-01-01"]
    hires += [
        hire(n, start, end_station_id=None) for n, start in enumerate(start_dates, 1)
    ]
    hires.append(hire(4, end_station_id=None, end_station_name="beta"))
    stations_df = make_feed_df(
        spark, [make_station(2), make_station(9, name="Beta")], "cycle_stations"
    )
    resolved_df = station_ids.resolve_end_station_ids(
        make_feed_df(spark, hires), stations_df
    )
    assert collect_sorted_tuples(
        resolved_df, "rental_id", "resolved_end_id", "method"
    ) == [
        (1, 2, "snapshot"),
        (2, 8, "history"),
        (3, 6, "history"),
        (4, None, "unresolved"),
    ]
