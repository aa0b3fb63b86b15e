"""Test the models against hand-computed expected results."""

from datetime import date

import pytest

from spokehouse.models.star import Models
from spokehouse.settings import Settings
from tests.compare import collect_as_map, collect_dicts, collect_sorted_tuples
from tests.feeds import NO_END, parse_utc, make_event, hire, make_station, write_feeds

SECONDS_PER_DAY = 86_400

REPRESENTATIVE_HIRES = [
    hire(1),
    hire(2, "2022-06-03 04:59"),
    hire(3, "2022-06-05 00:30"),
    hire(4, "2022-06-04 09:00", route=(1, 1)),
    hire(5, "2022-06-06 19:59", start_station_id=None),
    hire(6, "2022-06-06 22:00", bike_id=None),
    hire(7, **NO_END),
    hire(8, duration=0),
    hire(9, end_date=parse_utc("2022-06-06 07:59")),
    hire(
        10,
        route=(1, 99),
        end_station_name="Electrical Workshop Penton",
        duration=8 * SECONDS_PER_DAY,
    ),
    hire(11, duration=SECONDS_PER_DAY),
    hire(12, duration=SECONDS_PER_DAY + 1),
    hire(13, end_station_id=None),
    hire(14, end_station_id=None, end_station_name=None),
    hire(15, end_station_name=None),
    hire(16, duration=None),
]


@pytest.fixture(scope="module")
def models_of(spark, tmp_path_factory):
    def build_models(
        hires, settings=Settings(), stations=(make_station(1), make_station(2)), **feeds
    ):
        source_dir = tmp_path_factory.mktemp("feeds")
        write_feeds(source_dir, cycle_hire=hires, cycle_stations=stations, **feeds)
        return Models.of(spark, source_dir, settings)

    return build_models


@pytest.fixture(scope="module")
def models(models_of):
    return models_of(REPRESENTATIVE_HIRES)


def test_staging_flags_quality_issues_without_dropping_rows(models):
    staged_rows = collect_dicts(models.stg_cycle_hire)
    flags = [name for name, dtype in models.stg_cycle_hire.dtypes if dtype == "boolean"]

    def find_flags(value):
        return sorted(
            (row["rental_id"], f)
            for row in staged_rows
            for f in flags
            if row[f] is value
        )

    assert len(staged_rows) == len(REPRESENTATIVE_HIRES)
    assert find_flags(True) == [
        (5, "start_id_was_resolved"),
        (6, "is_unknown_bike"),
        (7, "is_incomplete_trip"),
        (8, "is_invalid_duration"),
        (9, "is_end_before_start"),
        (10, "is_maintenance_trip"),
        (12, "is_anomalous_duration"),
        (13, "is_missing_end_id"),
        (14, "is_ghost_end"),
    ]
    assert find_flags(None) == [
        (7, "is_anomalous_duration"),
        (7, "is_maintenance_trip"),
        (14, "is_maintenance_trip"),
        (15, "is_maintenance_trip"),
        (16, "is_anomalous_duration"),
    ]


def test_fact_rentals_keeps_and_segments_customer_trips(models):
    assert collect_as_map(models.fact_rentals, "rental_id", "trip_segment") == {
        2: "nightlife",
        3: "night",
        4: "leisure",
        5: "commute_pm",
        6: "daytime",
    } | dict.fromkeys([1, 11, 12, 13, 16], "commute_am")


def test_each_model_applies_its_own_hire_filter(models):
    assert collect_sorted_tuples(
        models.dim_station, "total_departures", "total_arrivals"
    ) == [(0, 10), (11, 0)]
    assert collect_sorted_tuples(models.dim_bike, "total_rentals") == [(10,)]
    utilisation_df = models.mart_bike_utilisation
    maintenance_df = models.mart_maintenance_trips
    assert collect_sorted_tuples(
        utilisation_df, "total_rentals", "has_workshop_record"
    ) == [(9, True)]
    assert collect_sorted_tuples(
        models.mart_station_demand.groupBy().sum("departures", "arrivals")
    ) == [(6, 6)]
    assert collect_sorted_tuples(
        maintenance_df, "workshop_name", "maintenance_duration_bucket"
    ) == [("Penton Workshop", "medium_term_7d+")]


def test_station_name_resolves_to_earliest_id_with_smallest_as_tiebreaker(models_of):
    id_history = [
        (7, "2020-01-01"),
        (5, "2020-01-01"),
        (3, "2021-01-01"),
        (None, "2019-01-01"),
    ]
    hires = [
        hire(n, start, start_station_id=station_id)
        for n, (station_id, start) in enumerate(id_history)
    ]
    hires.append(hire(4, start_station_id=None, start_station_name="alpha"))
    staged_df = models_of(hires).stg_cycle_hire
    assert collect_as_map(staged_df, "rental_id", "start_station_id") == {
        0: 7,
        1: 5,
        2: 3,
        3: 5,
        4: None,
    }


def test_settings_override_date_range_duration_cap_and_retirement_thresholds(models_of):
    settings = Settings(date(2020, 2, 28), date(2020, 3, 1), 3_600, 2, 1)
    durations_by_bike = {
        1: [60, 60],
        2: [60, 60, 60],
        3: [3_779],
        4: [3_780],
        5: [None],
    }
    hires = [
        hire(bike, bike_id=bike, duration=seconds)
        for bike, durations in durations_by_bike.items()
        for seconds in durations
    ]
    models = models_of(hires, settings)
    assert collect_sorted_tuples(models.dim_date, "date_id") == [
        (20200228,),
        (20200229,),
        (20200301,),
    ]
    columns = ("bike_id", "exceeds_retirement_threshold", "anomalous_trip_count")
    assert collect_sorted_tuples(models.dim_bike, *columns, "avg_rentals_per_day") == [
        (1, False, 0, None),
        (2, True, 0, None),
        (3, False, 1, None),
        (4, True, 1, None),
        (5, None, 0, None),
    ]


def test_high_risk_requires_exceeded_retirement_threshold_and_no_workshop_record(
    models_of,
):
    hires = [hire(n, bike_id=bike) for n, bike in enumerate([1, 1, 2, 2, 3])]
    hires.append(hire(9, bike_id=2, end_station_name="Workshop", duration=-1))
    mart_df = models_of(hires, Settings(retirement_rentals=1)).mart_bike_utilisation
    assert collect_as_map(mart_df, "bike_id", "is_high_risk_no_maintenance") == {
        1: True,
        2: False,
        3: False,
    }


def test_max_long_duration_does_not_overflow(models_of):
    models = models_of([hire(n, duration=2**63 - 1) for n in range(3)])
    assert collect_sorted_tuples(
        models.mart_bike_utilisation, "is_high_risk_no_maintenance"
    ) == [(True,)]
    assert collect_sorted_tuples(models.mart_monthly_trends, "avg_duration_min") == [
        (pytest.approx(2**63 / 60),)
    ]


def test_imbalance_of_exactly_ten_percent_is_not_structural(models_of):
    hires = [hire(n, route=(1, 2) if n < 11 else (2, 1)) for n in range(20)]
    hires.append(hire(20, route=(9, 2)))
    stations_df = models_of(
        hires, stations=[make_station(1), make_station(2), make_station(3)]
    ).dim_station
    assert collect_sorted_tuples(
        stations_df, "station_id", "is_structural_imbalance", "flow_role"
    ) == [
        (1, False, "source"),
        (2, True, "sink"),
        (3, False, "balanced"),
    ]


def test_arrivals_join_to_each_station_name_variant(models_of):
    hires = [hire(1), hire(2, start_station_name="ALPHA"), hire(3, route=(2, 1))]
    mart_df = models_of(hires).mart_station_demand.filter("station_id = 1")
    name_variants = collect_sorted_tuples(
        mart_df, "station_name", "departures", "arrivals"
    )
    assert name_variants == [("ALPHA", 1, 1), ("Alpha", 1, 1)]


def test_date_dimension_join_can_duplicate_rentals_or_split_months(models_of):
    events = [
        make_event("2023-01-15", "strike"),
        make_event("2023-01-15", "royal_event"),
    ]
    models = models_of(
        [hire(1, "2023-01-15"), hire(2, "2023-01-16")], external_events=events
    )
    columns = ("season", "total_rentals", "disruption_type", "prev_month_rentals")
    assert collect_sorted_tuples(models.mart_monthly_trends, *columns) == [
        (None, 1, None, 2),
        ("Winter", 2, "strike", None),
    ]


def test_duration_anomaly_requires_over_fifteen_percent_change_from_nonzero_baseline(
    models_of,
):
    duration_by_month = {1: 1, 2: 1_200, 4: 1_380, 5: 1_170}
    hires = [
        hire(m, f"2022-0{m}-01", duration=seconds)
        for m, seconds in duration_by_month.items()
    ]
    mart_df = models_of(hires).mart_monthly_trends
    assert collect_sorted_tuples(
        mart_df, "month", "mom_duration_change_pct", "duration_anomaly_flag"
    ) == [
        (1, None, None),
        (2, None, None),
        (4, 15.0, False),
        (5, -15.2, True),
    ]
