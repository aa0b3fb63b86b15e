"""Test reports and models on small datasets against hand-computed results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from spokehouse.logistics import outages
from spokehouse.models import monthly, routes
from spokehouse.models.star import Models
from spokehouse.reports import demand, fleet, jobs, nightlife, seasonality, stations
from spokehouse.timeseries import rhythm
from tests.compare import collect_as_map, collect_dicts, collect_sorted_tuples
from tests.feeds import (
    parse_utc,
    make_event,
    make_feed_df,
    hire,
    make_dock_reading,
    make_station,
    write_feeds,
)


@pytest.fixture
def models_of(spark, tmp_path):
    return lambda **feeds: Models.of(spark, write_feeds(tmp_path, **feeds))


@pytest.fixture(scope="module")
def weekend(spark, tmp_path_factory):
    """Build models from six rentals on Friday 3 to Monday 6 June 2022 and one in January 2022."""
    feeds = write_feeds(
        tmp_path_factory.mktemp("weekend"),
        cycle_hire=[
            hire(1, "2022-06-03 00:10", (1, 2), duration=300),
            hire(2, "2022-06-03 00:20", (1, 2), duration=606),
            hire(3, "2022-06-04 02:00", (1, 1), duration=1_200, bike_id=11),
            hire(4, "2022-06-04 04:59", (3, 1), duration=120),
            hire(5, "2022-06-05 12:00", (2, 2), duration=3_600),
            hire(6, "2022-06-06 08:00", (2, 1), duration=480, bike_id=None),
            hire(7, "2022-01-08 12:00", (2, 2), duration=1_800),
        ],
        cycle_stations=[
            make_station(1),
            make_station(2, docks_count=30),
            make_station(3, latitude=None),
        ],
        uk_bank_holidays=[{"holiday_date": date(2022, 6, 3)}],
        external_events=[make_event("2022-01-08", "")],
    )
    return (
        Models.of(spark, feeds).pin_stations("fact_rentals").pin("mart_monthly_trends")
    )


def to_ordered_tuples(df, *columns):
    return [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]


def test_holidays_and_station_flags(weekend, models_of):
    assert collect_sorted_tuples(
        weekend.dim_date.filter("is_uk_bank_holiday"), "date_id"
    ) == [(20220603,)]
    closed_fields = dict(
        installed=False, install_date=date(2015, 1, 1), removal_date=date(2020, 1, 1)
    )
    station_rows = [
        make_station(1),
        make_station(2, docks_count=0, **closed_fields),
        make_station(3, docks_count=None, installed=None),
    ]
    assert [
        row[-4:]
        for row in collect_sorted_tuples(
            models_of(cycle_stations=station_rows).stg_stations
        )
    ] == [
        (False, True, False, False),
        (True, False, True, True),
        (None, True, False, None),
    ]


def test_segment_share_and_duration(weekend):
    assert collect_sorted_tuples(demand.segment_share(weekend.fact_rentals)) == [
        (1, "nightlife", 4, 57.1),
        (2, "leisure", 2, 28.6),
        (3, "commute_am", 1, 14.3),
    ]
    overall_mean = pytest.approx(62.3 / 3)
    assert collect_sorted_tuples(demand.duration_by_segment(weekend.fact_rentals)) == [
        (1, "leisure", 45.0, 2, overall_mean),
        (2, "nightlife", 9.3, 4, overall_mean),
        (3, "commute_am", 8.0, 1, overall_mean),
    ]


def test_nightlife_mart_and_reports(weekend):
    assert [
        row[:-1] for row in collect_sorted_tuples(weekend.mart_nightlife_demand)
    ] == [
        (1, "Alpha", 0, 6, "Friday Night", "Summer", 2, 7.6, 0, 50.01, 0.0, 20),
        (1, "Alpha", 2, 7, "Saturday Night", "Summer", 1, 20.0, 1, 50.01, 0.0, 20),
        (3, "Gamma", 4, 7, "Saturday Night", "Summer", 1, 2.0, 0, None, 0.0, 20),
    ]
    alpha = (1, "Alpha", 50.01, 0.0, 3, 13.8)
    gamma = (2, "Gamma", None, 0.0, 1, 2.0)
    assert collect_sorted_tuples(
        nightlife.top_nightlife_stations(weekend.mart_nightlife_demand)
    ) == [alpha, gamma]
    assert collect_sorted_tuples(
        nightlife.nightlife_hotspots(weekend.mart_nightlife_demand)
    ) == [(*alpha, 26.0)]
    assert collect_sorted_tuples(nightlife.nightlife_routes(weekend.fact_rentals)) == [
        ("Alpha", "Beta", 2, 7.6),
        ("Gamma", "Alpha", 1, 2.0),
    ]
    assert collect_sorted_tuples(
        nightlife.midnight_by_weekday(weekend.fact_rentals)
    ) == [
        ("Friday", 6, 2, 0, 7.6),
        ("Monday", 2, 0, 0, None),
        ("Saturday", 7, 0, 1, 11.0),
        ("Sunday", 1, 0, 0, None),
    ]


def test_monthly_and_annual_aggregates(weekend):
    january = parse_utc("2022-01-01")
    june = parse_utc("2022-06-01")
    mart_df = weekend.mart_monthly_trends
    assert collect_sorted_tuples(
        monthly.monthly_active_counts(weekend.fact_rentals)
    ) == [
        (january, "Winter", 1, 1, 1),
        (june, "Summer", 3, 2, 2),
    ]
    assert collect_sorted_tuples(seasonality.monthly_feed(mart_df)) == [
        (1, "2022-01", 1, 30.0, True, "", None, None),
        (2, "2022-06", 6, 17.5, False, None, True, 500.0),
    ]
    assert collect_sorted_tuples(
        seasonality.flagged_months(mart_df), "flag", "month_start", "label"
    ) == [
        ("disrupted", january, "Disruption"),
        ("duration_anomaly", june, None),
    ]
    three_years_df = mart_df.withColumn("year", explode(lit([2023, 2021, 2022])))
    assert to_ordered_tuples(seasonality.annual_kpis(three_years_df)) == [
        (n, 7, 23.8, 3) for n in (2021, 2022, 2023)
    ]


def test_flows_and_routes_include_station_attributes(weekend):
    mart_df = weekend.mart_station_demand
    assert set(
        collect_sorted_tuples(
            mart_df, "station_id", "flow_role", "latitude", "docks_count"
        )
    ) == {
        (1, "balanced", 50.01, 20),
        (2, "sink", 50.02, 30),
        (3, "source", None, 20),
    }
    assert to_ordered_tuples(
        stations.station_flow_profile(mart_df, ["Gamma", "Alpha"])
    ) == [
        ("Alpha", 0, "Weekday", 2),
        ("Alpha", 8, "Weekday", -1),
        ("Alpha", 4, "Weekend", -1),
        ("Gamma", 4, "Weekend", 1),
    ]
    columns = (
        "start_station_id",
        "median_duration_min",
        "start_lat",
        "end_lat",
        "straight_line_km",
    )
    assert collect_sorted_tuples(weekend.mart_route_volume, *columns) == [
        (1, 5.0, 50.01, 50.02, 1.11),
        (2, 8.0, 50.02, 50.01, 1.11),
        (3, 2.0, None, 50.01, None),
    ]


def test_round_trips(spark, weekend):
    assert collect_sorted_tuples(jobs.leisure_circuits(spark, weekend)) == [
        (1, 2, "Alpha", 50.01, 0.0, 3, 1, 33.3, 33.3, 0, 1, 1, 0, 20.0, 20.0),
        (2, 1, "Beta", 50.02, 0.0, 3, 2, 66.7, 66.7, 2, 2, 1, 1, 45.0, 30.0),
    ]


def test_sigma_bands_require_six_rows_and_use_twelve_row_window(spark, weekend):
    counts = [10, 10, 10, 10, 10, 16, 10, 10, 10, 10, 10, 16, 22]
    rows = [
        (parse_utc("2020-01-01") + timedelta(days=31 * n), count)
        for n, count in enumerate(counts)
    ]
    monthly_df = spark.createDataFrame(rows, ["month_start", "total_rentals"])
    monthly_df = monthly_df.unionByName(
        weekend.mart_monthly_trends.limit(0), allowMissingColumns=True
    )
    bands = [
        row[-4:]
        for row in collect_sorted_tuples(seasonality.rolling_sigma_bands(monthly_df))
    ]
    assert bands[4] == (None,) * 4
    assert bands[5] == pytest.approx((11, 2.449490, 18.348469, 3.651531))
    assert (bands[11][0], bands[12][0]) == (11, 12)


def test_station_ranking_handles_tie_at_cutoff_and_duplicate_or_null_names(models_of):
    net_flows = {
        1: -20_000,
        2: 8_000,
        **dict.fromkeys(range(3, 15), 3),
        15: 2,
        16: -2,
        17: 1,
        18: 1,
    }
    hires = [
        hire(0, route=(n, 99) if net_flow > 0 else (99, n))
        for n, net_flow in net_flows.items()
        for _ in range(abs(net_flow))
    ]
    overrides = {
        2: dict(name=None),
        17: dict(name="Alpha"),
        18: dict(name=None),
        19: dict(longitude=None),
    }
    station_rows = [make_station(n, **overrides.get(n, {})) for n in range(1, 20)]
    dim_station_df = (
        models_of(cycle_hire=hires, cycle_stations=station_rows)
        .pin_stations()
        .dim_station
    )

    priorities = collect_sorted_tuples(stations.redistribution_priority(dim_station_df))
    assert priorities[0] == (
        1,
        1,
        "Alpha",
        0,
        20_000,
        -20_000,
        -100.0,
        "sink",
        20,
        "Empty daily (bikes pile up)",
    )
    assert [row[:2] for row in priorities[14:]] == [
        (15, 15),
        (16, 16),
        (17, 17),
        (18, 18),
    ]
    assert collect_sorted_tuples(stations.top_imbalanced_stations(dim_station_df))[-1][
        :2
    ] == (15, 15)
    markers_df = stations.highlight_stations(stations.station_feed(dim_station_df))
    assert collect_as_map(markers_df, "station_id", "is_top") == {
        n: n != 16 for n in range(1, 19)
    }
    assert collect_sorted_tuples(markers_df, "station_id", "radius")[:3] == [
        (1, 22.0),
        (2, 10.0),
        (3, 5.0),
    ]


def test_risk_tiers_at_rental_count_and_hours_thresholds(models_of):
    mart_df = models_of(
        cycle_hire=[
            *[hire(1, bike_id=1, duration=60)] * 5_000,
            *[hire(2, bike_id=2, duration=60)] * 5_001,
            hire(3, bike_id=3, duration=2_000 * 3_600 + 179),
            hire(4, bike_id=4, duration=2_000 * 3_600 + 180),
            hire(5, bike_id=4, end_station_name="Penton Workshop"),
        ]
    ).mart_bike_utilisation
    assert collect_sorted_tuples(
        fleet.bike_risk_feed(mart_df), "bike_id", "total_hours_ridden", "risk_tier"
    ) == [
        (1, 83.3, "Safe"),
        (2, 83.4, "High Risk"),
        (3, 2_000.0, "Safe"),
        (4, 2_000.1, "Over Threshold"),
    ]
    assert collect_sorted_tuples(fleet.fleet_risk_totals(mart_df)) == [(4, 2, 1)]
    assert collect_sorted_tuples(fleet.top_bikes(mart_df, 3), "rank", "bike_id") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]


def test_maintenance_summary_and_crosstab(models_of):
    workshop_stays = [
        ("penton", 1),
        ("penton", 25),
        ("penton", 168),
        ("clapham", 24),
        ("clapham", 721),
    ]
    hires = [
        hire(1, duration=hours * 3_600, end_station_name=f"{name} workshop")
        for name, hours in workshop_stays
    ]
    mart_df = models_of(cycle_hire=hires).mart_maintenance_trips
    assert to_ordered_tuples(fleet.maintenance_summary(mart_df)) == [
        ("Clapham Workshop", "long_term_30d+", 1, 721.0, 30.0, 1),
        ("Clapham Workshop", "same_day", 1, 24.0, 1.0, 2),
        ("Penton Workshop", "short_term_1d+", 2, 96.5, 7.0, 1),
        ("Penton Workshop", "same_day", 1, 1.0, 0.0, 2),
    ]
    assert collect_sorted_tuples(fleet.maintenance_crosstab(mart_df)) == [
        ("Clapham Workshop", 1, 0, 0, 1),
        ("Penton Workshop", 1, 2, 0, 0),
    ]


def test_route_median_is_exact_for_fifty_thousand_trips(weekend):
    # Durations are n**2 / 100 for n from 1 to 50,000, so rank 25,000 is 6,250,000 minutes.
    rental_df = weekend.fact_rentals.filter("rental_id = 1")
    replicated_df = rental_df.withColumn("n", explode(sequence(lit(1), lit(50_000))))
    stats_df = routes.route_stats(
        replicated_df.withColumn("duration_min", F.pow("n", 2) / 100)
    )
    assert collect_sorted_tuples(stats_df, "trip_count", "median_duration_min") == [
        (50_000, 6_250_000.0)
    ]


def test_station_opening_cannibalises_part_of_neighbour_demand(spark, models_of):
    install_date = date(2022, 4, 2)
    departures_by_day = {"2022-01-01": {2: 10, 3: 4}, "2022-07-01": {1: 8, 2: 12, 3: 6}}
    models = models_of(
        cycle_hire=[
            hire(1, day, (n, 9))
            for day in departures_by_day
            for n in departures_by_day[day]
            for _ in range(departures_by_day[day][n])
        ],
        cycle_stations=[
            make_station(1, install_date=install_date),
            make_station(2),
            make_station(3, removal_date=date(2022, 6, 30)),
        ],
    )
    assert collect_sorted_tuples(jobs.station_opening_effect(spark, models)) == [
        (1, install_date, 1, 0, 8, 10, 12, 4, 6, 8.0, 3.0, 5.0, 37.5)
    ]


def test_outages_span_week_boundaries_and_end_when_readings_stop(spark):
    readings = [
        make_dock_reading(1, "2022-06-08 20:00", 0, 9),
        make_dock_reading(2, "2022-06-09 02:00", 0, 9),
        make_dock_reading(3, "2022-06-09 03:00", -1, 9),
        make_dock_reading(4, "2022-06-09 08:01", 0, 9),
        make_dock_reading(6, "2022-06-09 09:00", 0, 0),
        make_dock_reading(5, "2022-06-09 09:00", 4, 5),
        make_dock_reading(7, "2022-06-09 10:00", 4, 5),
    ]
    hires = [
        *(
            hire(1, start)
            for start in ("2022-06-01 20:00", "2022-05-12 07:59", "2022-06-02 08:00")
        ),
        hire(2, "2022-06-02 01:00", (2, 1)),
        hire(3, "2022-05-26 09:30", (1, 1)),
        hire(4, "2022-05-05 09:30"),
    ]
    periods_df = outages.find_outage_periods(
        make_feed_df(spark, readings * 2, "dock_readings")
    )
    assert collect_sorted_tuples(
        outages.estimate_lost_demand(periods_df, make_feed_df(spark, hires))
    ) == [
        (
            1,
            parse_utc("2022-06-08 20:00"),
            parse_utc("2022-06-09 08:00"),
            "empty",
            2,
            0.5,
        ),
        (
            1,
            parse_utc("2022-06-09 08:01"),
            parse_utc("2022-06-09 09:00"),
            "empty",
            1,
            0.0,
        ),
        (
            1,
            parse_utc("2022-06-09 09:00"),
            parse_utc("2022-06-09 10:00"),
            "out_of_service",
            1,
            0.5,
        ),
    ]


def test_lockdown_ends_at_easing_event_and_expires_only_if_open_ended(spark):
    daily_hires_df = spark.createDataFrame(
        [(date(2020, 1, 1), 5), (date(2022, 1, 1), 5)], ["day", "hires"]
    )
    transitions = {
        "2020-03-01": "lockdown",
        "2021-03-01": "lockdown_ease",
        "2021-06-01": "lockdown",
    }
    events_df = make_feed_df(
        spark,
        [make_event(*transition) for transition in transitions.items()],
        "external_events",
    )
    seasonality_df = rhythm.fit_network_seasonality(
        daily_hires_df,
        make_feed_df(spark, [], "uk_bank_holidays"),
        events_df,
        open_lockdown_days=9,
    )
    assert seasonality_df.filter(col("kind") == rhythm.LOCKED_DOWN).count() == 365 + 10
