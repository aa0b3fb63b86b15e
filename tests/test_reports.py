"""Test options, secondary outputs, exports and approximations not covered by the SQL comparison."""

import json
import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from spokehouse.models.star import Models
from spokehouse.reports import activity, cube, demand, fleet, jobs
from spokehouse.sources.feeds import Sources
from spokehouse.sources.outbox import Outbox
from spokehouse.statements import expand_dependencies, load_statement
from tests.compare import (
    assert_matches_sql,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.feeds import hire, write_feeds

SECONDARY_OUTPUTS = {
    jobs.demand_patterns_study: ["segment_share"],
    jobs.station_flow_study: ["top_imbalanced_stations", "station_flow_profile"],
    jobs.seasonality_study: ["flagged_months", "annual_kpis"],
    jobs.nightlife_study: ["midnight_by_weekday", "duration_by_segment"],
    jobs.bike_utilisation_study: [
        "usage_histogram",
        "top_bikes",
        "maintenance_summary",
        "maintenance_crosstab",
    ],
}


@pytest.mark.parametrize("study", SECONDARY_OUTPUTS)
def test_study_writes_all_secondary_outputs(spark, dirty_dir, tmp_path, study):
    study(spark, dirty_dir, str(tmp_path))
    for name in SECONDARY_OUTPUTS[study]:
        stored_df = spark.read.parquet(f"{tmp_path}/studies/{name}")
        assert_matches_sql(stored_df, dirty_dir, load_statement(name))


def test_export_overwrites_previous_output_with_complete_ordered_records(
    spark, dirty_dir, tmp_path
):
    jobs.dashboard_export(
        spark, write_feeds(tmp_path, cycle_hire=[hire(1)]), str(tmp_path)
    )
    jobs.dashboard_export(spark, dirty_dir, str(tmp_path))
    reference_queries = {
        "demand": "select * from hourly_demand order by hour_of_day, day_type",
        "monthly": "select * exclude (position) from monthly_feed order by position",
        "nightlife_dow": "select day_name, dow_num, midnight_rentals from midnight_by_weekday "
        "order by dow_num",
        "nightlife_stations": "select * exclude (rank, radius) from nightlife_hotspots "
        "order by rank",
    }
    for feed, sql in reference_queries.items():
        files = sorted((tmp_path / "dashboard" / feed).rglob("*.json"))
        records = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert records == collect_dicts(run_sql(dirty_dir, expand_dependencies(sql)))


def test_edge_case_strings_round_trip_through_json(spark, tmp_path):
    rows = [("",), (None,), ('a "b"\\\r\nc ',), ("Ñandú 🚲",)]
    names_df = spark.createDataFrame(rows, "name string")
    assert set(
        collect_sorted_tuples(
            Outbox(spark, str(tmp_path), "json").publish("names", names_df)
        )
    ) == set(rows)


def test_day_type_filter_zero_fills_excluded_type(spark):
    mart_df = spark.createDataFrame(
        [(8, "Weekday", 5), (8, "Weekday", 2), (9, "Weekend", 1)],
        "hour_of_day long, day_type string, departures long",
    )
    assert collect_sorted_tuples(
        demand.pivot_hourly_demand(demand.hourly_demand(mart_df))
    ) == [(8, 7, None), (9, None, 1)]
    assert collect_sorted_tuples(
        demand.pivot_hourly_demand(demand.hourly_demand(mart_df, "Weekday"))
    ) == [(8, 7, 0)]
    with pytest.raises(ValueError):
        demand.hourly_demand(mart_df, "Holiday")


def test_flow_profile_filters_by_station_names(spark, dirty_dir):
    profile_df = jobs.station_flow_profile(spark, dirty_dir, ["Gamma", "Nowhere"])
    assert set(collect_sorted_tuples(profile_df, "station_name")) == {("Gamma",)}


@pytest.mark.parametrize(
    ("view", "page"),
    [
        (fleet.RegisterView(page_size=2), [12, 21]),
        (fleet.RegisterView(sort_by="total_hours_ridden"), [30, 12, 21]),
        (
            fleet.RegisterView(sort_by="total_hours_ridden", ascending=True),
            [12, 30, 21],
        ),
        (fleet.RegisterView(search="\t2 ", sort_by="bike_id"), [21, 12]),
        (fleet.RegisterView(search="2", high_risk_only=True), [21]),
        (fleet.RegisterView(search="%"), []),
    ],
)
def test_risk_register_filters_sorts_and_paginates(spark, view, page):
    feed_df = spark.createDataFrame(
        [
            (21, 9, None, 1.0, 9, False, "High Risk"),
            (12, 9, 1.5, 1.0, 9, True, "Over Threshold"),
            (30, 4, 2.5, 1.0, 4, False, "High Risk"),
        ],
        ["bike_id", *fleet.MEASURES, "has_workshop_record", "risk_tier"],
    )
    assert collect_sorted_tuples(
        fleet.risk_register(feed_df, view), "position", "bike_id"
    ) == [*enumerate(page, 1)]


def test_demand_cube_rejects_unknown_trip_segment(spark, dirty_dir):
    fact_df = Models.of(spark, dirty_dir).fact_rentals.replace(
        "night", "dawn", "trip_segment"
    )
    with pytest.raises(SparkRuntimeException, match="no cell for this trip_segment"):
        cube.build_demand_cube(fact_df).collect()


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_root
):
    source_dir = str(sample_root / "sf0.1")
    sql = "select start_station_id, trip_segment, duration_sec from fact_rentals order by all"
    durations = defaultdict(list)
    for station_id, segment, seconds in zip(
        *run_sql(source_dir, expand_dependencies(sql)).to_pydict().values()
    ):
        if None not in (station_id, seconds):
            durations[station_id, segment].append(seconds)

    rows = collect_sorted_tuples(jobs.approx_duration_percentiles(spark, source_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(v) for key, v in durations.items()
    }
    for station_id, segment, trip_count, *estimates in rows:
        for per_mille, estimate in zip((500, 900, 990), estimates):
            min_rank, max_rank = (
                math.ceil(Fraction(per_mille + offset, 1_000) * trip_count)
                for offset in (-5, 5)
            )
            sorted_durations = durations[station_id, segment]
            assert estimate in sorted_durations[min_rank - 1 : max_rank]


def test_merged_sketches_estimate_distinct_counts_within_five_percent(
    spark, sample_dir
):
    hires_df = Sources(spark, sample_dir).hires
    first_df, second_df = (
        activity.build_monthly_sketches(split_df)
        for split_df in hires_df.randomSplit([1.0, 1.0], 1)
    )
    exact_counts_sql = """
        select
            coalesce(month, year, 'all'), count(*), count(distinct bike_id),
            count(distinct start_station_id || '>' || end_station_id)
        from (
            select *, strftime(start_date, '%Y-%m') as month, left(month, 4) as year from cycle_hire
        )
        group by rollup (year, month)
    """
    expected = [
        (period, count, pytest.approx(bikes, 0.05, 2), pytest.approx(routes, 0.05, 2))
        for period, count, bikes, routes in collect_sorted_tuples(
            run_sql(sample_dir, exact_counts_sql)
        )
    ]
    assert (
        collect_sorted_tuples(
            activity.estimate_active_counts(first_df.union(second_df))
        )
        == expected
    )
    assert (
        collect_sorted_tuples(jobs.approx_active_counts(spark, sample_dir)) == expected
    )
