"""Test anomaly detection, change points and forecasts on held-out hires and synthetic demand."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, avg, explode, lit

from spokehouse.functions import utc
from spokehouse.sources.feeds import Sources
from spokehouse.timeseries import anomalies, change_points, forecast, jobs
from tests.compare import collect_dicts, run_sql, collect_sorted_tuples
from tests.feeds import make_event, make_feed_df

START_DATE = date(2018, 1, 1)


def create_hires_from_counts(spark, counts):
    """Create a hires DataFrame with the given number of departures per station and day."""
    counts_df = spark.createDataFrame(counts, "start_station_id long, day date, n int")
    explode_expr = explode(array_repeat(lit(0), "n"))
    return counts_df.select(
        "start_station_id", utc.midnight("day").alias("start_date"), explode_expr
    )


def generate_seasonal_hires(spark, multiplier_fn, stations):
    """Generate four years of random hires peaking in summer, scaled by ``multiplier_fn(station_id, day)``."""
    rng, counts = np.random.default_rng(8), []
    for offset in range(4 * 365 + 1):
        day = START_DATE + timedelta(offset)
        baseline = 12 - 5 * math.cos(2 * math.pi * offset / 365.25)
        counts += [
            (n, day, int(rng.poisson(baseline * multiplier_fn(n, day))))
            for n in range(stations)
        ]
    return create_hires_from_counts(spark, counts)


def test_detects_outage_on_day_with_no_rows(spark):
    counts = dict.fromkeys(range(0, 140, 7), 5) | {35: 30, 126: 0, 133: 7}
    hires_df = create_hires_from_counts(
        spark, [(1, START_DATE + timedelta(offset), n) for offset, n in counts.items()]
    )
    anomalies_df = anomalies.detect_station_daily_anomalies(hires_df)
    assert collect_sorted_tuples(anomalies_df) == [
        (1, START_DATE + timedelta(126), 0, 5.0, 0.0, "low")
    ]


def test_detects_injected_change_points_and_ignores_seasonality_and_gaps(spark):
    growth_date = date(2019, 9, 2)
    lockdown_date = date(2020, 4, 6)
    easing_date = date(2020, 7, 6)

    def get_demand_multiplier(station_id, day):
        if (day.year, day.month) == (2021, 2):
            return 0
        growth = 1.6 if station_id == 0 and day >= growth_date else 1
        return growth * (0.4 if lockdown_date <= day < easing_date else 1)

    events = [
        make_event(str(lockdown_date), "lockdown"),
        make_event(str(easing_date), "lockdown_ease"),
    ]
    events += [make_event(str(growth_date), "strike"), make_event(None, "lockdown")]
    change_points_df = change_points.detect_demand_change_points(
        generate_seasonal_hires(spark, get_demand_multiplier, stations=6),
        make_feed_df(spark, [], "uk_bank_holidays"),
        make_feed_df(spark, events, "external_events"),
    )
    actual = collect_sorted_tuples(
        change_points_df,
        "station_id",
        "change_date",
        "direction",
        "event_type",
        "change_pct",
    )
    expected = [(0, growth_date, "up", None, 60)]
    for station_id in range(6):
        expected.append((station_id, lockdown_date, "down", "lockdown", -60))
        expected.append((station_id, easing_date, "up", "lockdown_ease", 150))
    assert actual == [
        (*fields, pytest.approx(change_pct, rel=0.25))
        for *fields, change_pct in expected
    ]


def test_noisy_or_short_series_are_not_segmented():
    noisy_series = np.random.default_rng(9).negative_binomial(5, 0.01, 400)
    assert change_points.find_segment_starts(noisy_series, np.ones(400), 6) == [0]
    assert change_points.find_segment_starts(np.array([0, 0, 900]), np.ones(3), 6) == [
        0
    ]
    assert change_points.find_segment_starts(
        np.repeat([0, 40, 0], 30), np.ones(90), 6
    ) == [0, 30, 60]


def test_forecast_outperforms_prior_year_average(spark, sample_dir):
    sql = "select start_station_id as id, start_date::date from cycle_hire where id is not null"
    demand = Counter(collect_sorted_tuples(run_sql(sample_dir, sql)))
    prior_year_counts = Counter(
        station_id for station_id, day in demand.elements() if day.year == 2021
    )
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(365)]

    rows = collect_sorted_tuples(jobs.station_demand_forecast(spark, sample_dir))
    actuals = [(*key, demand[key]) for key in product(sorted(prior_year_counts), days)]
    assert [row[:3] for row in rows] == actuals
    assert all(0 <= row[3] < math.inf for row in rows)
    squared_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
    assert squared_error < sum(
        (actual - prior_year_counts[station_id] / 365) ** 2
        for station_id, _, actual, _ in rows
    )


def test_forecast_has_no_future_data_leakage(spark, dirty_dir):
    sources = Sources(spark, dirty_dir)
    history_df = sources.hires.filter(utc.year("start_date") < 2022).repartition(5)
    with_future, without_future = (
        collect_sorted_tuples(
            forecast.forecast_departures(
                hires_df, sources.holidays, sources.events, 2022
            )
        )
        for hires_df in (sources.hires, history_df)
    )
    assert with_future and with_future == without_future
    assert all(0 <= predicted < math.inf for *_, predicted in without_future)


def test_forecast_handles_station_openings_and_closures(spark):
    def get_demand_multiplier(station_id, day):
        is_after_cutover = day >= date(2021, 10, 1)
        return {0: is_after_cutover, 1: not is_after_cutover}.get(station_id, 1)

    calendar_dfs = [
        make_feed_df(spark, [], feed)
        for feed in ("uk_bank_holidays", "external_events")
    ]
    forecast_df = forecast.forecast_departures(
        generate_seasonal_hires(spark, get_demand_multiplier, 3), *calendar_dfs, 2022
    )
    means = collect_dicts(
        forecast_df.groupBy("station_id").agg(avg("predicted").alias("mean"))
    )
    expected = {0: 12, 1: 0, 2: 12}
    assert {row["station_id"]: row["mean"] for row in means} == pytest.approx(
        expected, rel=0.1
    )
