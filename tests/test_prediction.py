"""Test that the models outperform simple baselines on held-out hires without data leakage."""

from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest

from spokehouse.prediction import jobs
from tests.compare import run_sql, collect_sorted_tuples
from tests.feeds import generate_dirty_feeds, hire, make_station, write_feeds

JOURNEY_COLUMNS = "rental_id, start_date, start_station_id, end_station_id"


def load_train_test_split(source_dir, columns, condition):
    sql = f"select distinct {columns} from cycle_hire where {condition}"
    rows = collect_sorted_tuples(run_sql(source_dir, sql))
    return [row for row in rows if row[1].year < 2022], [
        row for row in rows if row[1].year >= 2022
    ]


def test_duration_model_outperforms_median_baseline(spark, sample_dir):
    ride_filter = "start_station_id <> end_station_id and duration between 1 and 86400"
    train_rows, test_rows = load_train_test_split(
        sample_dir, f"{JOURNEY_COLUMNS}, duration", ride_filter
    )
    baseline = median(row[4] for row in train_rows)
    rows = collect_sorted_tuples(jobs.trip_duration_model(spark, sample_dir))
    assert [row[:5] for row in rows] == test_rows
    assert all(0 < row[5] < np.inf for row in rows)
    assert fmean(abs(r[4] - r[5]) for r in rows) < 0.7 * fmean(
        abs(r[4] - baseline) for r in rows
    )


def test_end_station_model_outperforms_popularity_baseline(spark, sample_dir):
    train_rows, test_rows = load_train_test_split(
        sample_dir, JOURNEY_COLUMNS, "start_station_id is not null"
    )
    end_station_counts = Counter(row[3] for row in train_rows if row[3] is not None)
    top_stations = [station_id for station_id, _ in end_station_counts.most_common(3)]
    rows = collect_sorted_tuples(jobs.end_station_prediction(spark, sample_dir))
    assert [row[:4] for row in rows] == test_rows
    assert all(len(end_station_counts.keys() & row[4:]) == 3 for row in rows)
    assert sum(row[3] in row[4:] for row in rows) > 1.2 * sum(
        row[3] in top_stations for row in rows
    )


def test_bikes_with_workshop_visits_have_higher_risk_scores(spark, sample_root):
    source_dir = str(sample_root / "sf0.1")
    sql = """
        select bike_id, count(*) filter (year < 2022),
            bool_or(year = 2022 and (lower(end_station_name) like '%workshop%') is true)
        from (select *, year(start_date) as year from cycle_hire where bike_id is not null)
        group by bike_id having bool_or(year = 2021)
    """
    rows = collect_sorted_tuples(jobs.workshop_visit_risk(spark, source_dir))
    assert [row[:3] for row in rows] == collect_sorted_tuples(run_sql(source_dir, sql))
    positive_scores, negative_scores = (
        np.array([r[3] for r in rows if r[2] is label]) for label in (True, False)
    )
    assert all(0 < row[3] < 1 for row in rows)
    assert (positive_scores[:, None] > negative_scores).mean() > 0.7


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.trip_duration_model, ["start_date", "start_station_id", "predicted_sec"]),
        (
            jobs.end_station_prediction,
            ["start_date", "start_station_id", "guess_1", "guess_3"],
        ),
        (jobs.workshop_visit_risk, ["bike_id", "risk"]),
    ],
)
def test_predictions_are_independent_of_future_hires_and_row_order(
    spark, dirty_dir, tmp_path, job, columns
):
    feeds = generate_dirty_feeds()
    future_hires = [
        hire(
            n,
            "2022-01-01",
            (n % 5, 9),
            duration=80_000,
            bike_id=n,
            end_station_name="Workshop",
        )
        for n in range(500)
    ]
    write_feeds(
        tmp_path, **feeds | {"cycle_hire": future_hires + feeds["cycle_hire"][::-1]}
    )
    before = set(collect_sorted_tuples(job(spark, dirty_dir), *columns))
    assert before and before <= set(
        collect_sorted_tuples(job(spark, str(tmp_path)), *columns)
    )


def test_models_predict_with_minimal_training_data(spark, tmp_path):
    hires = [hire(1, "2021-05-01", (1, 1)), hire(2, "2022-05-01", (7, 8))]
    source_dir = write_feeds(
        tmp_path, cycle_hire=hires, cycle_stations=[make_station(7, latitude=np.nan)]
    )
    assert collect_sorted_tuples(jobs.trip_duration_model(spark, source_dir))[0][
        5
    ] == pytest.approx(900, rel=0.01)
    assert collect_sorted_tuples(jobs.end_station_prediction(spark, source_dir))[0][
        4:
    ] == (1, None, None)
    assert collect_sorted_tuples(jobs.workshop_visit_risk(spark, source_dir))[0][
        3
    ] == pytest.approx(2 / 503)


def test_station_clusters_have_lower_inertia_than_commuter_share_quartiles(
    spark, sample_dir
):
    sql = """
        select start_station_id, hour(start_date) + if(isodow(start_date) > 5, 24, 0)
        from cycle_hire
        qualify count(start_station_id) over (partition by start_station_id) >= 20
    """
    start_station_ids, hour_slots = np.array(
        collect_sorted_tuples(run_sql(sample_dir, sql))
    ).T
    expected_ids, station_indices = np.unique(start_station_ids, return_inverse=True)
    counts = np.zeros((len(expected_ids), 48))
    np.add.at(counts, (station_indices, hour_slots), 1)
    profiles = counts / counts.sum(axis=1, keepdims=True)

    rows = collect_sorted_tuples(jobs.station_profile_clusters(spark, sample_dir))
    ids, departures, clusters, distances = map(np.array, zip(*rows))
    assert (ids == expected_ids).all() and (departures == counts.sum(axis=1)).all()
    labels = np.unique(clusters)
    assert len(labels) == 4 and [
        ids[clusters == label].min() for label in labels
    ] == list(labels)
    centroids = np.array([profiles[clusters == label].mean(axis=0) for label in labels])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (labels[centroid_distances.argmin(axis=1)] == clusters).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1), rel=1e-9)
    quartiles = np.array_split(profiles[profiles[:, 6:10].sum(axis=1).argsort()], 4)
    assert (distances**2).sum() < sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )
