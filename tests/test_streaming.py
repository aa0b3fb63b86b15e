"""The streaming jobs give the batch result, however the feed is cut and wherever they stop."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spokehouse.sources.feeds import Sources
from spokehouse.sources.table import Table
from spokehouse.statements import load_statement
from spokehouse.streaming import jobs
from spokehouse.streaming.base import Batch, Ledger
from spokehouse.streaming.hourly_flow import StationHourlyFlow
from spokehouse.streaming.overdue import OverdueHires
from tests.compare import assert_matches_sql, collect_as_map, collect_sorted_tuples
from tests.feeds import (
    NO_END,
    SCHEMA_MISMATCH_CASES,
    write_feed_file,
    generate_dirty_feeds,
    make_event,
    make_feed_df,
    hire,
    write_feeds,
)

# Each job, the feed that it streams, and the tables at which it is stopped in turn.
RESTART_CASES = [
    (jobs.stream_station_hourly_flow, "cycle_hire", ["flow"]),
    (jobs.stream_quality_monitor, "cycle_hire", ["defects"]),
    (jobs.stream_bike_risk, "cycle_hire", ["counted_rides", "odometers"]),
    (jobs.stream_overdue_hires, "cycle_hire", ["hires", "watchlist"]),
    (jobs.stream_corrected_monthly_totals, "hire_updates", ["totals", "hires"]),
]


def delete_last_checkpoint_commit(output_dir):
    """Leaves things as if the job had died after storing a batch but before telling Spark."""
    (commits,) = output_dir.glob("*/progress/commits")
    last = max(commits.glob("[0-9]*"), key=lambda path: int(path.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("job", "feed", "tables"), RESTART_CASES)
def test_stops_and_replays_change_nothing(
    spark, tmp_path, stop_before_publishing, job, feed, tables
):
    feeds = generate_dirty_feeds(seed=11)
    source_dir = tmp_path / "feeds"
    output_dir = tmp_path / "out"
    count = len(tables) + 2
    first, *middle, last = (feeds[feed][offset::count] for offset in range(count))

    def run():
        return job(spark, str(source_dir), str(output_dir))

    write_feeds(source_dir, **feeds | {feed: first})
    run()
    for table, delivery in zip(tables, middle):
        write_feed_file(source_dir, feed, delivery)
        stop_before_publishing(table)
        with pytest.raises(StreamingQueryException, match="stopped"):
            run()
        run()
    delete_last_checkpoint_commit(output_dir)
    write_feed_file(source_dir, feed, last)
    assert_matches_sql(run(), source_dir, load_statement(job.__name__))


def test_ingest_appends_once_and_keeps_its_lookups(
    spark, tmp_path, stop_before_publishing
):
    source_dir = tmp_path / "feeds"
    output_dir = tmp_path / "out"

    def run():
        return jobs.stream_fact_ingest(spark, str(source_dir), str(output_dir))

    write_feeds(source_dir, cycle_hire=[hire(1), hire(2, **NO_END)])
    run()
    write_feed_file(source_dir, "external_events", [make_event("2022-06-06", "strike")])
    write_feed_file(
        source_dir, "cycle_hire", [hire(1), hire(3, "2015-01-01", start_station_id=7)]
    )
    stop_before_publishing("fact_rentals")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run()
    run()
    delete_last_checkpoint_commit(output_dir)
    write_feed_file(source_dir, "cycle_hire", [hire(4, start_station_id=None)])
    stored = collect_sorted_tuples(
        run(), "rental_id", "start_station_id", "disruption_type"
    )
    assert stored == [(1, 1, None), (1, 1, None), (3, 7, None), (4, 1, None)]


def test_a_hire_becomes_overdue_with_the_clock_and_is_cleared_by_its_return(
    spark, tmp_path
):
    job = OverdueHires(spark, f"{tmp_path}/out")
    sources = Sources(spark, tmp_path)

    def overdue_after(*hires):
        write_feed_file(tmp_path, "cycle_hire", hires)
        return collect_as_map(
            job.catch_up(sources.stream("cycle_hire")), "rental_id", "status"
        )

    (tmp_path / "cycle_hire.parquet").mkdir()
    assert job.catch_up(sources.stream("cycle_hire")).isEmpty()
    assert overdue_after(hire(1, "2022-06-01", **NO_END), hire(2, "2022-06-02")) == {}
    assert overdue_after(hire(3, "2022-06-02 00:00:01")) == {1: "still_out"}
    assert overdue_after(hire(1, "2022-06-01"), hire(4, "2020-01-01", **NO_END)) == {
        4: "still_out"
    }
    stale_record = hire(1, "2022-06-01", **NO_END)
    assert overdue_after(stale_record, hire(4, "2020-01-05")) == {4: "returned_late"}


def test_a_backlog_is_taken_in_batches_of_bounded_size(spark, tmp_path):
    hires = generate_dirty_feeds(seed=12, size=300)["cycle_hire"]
    write_feeds(tmp_path, cycle_hire=hires[:200])
    write_feed_file(tmp_path, "cycle_hire", hires[200:])
    job = OverdueHires(spark, f"{tmp_path}/out")
    overdue = job.catch_up(
        Sources(spark, tmp_path).stream("cycle_hire", max_bytes_per_batch=1)
    )
    assert job.result.marks()["batch"] == 1
    assert_matches_sql(overdue, tmp_path, load_statement("stream_overdue_hires"))


def test_a_running_job_stores_late_hires_as_they_arrive(spark, tmp_path):
    write_feeds(tmp_path, cycle_hire=[hire(1), hire(2, "2023-01-01")])
    write_feed_file(tmp_path / "upload", "cycle_hire", [hire(3)])
    job = StationHourlyFlow(spark, f"{tmp_path}/out")
    query = job.start(
        Sources(spark, tmp_path).stream("cycle_hire"), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
        january = job.result.folders()[-1]
        upload = tmp_path / "upload" / "cycle_hire.parquet" / "part-0.parquet"
        (tmp_path / "cycle_hire.parquet" / "late.parquet").hardlink_to(upload)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.read().filter("station_id = 1"), "departures") == [
        (1,),
        (2,),
    ]
    assert january in job.result.folders()


def test_a_ledger_that_was_compacted_during_a_stop_replays_just_the_batch(
    spark, tmp_path
):
    ledger = Ledger(spark, str(tmp_path))
    first, second = (
        Batch(make_feed_df(spark, [hire(1, bike_id=n)]), n) for n in range(2)
    )
    for batch in (first, second):
        ledger.record(batch.rows, batch)
    ledger.table.compact()
    assert collect_sorted_tuples(ledger.record(second.rows, second), "bike_id") == [
        (1,)
    ]
    assert collect_sorted_tuples(ledger.recall(second), "bike_id") == [(0,)]


@pytest.mark.parametrize(
    ("spoil", "complaint"), SCHEMA_MISMATCH_CASES.values(), ids=SCHEMA_MISMATCH_CASES
)
def test_a_bad_file_stops_a_running_job_before_it_is_stored(
    spark, tmp_path, spoil, complaint
):
    write_feeds(tmp_path, cycle_hire=[hire(1)])
    write_feed_file(tmp_path / "upload", "cycle_hire", [hire(2)], spoil)
    job = StationHourlyFlow(spark, f"{tmp_path}/out")
    query = job.start(
        Sources(spark, tmp_path).stream("cycle_hire"), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
        upload = tmp_path / "upload" / "cycle_hire.parquet" / "part-0.parquet"
        (tmp_path / "cycle_hire.parquet" / "zz.parquet").hardlink_to(upload)
        with pytest.raises(StreamingQueryException, match=complaint):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert job.result.marks()["batch"] == 0


def test_the_files_that_a_ledger_opens_follow_the_batch_and_not_the_history(
    spark, tmp_path
):
    ledger = Ledger(spark, str(tmp_path), least_width=100)
    for number in range(12):
        # Each batch fills a new range, and brings one more late row for the very first.
        ids = spark.range(100 * number, 100 * number + 100).union(spark.range(7, 8))
        batch = Batch(ids.toDF("rental_id"), number)
        ledger.record(batch.rows, batch)
    recalled = ledger.recall(batch)
    assert collect_sorted_tuples(recalled) == [(7,)] * 12
    opened = Counter(Path(file).parent.name for file in recalled.inputFiles())
    assert opened == {"id_range=0": 4, "id_range=11": 1}


def test_a_bike_is_worn_only_beyond_either_limit(spark, tmp_path):
    workshop = dict(end_station_name="Penton Workshop")
    hires = [
        *(hire(n, bike_id=1, duration=60) for n in [*range(5_000), 0]),
        *(hire(n, bike_id=2, duration=60) for n in range(5_001)),
        hire(1, bike_id=3, duration=7_200_000),
        hire(2, bike_id=3, **workshop),
        hire(1, bike_id=4, duration=7_200_001),
        hire(2, bike_id=4, **workshop),
    ]
    odometers = jobs.stream_bike_risk(spark, write_feeds(tmp_path, cycle_hire=hires))
    assert collect_sorted_tuples(
        odometers, "bike_id", "rides", "ridden_sec", "risk_tier"
    ) == [
        (1, 5_000, 300_000, "Safe"),
        (2, 5_001, 300_060, "High Risk"),
        (3, 1, 7_200_000, "Safe"),
        (4, 1, 7_200_001, "Over Threshold"),
    ]


def test_a_table_refuses_a_stream_that_starts_over(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1), {"batch": 5})
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        Batch(spark.range(1), 0).is_new_to(table)
