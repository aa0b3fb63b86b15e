"""Test table builds, refreshes and updates, including recovery from interrupted loads."""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from spokehouse.models.star import Models
from spokehouse.plans.fact_store import ROWS_PER_FILE_SETTING, FactStore
from spokehouse.plans.warehouse import Warehouse, build
from spokehouse.sources.feeds import Sources
from spokehouse.sources.schemas import SchemaMismatch
from spokehouse.sources.table import Table
from tests.compare import collect_as_map, collect_sorted_tuples
from tests.feeds import write_feed_file, hire, make_station, update, write_feeds

APRIL, MAY, JUNE, JULY = (date(2022, month, 1) for month in (4, 5, 6, 7))
FIRST_BATCH = [hire(1, "2022-05-10"), hire(2, "2022-06-01"), hire(3, "2022-06-14")]
SECOND_BATCH = [
    hire(4, "2022-05-31 23:59"),
    hire(5, "2022-06-02"),
    hire(6, "2022-07-01"),
]


def collect_rental_ids(df):
    return [rental_id for (rental_id,) in collect_sorted_tuples(df, "rental_id")]


@pytest.fixture
def feeds(tmp_path):
    write_feeds(
        tmp_path / "feeds", cycle_hire=FIRST_BATCH, cycle_stations=[make_station(1)]
    )
    return tmp_path / "feeds"


@pytest.fixture
def store(spark, tmp_path, feeds):
    store = FactStore(spark, f"{tmp_path}/fact_rentals")
    store.load_incremental(Models.of(spark, feeds).fact_rentals)
    return store


def test_build_reloads_old_months_only_on_updates_or_full_refresh(
    spark, tmp_path, feeds
):
    warehouse = Warehouse(spark, str(tmp_path))

    def get_monthly_rentals():
        return collect_as_map(
            warehouse.read("marts", "mart_monthly_trends"), "month", "total_rentals"
        )

    build(Sources(spark, feeds), warehouse)
    write_feed_file(feeds, "cycle_hire", SECOND_BATCH)
    assert build(Sources(spark, feeds), warehouse).checks.passed
    assert get_monthly_rentals() == {5: 1, 6: 3, 7: 1}
    warehouse.register_views()
    assert collect_sorted_tuples(
        spark.sql("select total_rentals from dev_dimensions_dim_bike")
    ) == [(6,)]
    assert spark.table("dev_staging_stg_cycle_hire").count() == 6

    write_feed_file(
        feeds, "hire_updates", [update(1, "2023-02-01", hire(2, "2022-04-10"))]
    )
    build(Sources(spark, feeds), warehouse, with_updates=True)
    assert get_monthly_rentals() == {4: 1, 5: 1, 6: 2, 7: 1}

    build(Sources(spark, feeds), warehouse, full_refresh=True)
    assert get_monthly_rentals() == {5: 2, 6: 3, 7: 1}


def test_warehouse_rejects_unknown_target(spark, tmp_path):
    with pytest.raises(ValueError, match="target"):
        Warehouse(spark, str(tmp_path), "../prod")


def test_incremental_load_is_atomic_and_idempotent(
    spark, feeds, store, stop_before_publishing
):
    may_folder = store.table.folders()[0]
    write_feed_file(feeds, "cycle_hire", SECOND_BATCH)
    fact_df = Models.of(spark, feeds).fact_rentals
    stop_before_publishing("fact_rentals")
    with pytest.raises(RuntimeError, match="stopped"):
        store.load_incremental(fact_df)
    assert (collect_rental_ids(store.read()), store.high_water_mark()) == (
        [1, 2, 3],
        JUNE,
    )

    for _ in range(2):
        store.load_incremental(fact_df)
        assert (collect_rental_ids(store.read()), store.high_water_mark()) == (
            [1, 2, 3, 5, 6],
            JULY,
        )
    assert may_folder in store.table.folders()


def test_incremental_load_into_empty_table_loads_all_rows(store):
    fact_df = store.read()
    store.load_full(fact_df.limit(0))
    store.load_incremental(fact_df)
    assert collect_rental_ids(store.read()) == [1, 2, 3]


def test_load_rejects_schema_drift_and_reports_all_differences(store):
    folders = store.table.folders()
    drifted_df = (
        store.read().drop("start_date").withColumns({"season": lit(1), "note": lit("")})
    )
    with pytest.raises(SchemaMismatch) as exc_info:
        store.load_incremental(drifted_df)
    assert str(exc_info.value).endswith(
        "start_date is missing; season is int, not string; note was added"
    )
    assert (store.table.folders(), store.table.superseded_folders()) == (folders, [])


def test_fact_files_are_sorted_by_station(spark, dirty_dir, tmp_path):
    FactStore(spark, str(tmp_path)).load_full(Models.of(spark, dirty_dir).fact_rentals)
    files = list(Path(tmp_path).glob("_loads/*/start_month=*/*/*.parquet"))
    assert files
    for file in files:
        routes = pq.ParquetFile(file).read(["start_station_id", "end_station_id"])
        assert [
            tuple(row.values()) for row in routes.to_pylist()
        ] == collect_sorted_tuples(routes)


def test_monthly_files_are_range_partitioned_by_station(spark, tmp_path, configure):
    configure(ROWS_PER_FILE_SETTING, 500)
    hot_key_hires = [hire(n, route=(50, n % 40)) for n in range(2_000)]
    other_hires = [hire(n, route=(n % 100, n % 7)) for n in range(4_000)]
    feeds = write_feeds(tmp_path, cycle_hire=other_hires + hot_key_hires)
    store = FactStore(spark, str(tmp_path))
    store.load_full(Models.of(spark, feeds).fact_rentals)

    file_pdfs = [
        pq.ParquetFile(file).read().to_pandas()
        for file in tmp_path.glob("_loads/**/*.parquet")
    ]
    assert sum(map(len, file_pdfs)) == store.read().count() == 6_000
    assert max(map(len, file_pdfs)) <= 1_000
    id_ranges = sorted(
        {(pdf.start_station_id.min(), pdf.start_station_id.max()) for pdf in file_pdfs}
    )
    assert len(id_ranges) >= 8 and all(
        high < low for (_, high), (low, _) in pairwise(id_ranges)
    )
    end_id_sets = [
        set(pdf.end_station_id) for pdf in file_pdfs if pdf.start_station_id[0] == 50
    ]
    assert len(end_id_sets) >= 4 and sum(map(len, end_id_sets)) == 40


def test_build_writes_microsecond_timestamps_and_restores_session_config(
    spark, tmp_path, feeds, configure
):
    setting = "spark.sql.parquet.outputTimestampType"
    configure(setting, "INT96")
    spark.conf.unset(setting)
    build(Sources(spark, feeds), Warehouse(spark, str(tmp_path)))
    files = tmp_path.glob("dev/facts/**/*.parquet")
    assert {pq.read_schema(file).field("start_date").type.unit for file in files} == {
        "us"
    }
    assert spark.conf.get(setting, None) is None


def test_bike_utilisation_uses_maintenance_mart_without_rescanning_hires(
    spark, tmp_path
):
    hires = [hire(1), hire(2, bike_id=11), hire(3, end_station_name="Penton Workshop")]
    models = Models.of(spark, write_feeds(tmp_path, cycle_hire=hires))
    models.pin("fact_rentals", "dim_bike", "mart_maintenance_trips")
    utilisation_df = models.mart_bike_utilisation
    assert utilisation_df.inputFiles() == []
    assert collect_as_map(utilisation_df, "bike_id", "has_workshop_record") == {
        10: True,
        11: False,
    }


@pytest.mark.parametrize("own", [None, "3"])
def test_incremental_load_sets_min_partition_num_unless_already_configured(
    spark, store, configure, monkeypatch, own
):
    setting = "spark.sql.files.minPartitionNum"
    original_write = Table._write
    observed_values = []
    if own:
        configure(setting, own)
    monkeypatch.setattr(
        Table,
        "_write",
        lambda *args: observed_values.append(spark.conf.get(setting, None))
        or original_write(*args),
    )
    store.load_incremental(store.read())
    assert observed_values == [own or str(8 * spark.sparkContext.defaultParallelism)]
    assert (spark.conf.get(setting, None), collect_rental_ids(store.read())) == (
        own,
        [1, 2, 3],
    )
