"""Test that shared table scans limit reads and match the results of running each step alone."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from spokehouse.models.rentals import hour_of_week_totals
from spokehouse.models.star import Models
from spokehouse.plans.fact_store import ROWS_PER_FILE_SETTING
from spokehouse.plans.warehouse import Warehouse, build
from spokehouse.quality import suite
from spokehouse.reports import demand, nightlife
from spokehouse.sources.feeds import Sources
from spokehouse.sources.outbox import Outbox
from spokehouse.statements import load_statement
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.feeds import parse_utc, hire, make_station, write_feeds

# Columns unique to the hires feed and the stored fact table, used to identify scans of each.
HIRES, FACT = "duration_ms", "start_month"


@pytest.fixture(scope="module")
def built(spark, dirty_dir, tmp_path_factory):
    sources = Sources(spark, dirty_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    return sources, warehouse, build(sources, warehouse)


@pytest.fixture
def scans(spark, monkeypatch):
    """Return a function that counts the scans so far of tables containing a given column."""
    df_class, executed_dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    collect = df_class.collect
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: executed_dfs.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: executed_dfs.append(df) or collect(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: executed_dfs.append(df) or write(df))
    )

    def count_scans(column):
        leaves_per_plan = [
            df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for df in executed_dfs
        ]
        leaves = [
            plan_leaves.apply(n)
            for plan_leaves in leaves_per_plan
            for n in range(plan_leaves.size())
        ]
        file_relations = [
            leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation"
        ]
        return sum(
            leaf.schema().getFieldIndex(column).isDefined() for leaf in file_relations
        )

    return count_scans


@pytest.mark.parametrize(
    "report",
    [demand.segment_share, demand.duration_by_segment, nightlife.midnight_by_weekday],
)
def test_preaggregation_preserves_report_for_null_duplicate_and_empty_input(
    spark, report
):
    rentals = [
        *[(parse_utc("2022-06-03 00:10"), "nightlife", 0.05, False)] * 3,
        (parse_utc("2022-06-10 00:50"), "nightlife", 10.05, False),
        (parse_utc("2022-06-10 00:50"), "nightlife", None, False),
        (parse_utc("2022-06-10 00:50"), "nightlife", 2_000.0, True),
        (parse_utc("1969-12-31 02:30"), "night", None, None),
        (parse_utc("2022-06-06 12:00"), None, 7.0, False),
        (None, None, 1.0, False),
    ]
    columns = ["start_date", "trip_segment", "duration_min", "is_anomalous_duration"]
    edge_cases_df = spark.createDataFrame(rentals, columns)
    for fact_df in (edge_cases_df, edge_cases_df.limit(0)):
        from_totals_df = report(hour_of_week_totals(fact_df), col("rentals"))
        assert from_totals_df.schema == report(fact_df).schema
        assert collect_sorted_tuples(from_totals_df) == collect_sorted_tuples(
            report(fact_df)
        )


def test_hire_null_checks_use_predicate_pushdown(built, capsys):
    sources, warehouse, _ = built
    suite.quality_report(warehouse.models(sources)).explain("formatted")
    assert (
        "PushedFilters: [Or(IsNull(rental_id),IsNull(start_date))]"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize("ids", [[], [None, None], [None, None, 0, 16, 16, -1, -1, -1]])
def test_null_keys_count_as_rows_but_not_as_duplicates(
    spark, tmp_path, monkeypatch, ids
):
    checks_by_feed = {
        name: suite.warehouse_checks()[name]
        for name in ("cycle_hire", "cycle_stations")
    }
    monkeypatch.setattr(suite, "warehouse_checks", lambda: checks_by_feed)
    stations = [make_station(1, id=station_id) for station_id in ids]
    feeds = write_feeds(
        tmp_path, cycle_hire=list(map(hire, ids)), cycle_stations=stations
    )
    models = Models.of(spark, feeds)
    result = suite.run_checks(models, Outbox(spark, str(tmp_path)))
    assert result.row_counts == {"cycle_hire": len(ids)}
    assert set(collect_sorted_tuples(result.report.drop("passed"))) == {
        (name, check.name, check.column, check.violations(models[name]).count())
        for name, checks in checks_by_feed.items()
        for check in checks
    }
    assert (None,) not in collect_sorted_tuples(
        suite.find_duplicate_keys(models), "key_value"
    )


@pytest.mark.parametrize(
    "name", ["dim_station", "fact_rentals", "mart_station_demand", "mart_route_volume"]
)
def test_models_sharing_station_counts_match_sql_with_nulls_and_duplicates(
    dirty_dir, built, name
):
    sources, warehouse, _ = built
    assert_matches_sql(warehouse.models(sources)[name], dirty_dir, load_statement(name))


def test_build_computes_station_counts_once_and_partitions_files_by_resolved_id(
    spark, tmp_path, configure, scans
):
    configure(ROWS_PER_FILE_SETTING, 500)
    hot_key_hires = [
        hire(n, route=(50, n % 40), start_station_id=None) for n in range(2_000)
    ]
    other_hires = [hire(n, route=(n % 100, n % 7)) for n in range(4_000)]
    feeds = write_feeds(tmp_path, cycle_hire=other_hires + hot_key_hires)
    build(Sources(spark, feeds), Warehouse(spark, str(tmp_path)))
    assert (scans(HIRES), scans(FACT)) == (6, 8)

    files = tmp_path.glob("dev/facts/**/*.parquet")
    ids_per_file = [
        pq.ParquetFile(file).read()["start_station_id"].to_pylist() for file in files
    ]
    assert sum(map(len, ids_per_file)) == 6_000 and max(map(len, ids_per_file)) <= 1_000
    id_ranges = sorted(
        {(min(station_ids), max(station_ids)) for station_ids in ids_per_file}
    )
    assert len(id_ranges) >= 8 and all(
        high < low for (_, high), (low, _) in pairwise(id_ranges)
    )
