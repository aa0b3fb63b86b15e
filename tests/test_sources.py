"""Test feed schema validation and atomic table writes."""

import json
import uuid
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error

from spokehouse import runtime
from spokehouse.settings import Settings
from spokehouse.sources.feeds import Sources
from spokehouse.sources.folder import Folder
from spokehouse.sources.layouts import select_one_file_per_schema
from spokehouse.sources.outbox import Outbox
from spokehouse.sources.schemas import CYCLE_HIRE, SchemaMismatch
from spokehouse.sources.table import Table
from tests.compare import collect_sorted_tuples
from tests.feeds import SCHEMA_MISMATCH_CASES, write_feed_file, make_feed_df, hire

MAY, JUNE, JULY = (date(2022, month, 1) for month in (5, 6, 7))


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "month date, n long")


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(
        spark, f"{tmp_path}/a folder/numbers", partition_by="month", cluster_by=["n"]
    )
    table.replace(rows((MAY, 1), (JUNE, 2)), {"batch": 0, "run": "first"})
    return table


@pytest.mark.parametrize("open_feed", [Sources.read, Sources.stream])
def test_feed_with_missing_columns_or_wrong_types_is_rejected(
    spark, tmp_path, open_feed
):
    hires_df = (
        make_feed_df(spark, [hire(1)])
        .drop("bike_id")
        .withColumn("duration", lit("600"))
    )
    hires_df.write.parquet(f"{tmp_path}/cycle_hire.parquet")
    with pytest.raises(
        SchemaMismatch, match="duration is string, not bigint; bike_id is missing"
    ):
        open_feed(Sources(spark, tmp_path), "cycle_hire")


@pytest.mark.parametrize("open_feed", [Sources.read, Sources.stream])
@pytest.mark.parametrize("only_spark_can_open", [False, True])
@pytest.mark.parametrize(
    ("spoil", "complaint"), SCHEMA_MISMATCH_CASES.values(), ids=SCHEMA_MISMATCH_CASES
)
def test_schema_mismatch_in_single_file_reports_file_name(
    spark, tmp_path, configure, open_feed, only_spark_can_open, spoil, complaint
):
    local_dir = source_dir = tmp_path / "the feeds"
    for index in range(3):
        write_feed_file(
            local_dir, "cycle_hire", [hire(index)], spoil if index == 1 else None
        )
    if only_spark_can_open:
        mount_table = f"store{uuid.uuid4().hex}"
        configure(f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri())
        source_dir = f"viewfs://{mount_table}/in/the feeds"
    with pytest.raises(SchemaMismatch, match=f"part-1.parquet: {complaint}"):
        open_feed(Sources(spark, source_dir), "cycle_hire")


def test_selects_one_file_per_schema(spark, tmp_path):
    for rental_id in range(4):
        write_feed_file(tmp_path, "cycle_hire", [hire(rental_id)])
    files = Sources(spark, tmp_path).hires.inputFiles()
    assert select_one_file_per_schema(spark, files) == [min(files)]


def test_extra_feed_columns_are_ignored(spark, tmp_path):
    hires_df = make_feed_df(spark, [hire(1)]).withColumn("note", lit("new"))
    hires_df.write.parquet(f"{tmp_path}/cycle_hire.parquet")
    assert Sources(spark, tmp_path).hires.schema == CYCLE_HIRE


def test_reading_missing_table_raises(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/nothing")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(table, rows):
    may_partition = table.folders()[0]
    table.replace_partitions(rows((JULY, 3)), [JUNE, JULY], {"batch": 1})
    assert collect_sorted_tuples(table.read()) == [(MAY, 1), (JULY, 3)]
    assert collect_sorted_tuples(table.read([JULY, JUNE])) == [(JULY, 3)]
    assert may_partition in table.folders()
    assert table.marks() == {"batch": 1, "run": "first"}


def test_direct_parquet_read_cannot_mix_table_versions(spark, table, rows):
    table.replace(rows((JULY, 3)))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


@pytest.mark.parametrize("versions", [1, 2, 3, 4, 7, 8, 300])
def test_latest_manifest_lookup_is_logarithmic(spark, tmp_path, monkeypatch, versions):
    (tmp_path / "_manifests").mkdir()
    for version in range(1, versions + 1):
        manifest = json.dumps({"version": version, "marks": {"batch": version}})
        (tmp_path / "_manifests" / f"v{version:08d}.json").write_text(manifest)
    original_holds, calls = Folder.holds, []
    monkeypatch.setattr(
        Folder, "holds", lambda *args: calls.append(args) or original_holds(*args)
    )
    assert Table(spark, str(tmp_path)).marks() == {"batch": versions}
    assert len(calls) <= 2 * versions.bit_length()


def test_published_path_contains_only_latest_successful_result(spark, tmp_path, rows):
    result_store = Outbox(spark, str(tmp_path))
    result_store.publish("numbers", rows((MAY, 1), (JUNE, 2)), partition_by="month")
    assert collect_sorted_tuples(
        result_store.publish("numbers", rows((JULY, 3)), partition_by="month")
    ) == [(JULY, 3)]
    with pytest.raises(Exception, match="stopped"):
        result_store.publish(
            "numbers", rows((MAY, 4)).filter(raise_error("stopped").isNull())
        )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/numbers")) == [
        (3, JULY)
    ]
    assert len(list(tmp_path.glob("_earlier/numbers-*/month=*"))) == 2


def test_table_can_be_overwritten_from_its_own_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", col("n") * 10))
    assert collect_sorted_tuples(table.read()) == [(MAY, 10), (JUNE, 20)]
    assert collect_sorted_tuples(snapshot_df) == [(MAY, 1), (JUNE, 2)]


def test_uncommitted_write_is_not_visible_to_readers(
    table, rows, stop_before_publishing
):
    stop_before_publishing("numbers")
    with pytest.raises(RuntimeError, match="stopped"):
        table.replace(rows((JULY, 3)), {"batch": 1})
    assert collect_sorted_tuples(table.read()) == [(MAY, 1), (JUNE, 2)]
    assert table.marks()["batch"] == 0
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "month=2022-07-01"
    ]


def test_compaction_leaves_one_folder_per_partition(table, rows):
    table.append(rows((JUNE, 2), (JUNE, 0)).select("n", "month"))
    table.compact()
    assert len(table.folders()) == 2
    assert collect_sorted_tuples(table.read()) == [
        (MAY, 1),
        (JUNE, 0),
        (JUNE, 2),
        (JUNE, 2),
    ]


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows())
    assert table.read().dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("v1.json", "première")
    with pytest.raises(FileExistsError):
        folder.publish_text("v1.json", "second")
    assert folder.read_text("v1.json") == "première"


def test_checkpoint_is_reliable_and_survives_source_deletion(spark, tmp_path):
    write_feed_file(tmp_path, "cycle_hire", [hire(1)])
    checkpointed_df = runtime.checkpoint(Sources(spark, tmp_path).hires)
    (tmp_path / "cycle_hire.parquet" / "part-0.parquet").unlink()
    assert collect_sorted_tuples(checkpointed_df, "rental_id") == [(1,)]
    assert b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()


def mock_cluster_session(conf):
    """Return a mock cluster session, as a running session cannot change its checkpoint directory."""
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf=conf)


def test_default_output_folder_uses_cluster_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert runtime.resolve_output_folder(session, None, "x").startswith(
        "hdfs:///shared/"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_is_rejected():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(mock_cluster_session({}))


@pytest.mark.parametrize(
    "wrong", [{"calendar_end": date(2000, 1, 1)}, {"retirement_hours": -1}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
