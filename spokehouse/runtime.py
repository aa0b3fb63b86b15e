"""Spark runtime helpers: sessions, shared scratch space, repartitioning and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# Unlike the default INT96, this encoding supports bulk reads and statistics for predicate pushdown.
PARQUET_TIMESTAMP_CONF = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

Item = TypeVar("Item")
Result = TypeVar("Result")


def session_builder(app_name: str = "spokehouse") -> SparkSession.Builder:
    """Return a builder with defaults for any cluster size; the caller sets master and resources."""
    return (
        SparkSession.Builder()
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config(*PARQUET_TIMESTAMP_CONF)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # A warehouse build has more stages than the default codegen cache can hold.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Recording the Python call site of every column expression slows planning down.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def default_option(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Set a session option for the duration of a ``with`` block, unless it is already set."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="spokehouse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return ``<output_dir>/<name>``, using a new shared scratch folder if none is given."""
    if output_dir is None:
        output_dir = f"{shared_folder(spark)}/spokehouse-{uuid.uuid4().hex}"
    return f"{output_dir}/{name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores.

    Adaptive query execution sizes partitions by bytes and would coalesce them into a single task.
    """
    # Partition by hash: a shuffle on the raw keys could be merged with an earlier one and coalesced.
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, F.hash(*keys)
    )


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, preserving the partitioning from ``repartition_across_cores``."""
    return repartition_across_cores(rows, *keys).groupBy(F.hash(*keys), *keys)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small stages do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
