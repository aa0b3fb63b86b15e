"""Intermediate tables materialised as Parquet in the shared folder.

Like checkpoints, they truncate lineage and survive executor loss. Being compressed and columnar,
they take a fraction of a checkpoint's space and let downstream steps prune columns.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from spokehouse.runtime import shared_folder
from spokehouse.sources.folder import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet, clean up the shuffle files, and read the result back.

    If ``path`` is omitted, write to a new scratch directory that is deleted on application exit.
    """
    spark = rows.sparkSession
    target = path or _new_scratch_path(spark)
    _write(rows, target)
    if path is None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(target)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
            hadoop_path
        )
    return spark.read.schema(rows.schema).parquet(target)


@contextmanager
def short_lived() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``stored`` whose directories are deleted when the ``with`` block exits."""
    with ExitStack() as stack:

        def materialise(rows: DataFrame) -> DataFrame:
            spark = rows.sparkSession
            target = _new_scratch_path(spark)
            table = stored(rows, target)
            stack.callback(_delete_scratch_dir, spark, target)
            return table

        yield materialise


def iter_shards(rows: DataFrame, hash_col: Column, count: int) -> Iterator[DataFrame]:
    """Materialise ``rows`` and yield up to ``count`` shards, partitioned by non-null ``hash_col``.

    Each shard's files are deleted when the next is requested, so a table can be transformed without
    keeping both the full input and output on disk. Empty input yields one empty shard.
    """
    spark = rows.sparkSession
    target = _new_scratch_path(rows.sparkSession)
    try:
        _write(rows.withColumn("share", pmod(hash_col, lit(count))), target, "share")
        for shard_path in [
            f"{target}/{n}" for n in Folder(spark, target).names("share=")
        ] or [target]:
            yield spark.read.schema(rows.schema).parquet(shard_path)
            _delete_scratch_dir(spark, shard_path)
    finally:
        _delete_scratch_dir(spark, target)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a join side that grows with the corpus is never broadcast.

    Spark estimates table size from the compressed files, which greatly underestimates it.
    """
    return df.hint("merge")


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str | int]) -> Iterator[None]:
    """Override session configuration within the ``with`` block and restore it on exit."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def _write(rows: DataFrame, target: str, partition_by: str | None = None) -> None:
    with configured(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.options(**_PARQUET_OPTIONS).parquet(target, partitionBy=partition_by)


def _delete_scratch_dir(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only at or below a path from ``_new_scratch_path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(own_folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
