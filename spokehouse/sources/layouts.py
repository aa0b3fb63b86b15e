"""Detect the distinct schemas among a feed's Parquet files.

Spark infers a directory's schema from one file and fills columns missing from other files with
nulls. Schema merging also hides missing columns, so every footer is read on the executors.
"""

from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def select_one_file_per_schema(
    spark: SparkSession, files: Collection[str]
) -> list[str]:
    """Return one representative file for each distinct schema."""
    if len(files) <= 1:
        return list(files)
    paths = spark.createDataFrame(pa.table({"path": sorted(files)}))
    fingerprints = paths.mapInArrow(
        _with_schema_fingerprints, "path string, layout string"
    )
    return sorted(
        row[1] for row in fingerprints.groupBy("layout").agg(F.min("path")).collect()
    )


def _with_schema_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "layout", pa.array(map(_read_schema_fingerprint, batch["path"].to_pylist()))
        )


def _read_schema_fingerprint(path: str) -> str:
    try:
        schema = pq.read_metadata(path).schema
    except (OSError, pa.ArrowException):
        # Some file systems are only accessible to Spark; treat each such file as a distinct schema.
        return path
    return repr(
        [
            (column.path, column.physical_type, str(column.logical_type))
            for column in schema
        ]
    )
