"""Publish results for external consumers, each at a fixed path containing only the latest run.

A result is written to a staging directory and renamed into place. The previous version is archived::

    <folder>/demand/part-00000.json
    <folder>/_earlier/demand-9c41/part-00000.json

Any tool can read the path as plain files without seeing partial or mixed results. If a job fails
between the two renames, the path is missing until the job is rerun.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.runtime import run_concurrently
from spokehouse.sources.folder import Folder


@dataclass(frozen=True)
class Outbox:
    """A directory of named results. For a sorted result, file name order matches the sort order."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a result and read it back. The DataFrame is valid until the next replacement."""
        folder = Folder(self.spark, self.folder)
        versioned_name = f"{name}-{uuid.uuid4().hex}"
        df.write.option("ignoreNullFields", "false").save(
            f"{self.folder}/_drafts/{versioned_name}",
            self.file_format,
            partitionBy=partition_by,
        )
        if folder.holds(name):
            folder.move(name, f"_earlier/{versioned_name}")
        folder.move(f"_drafts/{versioned_name}", name)
        published = self.spark.read.load(
            f"{self.folder}/{name}", self.file_format, df.schema
        )
        return published.select(*df.columns)

    def publish_all(self, results: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish multiple results concurrently."""
        published = run_concurrently(
            self.spark, lambda name: self.publish(name, results[name]), results
        )
        return dict(zip(results, published))
