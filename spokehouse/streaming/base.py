"""Shared streaming components: exactly-once micro-batches, running totals and per-rental history.

Hires arrive up to months late and none may be dropped, so a watermark could never evict state.
State that grows with the number of hires is therefore kept in tables, not the executors' state store.

After a restart, Spark replays the last batch with the same ID. Each table commits its latest batch
ID atomically with the data, so a job can skip writes that have already completed.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.runtime import checkpoint
from spokehouse.sources.feeds import FeedStream
from spokehouse.sources.table import CommitMetadata, Table

# ID ranges are assigned to partitions modulo this value, capping the partition count for sparse IDs.
_LEDGER_PARTITIONS = 4_096
# A ledger partition is compacted when it spans more directories than this.
_LEDGER_MAX_FOLDERS = 8


class Batch(NamedTuple):
    """A micro-batch's rows and batch ID."""

    rows: DataFrame
    number: int

    @property
    def marks(self) -> CommitMetadata:
        """The commit metadata that identifies this batch."""
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        last_batch_id = table.marks().get("batch")
        if last_batch_id is not None and last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of the stream, whose progress was lost"
            )
        return last_batch_id != self.number


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    To resume a stopped job, create a new instance with the same directory.
    """

    output_mode = "append"
    result: Table

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before it reaches the sink."""
        return stream

    @abstractmethod
    def absorb(self, batch: Batch) -> None:
        """Process a batch not yet committed to ``result``, which must be the last table written."""

    def read(self) -> DataFrame:
        """Read the current snapshot of the result."""
        return self.result.read()

    def start(self, stream: FeedStream, **trigger: str | bool) -> StreamingQuery:
        """Start a background query with the given trigger, e.g. ``processingTime="5 minutes"``."""

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            stream.verify()
            self._take(batch_df, batch_id)

        return (
            self.prepare(stream.rows)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(validate_and_process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: FeedStream) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        if not self.result.exists():
            self._take(
                self.spark.createDataFrame([], self.prepare(stream.rows).schema), -1
            )
        return self.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(batch_df, batch_id)
        if batch.is_new_to(self.result):
            self.absorb(batch)
        elif self.output_mode != "append":
            # Spark commits streaming aggregation state only if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()


def add_to_totals(
    table: Table,
    deltas: DataFrame,
    keys: Sequence[str],
    marks: CommitMetadata,
    keep: Column | None = None,
) -> None:
    """Merge signed deltas into the stored totals per key, rewriting only affected partitions.

    Args:
        deltas: The key columns and amounts to add. The keys must include any partition column.
        keep: A predicate selecting which updated totals to retain. Defaults to all.
    """
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
    totals, affected_partitions = deltas.groupBy(*keys).agg(*sums), None
    if table.exists():
        if table.partition_by:
            totals = checkpoint(totals)
            affected_partitions = [
                row[0] for row in totals.select(table.partition_by).distinct().collect()
            ]
        totals = (
            totals.unionByName(table.read(affected_partitions))
            .groupBy(*keys)
            .agg(*sums)
        )
    if keep is not None:
        totals = totals.filter(keep)
    if affected_partitions is None:
        table.replace(totals, marks)
    else:
        table.replace_partitions(totals, affected_partitions, marks)


class Ledger:
    """An append-only history of each batch's entries, partitioned by rental ID range.

    A batch reads only the partitions containing its IDs, and compaction limits each to a few
    directories. Cost therefore scales with batch size, including late rows, not with history length.
    The range width is the interquartile range of the first batch's IDs, and at least ``least_width``.
    """

    def __init__(
        self, spark: SparkSession, path: str, least_width: int = 1 << 16
    ) -> None:
        self.table = Table(
            spark, path, partition_by="id_range", cluster_by=["rental_id"]
        )
        self._least_width = least_width

    def record(self, entries: DataFrame, batch: Batch) -> DataFrame:
        """Idempotently append a batch's entries and return them as stored."""
        if batch.is_new_to(self.table):
            width = self.table.marks().get("width") or self._width_for(batch.rows)
            ledger_df = entries.withColumns(
                {"batch": lit(batch.number), "id_range": _rental_id_partition(width)}
            )
            self.table.append(ledger_df, batch.marks | {"width": width})
            self.table.compact(_LEDGER_MAX_FOLDERS)
        return (
            self._around(batch.rows).filter(col("batch") == batch.number).drop("batch")
        )

    def recall(self, batch: Batch) -> DataFrame | None:
        """Return earlier entries for this batch's rental IDs, or None for the first batch."""
        if batch.number <= 0:
            return None
        rental_ids = broadcast_if_small(batch.rows.select("rental_id").distinct())
        history = (
            self._around(rental_ids).filter(col("batch") < batch.number).drop("batch")
        )
        return history.join(rental_ids, "rental_id", "semi")

    def _around(self, df: DataFrame) -> DataFrame:
        partitions = (
            df.select(_rental_id_partition(self.table.marks()["width"]))
            .distinct()
            .collect()
        )
        return self.table.read([partition_id for (partition_id,) in partitions]).drop(
            "id_range"
        )

    def _width_for(self, df: DataFrame) -> int:
        """Estimate the ID range width. Return 0 for empty input, deferring to a later batch."""
        quartiles = df.approxQuantile("rental_id", [0.25, 0.75], 0.01)
        return (
            max(int(quartiles[1] - quartiles[0]), self._least_width) if quartiles else 0
        )


def _rental_id_partition(width: int) -> Column:
    return pmod(floor(col("rental_id") / float(width or 1)), _LEDGER_PARTITIONS)
