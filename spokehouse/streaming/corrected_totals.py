"""Incrementally maintain monthly totals as corrections stream into the hires table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from spokehouse.functions import coalesce_zero, utc
from spokehouse.plans.corrections import HireStore
from spokehouse.sources.table import Table
from spokehouse.streaming.base import Batch, StreamJob, add_to_totals

_KEYS = ["month_start", "start_station_id"]


class CorrectedMonthlyTotals(StreamJob):
    """Merges each batch of updates into the hires and applies the resulting deltas to the totals.

    The totals are committed before the hires. If the job fails in between, the replayed batch reads
    the same hires, plans the same merge and skips the already committed totals.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hires = HireStore(spark, f"{folder}/hires")
        self.totals = Table(spark, f"{folder}/totals")
        self.result = self.hires.table

    def seed(self, hires: DataFrame) -> None:
        """Load the published hires and their totals, unless they are already stored."""
        self.hires.seed(hires)
        if not self.totals.exists():
            add_to_totals(
                self.totals,
                _signed_contributions(self.hires.read(), +1),
                _KEYS,
                marks={},
            )

    def absorb(self, batch: Batch) -> None:
        change = self.hires.plan(batch.rows)
        if batch.is_new_to(self.totals):
            deltas = _signed_contributions(change.added, +1).unionByName(
                _signed_contributions(change.removed, -1)
            )
            add_to_totals(
                self.totals, deltas, _KEYS, batch.marks, keep=col("hires") > 0
            )
        self.hires.apply(change, batch.marks)

    def read(self) -> DataFrame:
        return self.totals.read()


def _signed_contributions(hires: DataFrame, sign: int) -> DataFrame:
    """Return each hire's contribution to the monthly totals, or its retraction if ``sign`` is -1."""
    metrics = {
        "hires": lit(1),
        "updated_hires": isnotnull("update_id").cast("int"),
        "open_hires": isnull("end_date").cast("int"),
        "total_sec": coalesce_zero("duration"),
    }
    return hires.select(
        utc.month("start_date").alias("month_start"),
        "start_station_id",
        *((sign * metric).alias(name) for name, metric in metrics.items()),
    )
