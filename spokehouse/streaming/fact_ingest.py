"""Clean incoming hires and append them to the fact table."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import rentals, staging
from spokehouse.models.star import Models
from spokehouse.operators.lookup import materialize_lookup
from spokehouse.plans.fact_store import FactStore
from spokehouse.sources.table import Table
from spokehouse.streaming.base import Batch, StreamJob


class FactIngest(StreamJob):
    """Appends each incoming hire's fact rows exactly once, reusing the batch transformations.

    The calendar and the start station name-to-ID lookup are snapshotted from ``models`` on the
    first run, so enrichment is consistent across restarts.
    """

    def __init__(self, spark: SparkSession, folder: str, models: Models) -> None:
        super().__init__(spark, folder)
        self.models = models
        self.fact = FactStore(spark, f"{folder}/fact_rentals")
        self.result = self.fact.table

    def prepare(self, stream: DataFrame) -> DataFrame:
        name_map = self._fixed(
            "start_ids", staging.station_name_map(self.models.sources.hires)
        )
        calendar = self._fixed("calendar", self.models.dim_date)
        duration_cap_sec = self.models.settings.duration_cap_sec
        staged = staging.stg_cycle_hire(
            stream, materialize_lookup(name_map), duration_cap_sec
        )
        return rentals.fact_rentals(staged, rentals.calendar_lookup(calendar))

    def absorb(self, batch: Batch) -> None:
        self.fact.append(batch.rows, batch.marks)

    def read(self) -> DataFrame:
        return self.fact.read()

    def _fixed(self, name: str, lookup_df: DataFrame) -> DataFrame:
        table = Table(self.spark, f"{self.folder}/lookups/{name}")
        if not table.exists():
            table.replace(lookup_df)
        return table.read()
