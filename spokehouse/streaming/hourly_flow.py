"""Streaming departure and arrival counts per station and clock hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.functions import utc
from spokehouse.models.stations import get_timed_movements
from spokehouse.sources.table import Table
from spokehouse.streaming.base import Batch, StreamJob, add_to_totals


class StationHourlyFlow(StreamJob):
    """Aggregates movements by event-time hour, regardless of how late they arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.result = Table(spark, f"{folder}/flow", partition_by="month")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_timed_movements(stream).select(
            "station_id",
            utc.hour_start("moved_at").alias("hour_start"),
            utc.month("moved_at").alias("month"),
            "departures",
            "arrivals",
            (col("departures") - col("arrivals")).alias("net_flow"),
        )

    def absorb(self, batch: Batch) -> None:
        add_to_totals(
            self.result, batch.rows, ["station_id", "hour_start", "month"], batch.marks
        )

    def read(self) -> DataFrame:
        return self.result.read().drop("month")
