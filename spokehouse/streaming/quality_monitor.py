"""Data quality monitoring for the hire feed over sliding seven-day windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull

from spokehouse.functions import trips, utc
from spokehouse.sources.table import Table
from spokehouse.streaming.base import Batch, StreamJob

# Null-count metrics that can trigger the alert, mapped to the ID column each one checks.
_NULL_ID_METRICS = {
    "null_start_ids": "start_station_id",
    "null_end_ids": "end_station_id",
    "null_bike_ids": "bike_id",
}


class QualityMonitor(StreamJob):
    """Counts defects in sliding windows starting each midnight, and alerts on high null ID rates.

    The state store holds one row per day, which is small enough to retain indefinitely. Overlapping
    windows are rolled up from those rows, so each hire is aggregated once instead of once per window.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, window_days: int = 7, alert_pct: int = 5
    ) -> None:
        super().__init__(spark, folder)
        self.window_days = window_days
        self.alert_pct = alert_pct
        self.result = Table(spark, f"{folder}/defects")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(utc.day("start_date").alias("day")).agg(
            count("*").alias("hires"),
            *(
                count_if(isnull(column)).alias(name)
                for name, column in _NULL_ID_METRICS.items()
            ),
            count_if(trips.never_returned()).alias("incomplete_trips"),
            count_if(col("duration") <= 0).alias("invalid_durations"),
        )

    def absorb(self, batch: Batch) -> None:
        metric_cols = batch.rows.drop("day").columns
        window = F.window(utc.midnight("day"), f"{self.window_days} days", "1 day")
        alert = 100 * greatest(*_NULL_ID_METRICS) > self.alert_pct * col("hires")
        window_metrics = (
            batch.rows.groupBy(window)
            .agg(*(F.sum(name).alias(name) for name in metric_cols))
            .select(
                col("window.start").alias("window_start"),
                *metric_cols,
                alert.alias("alert"),
            )
        )
        self.result.replace(window_metrics, batch.marks)
