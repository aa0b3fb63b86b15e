"""Streaming usage totals and risk tier for each bike."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from spokehouse.functions import coalesce_false, coalesce_zero, trips, utc
from spokehouse.settings import DEFAULTS, Settings
from spokehouse.sources.table import Table
from spokehouse.streaming.base import Batch, Ledger, StreamJob

_RIDE_COLUMNS = ["rental_id", "bike_id", "duration"]


class BikeRisk(StreamJob):
    """Accumulates usage per bike, dropping duplicate rides regardless of how late they arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self.counted_rides = Ledger(spark, f"{folder}/counted_rides")
        self.result = Table(spark, f"{folder}/odometers")

    def absorb(self, batch: Batch) -> None:
        hires = batch.rows.filter(isnotnull("bike_id"))
        rides = hires.filter(trips.is_ride()).select(*_RIDE_COLUMNS).distinct()
        if (counted_rides := self.counted_rides.recall(batch)) is not None:
            rides = rides.join(counted_rides, _RIDE_COLUMNS, "anti")
        usage = self.counted_rides.record(rides, batch).select(
            "bike_id", lit(1).alias("rides"), col("duration").alias("ridden_sec")
        )
        activity = hires.select(
            "bike_id",
            col("start_date").alias("last_seen"),
            trips.ends_at_workshop().alias("has_workshop_record"),
        )
        metrics = usage.unionByName(activity, allowMissingColumns=True)
        if self.result.exists():
            metrics = metrics.unionByName(self.read().drop("risk_tier"))
        bike_totals = metrics.groupBy("bike_id").agg(
            coalesce_zero(F.sum("rides")).alias("rides"),
            coalesce_zero(F.sum("ridden_sec")).alias("ridden_sec"),
            F.max("last_seen").alias("last_seen"),
            coalesce_false(F.max("has_workshop_record")).alias("has_workshop_record"),
        )
        exceeds_ride_limit = col("rides") > self.settings.retirement_rentals
        exceeds_hour_limit = (
            col("ridden_sec") > self.settings.retirement_hours * utc.HOUR_SEC
        )
        tier = trips.risk_tier(
            exceeds_ride_limit | exceeds_hour_limit, col("has_workshop_record")
        )
        self.result.replace(bike_totals.withColumn("risk_tier", tier), batch.marks)
