"""Streaming detection of overdue hires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from spokehouse.functions import first_match, utc
from spokehouse.sources.table import Table
from spokehouse.streaming.base import Batch, Ledger, StreamJob


class OverdueHires(StreamJob):
    """Tracks open hires and late returns, removing a hire when an on-time return arrives.

    The current time is the maximum start time seen in the stream, so replays are deterministic. The
    ledger also stores closed hires, since their open records may still arrive out of order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit_sec: int = utc.DAY_SEC
    ) -> None:
        super().__init__(spark, folder)
        self.limit_sec = limit_sec
        self.hires = Ledger(spark, f"{folder}/hires")
        self.result = Table(spark, f"{folder}/watchlist")

    def absorb(self, batch: Batch) -> None:
        hires = self.hires.record(_aggregate_per_rental(batch.rows), batch)
        if (history := self.hires.recall(batch)) is not None:
            unaffected = (
                self.result.read().drop("status").join(history, "rental_id", "anti")
            )
            hires = _aggregate_per_rental(hires.unionByName(history)).unionByName(
                unaffected
            )

        previous_event_time = lit(self.result.marks().get("clock"))
        latest_start = F.max(unix_micros("start_date"))
        event_time = batch.rows.agg(
            greatest(latest_start, previous_event_time)
        ).first()[0]
        elapsed_sec = utc.seconds_between(
            "start_date", timestamp_micros(lit(event_time).cast("long"))
        )
        is_open = isnull("end_date")
        is_late = utc.seconds_between("start_date", "end_date") > self.limit_sec
        status_rules = {
            "returned_late": is_late,
            "still_out": is_open & (elapsed_sec > self.limit_sec),
        }
        watchlist = hires.filter(is_open | is_late).withColumn(
            "status", first_match(status_rules)
        )
        self.result.replace(watchlist, batch.marks | {"clock": event_time})

    def read(self) -> DataFrame:
        return self.result.read().filter(isnotnull("status"))


def _aggregate_per_rental(records: DataFrame) -> DataFrame:
    return records.groupBy("rental_id").agg(
        F.min("bike_id").alias("bike_id"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    )
