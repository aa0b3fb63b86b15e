"""Cluster stations by their hourly demand profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    ntile,
    sequence,
    struct,
    transform,
)

from spokehouse.functions import coalesce_zero, utc
from spokehouse.operators.kmeans import kmeans
from spokehouse.runtime import checkpoint

# A profile has a slot for each weekday hour, then one for each weekend hour.
_NUM_SLOTS = 48

# K-means is initialised from two rankings: weekday morning share and weekend daytime share.
_DISCRIMINATIVE_SLOTS = (range(6, 10), range(24 + 9, 24 + 19))


def build_hourly_profiles(hires: DataFrame, min_departures: int = 20) -> DataFrame:
    """Build a ``vector`` of 48 hourly departure shares for each station with enough departures."""
    slot = utc.hour_by_day_type("start_date")
    station_counts = (
        hires.filter(isnotnull("start_station_id"))
        .groupBy(col("start_station_id").alias("station_id"), slot.alias("slot"))
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("departures"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
        )
        .filter(col("departures") >= min_departures)
    )
    shares = transform(
        sequence(lit(0), lit(_NUM_SLOTS - 1)),
        lambda slot: coalesce_zero(col("by_slot")[slot]) / col("departures"),
    )
    return station_counts.select("station_id", "departures", shares.alias("vector"))


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Cluster station profiles with k-means, labelling each cluster by its smallest station id."""
    shares = [
        sum(col("vector")[slot] for slot in slots) for slots in _DISCRIMINATIVE_SLOTS
    ]
    splits = [ntile(k).over(Window.orderBy(share, "station_id")) for share in shares]
    clustered = kmeans(checkpoint(profiles.withColumn("splits", array(*splits))), k)
    cluster_ids = clustered.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id")
    )
    labelled = clustered.join(cluster_ids, "cluster")
    return labelled.select("station_id", "departures", "cluster_id", "distance")
