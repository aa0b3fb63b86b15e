"""Approximate distinct bike and route counts over any range of months, using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from spokehouse.functions import trips, utc

# HyperLogLog with 2**14 registers: at most 16 kB per sketch and a standard error of 0.8 %.
SKETCH_BITS = 14


def build_monthly_sketches(hires: DataFrame) -> DataFrame:
    """Build monthly hire counts and HLL sketches. Rows from separate loads can be merged."""
    has_route = isnotnull("start_station_id") & isnotnull("end_station_id")
    route_hash = when(has_route, xxhash64(*trips.ROUTE))
    return hires.groupBy(utc.month("start_date").alias("month_start")).agg(
        count("*").alias("hires"),
        hll_sketch_agg("bike_id", SKETCH_BITS).alias("bikes"),
        hll_sketch_agg(route_hash, SKETCH_BITS).alias("routes"),
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Return exact hire counts and estimated distinct bikes and routes by month, year and overall."""
    period_labels = [
        date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy")
    ]
    return (
        sketches.withColumn("period", explode(array(*period_labels, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("hires").alias("hires"),
            hll_sketch_estimate(hll_union_agg("bikes")).alias("bikes"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("routes"),
        )
    )
