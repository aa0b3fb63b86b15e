"""Equal-width histograms with exact bin edges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from spokehouse.functions import exact, coalesce_zero
from spokehouse.runtime import checkpoint


def compute_histogram(
    df: DataFrame, measures: Sequence[str], bins: int, decimals: int
) -> DataFrame:
    """Count each measure's non-null values in ``bins`` equal-width bins from its min to its max.

    Values have at most ``decimals`` decimal places and are binned as scaled integers, so a value on
    an edge always falls in the higher bin. The last bin includes its upper edge, empty bins are
    included, and a zero-width range is first padded by 0.5 on each side.
    """
    scale = 10**decimals
    value_counts = checkpoint(
        df.unpivot([], list(measures), "measure", "value")
        .filter(isnotnull("value"))
        .groupBy("measure", exact.to_scaled_int("value", decimals).alias("units"))
        .count()
    )
    min_value = F.min("units")
    max_value = F.max("units")
    padding = when(min_value == max_value, scale / 2).otherwise(0)
    ranges = value_counts.groupBy("measure").agg(
        (min_value - padding).alias("low"),
        (max_value - min_value + 2 * padding).alias("width"),
    )
    low, width = col("low"), col("width")
    bin_number = least(floor((col("units") - low) * bins / width) + 1, lit(bins))
    bin_counts = (
        value_counts.join(ranges, "measure")
        .groupBy("measure", bin_number.alias("bin"))
        .agg(F.sum("count").alias("count"))
    )

    def get_bin_edge(index: Column) -> Column:
        return (low * bins + width * index) / (bins * scale)

    return (
        ranges.withColumn("bin", explode(sequence(lit(1).cast("long"), lit(bins))))
        .join(bin_counts, ["measure", "bin"], "left")
        .select(
            "measure",
            "bin",
            get_bin_edge(col("bin") - 1).alias("bin_low"),
            get_bin_edge(col("bin")).alias("bin_high"),
            coalesce_zero("count").alias("count"),
        )
    )
