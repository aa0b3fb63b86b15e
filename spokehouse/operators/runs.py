"""Exact counts per integer, aggregated in one row per fixed-size run of consecutive integers.

Grouping by a high-cardinality key hashes and shuffles about one row per input row. For dense
keys such as sequential IDs, one row per run with a counter for each integer greatly reduces the
rows shuffled. Sparse keys are still counted exactly, but take one row each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from spokehouse.functions import coalesce_zero

RUN_LENGTH = 1 << 4


def start(number: Column) -> Column:
    """Return the first integer of the run containing ``number``."""
    return number.bitwiseAND(-RUN_LENGTH)


def offset_in_run(number: Column) -> Column:
    """Return the offset of ``number`` from the start of its run."""
    return number.bitwiseAND(RUN_LENGTH - 1)


def sum_weights_per_number(
    df: DataFrame, number: Column, weights: Sequence[Column]
) -> DataFrame:
    """Return the weight ``sums`` for each ``number`` in a non-empty run, or 0 if it has no rows.

    Rows with a null number form their own run of null numbers, so the sums cover every row.
    """
    sums_by_offset = [
        array(*(F.sum(when(is_at_offset, weight).otherwise(0)) for weight in weights))
        for is_at_offset in (
            coalesce_zero(offset_in_run(number)) == n for n in range(RUN_LENGTH)
        )
    ]
    return (
        df.groupBy(start(number).alias("start"))
        .agg(array(*sums_by_offset).alias("places"))
        .select("start", posexplode("places").alias("place", "sums"))
        .select((col("start") + col("place")).alias("number"), "sums")
    )
