"""Exact medians from value counts, so no task has to hold all of a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, shiftright, when

from spokehouse.operators import runs


def upper_half_value(
    value_col: str, count_col: str, group_cols: Sequence[str]
) -> Column:
    """Null out values below the group's lower median, so the minimum result is the median."""
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return when(
        2 * F.sum(count_col).over(window) >= F.sum(count_col).over(full_window),
        col(value_col),
    )


def cumulative_counts(value: Column) -> Column:
    """Aggregate a run of consecutive integers into an array of counts at or below each integer."""
    offset = runs.offset_in_run(value)
    return array(*(count(when(offset <= n, 1)) for n in range(runs.RUN_LENGTH)))


def with_upper_half(
    df: DataFrame, start_col: str, counts_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``upper_half`` to each (group, run) row from its start and ``cumulative_counts``."""
    *prefix_counts, run_count = (col(counts_col)[n] for n in range(runs.RUN_LENGTH))
    window = Window.partitionBy(*group_cols).orderBy(start_col)
    running_total, total = (
        F.sum(run_count).over(window.rowsBetween(Window.unboundedPreceding, frame_end))
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    rank_in_run = col("_needed")
    offset = sum(
        (prefix_count < rank_in_run).cast("int") for prefix_count in prefix_counts
    )
    return (
        df.withColumn("_needed", shiftright(total + 1, 1) - (running_total - run_count))
        .withColumn(
            "upper_half", when(run_count >= rank_in_run, col(start_col) + offset)
        )
        .drop("_needed")
    )
