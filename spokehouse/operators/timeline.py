"""Skew-tolerant running aggregates over each key's time-ordered rows.

A plain window sorts all rows of a key in one task. A timeline does this only for non-hot keys.
Hot keys are split into time slices that are processed independently, each seeded with one extra
row holding the aggregate of all preceding slices.

The partition count is based on row count. Adaptive query execution uses compressed bytes, which
greatly underestimates the cost of sorting and grouping, and it never adds partitions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import asc, col, desc, lit, when

from spokehouse.functions import utc

HOT_KEY_ROWS_SETTING = "spark.spokehouse.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 15_000
TASK_ROWS_SETTING = "spark.spokehouse.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000
_MAX_HOT_KEYS = 1_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that uses every core and bounds the rows per task."""
    return num_partitions_for_count(df.sparkSession, df.count())


def num_partitions_for_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for a known row count, with at least one partition per core."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


@dataclass(frozen=True)
class Timeline:
    """Partitioning strategy for processing the rows of each non-null ``key`` in time order.

    Attributes:
        busy_keys: Hot keys to split into time slices, or None to slice every key.
        slice_sec: Slice length in seconds.
        tasks: Number of shuffle partitions, or None to let Spark decide.
    """

    key: str
    busy_keys: tuple | None = None
    slice_sec: int = utc.HOUR_SEC
    tasks: int | None = None

    @classmethod
    def fitted_to(cls, df: DataFrame, key: str) -> Self:
        """Detect hot keys in one pass over the key column. Slice all keys if too many are hot."""
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        counts = df.filter(col(key).isNotNull()).groupBy(key).count()
        hot_rows = counts.filter(col("count") > threshold).take(_MAX_HOT_KEYS + 1)
        hot_keys = (
            None
            if len(hot_rows) > _MAX_HOT_KEYS
            else tuple(row[key] for row in hot_rows)
        )
        return cls(key, hot_keys, tasks=estimate_num_partitions(df))

    def gather(self, df: DataFrame, timestamp_col: str | None = None) -> DataFrame:
        """Repartition by key if no key is hot, so later aggregations and windows share a shuffle.

        Otherwise repartition for a grouping by key and ``timestamp_col``, if one is given.
        """
        if self.busy_keys == ():
            return self.dealt(df, self.key)
        return self.dealt(df, self.key, timestamp_col) if timestamp_col else df

    def so_far(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        agg_func: Callable[[str], Column],
        backward: bool = False,
        **values: Column,
    ) -> DataFrame:
        """Add a per-key running aggregate for each of ``values``, excluding the current row.

        Args:
            order_by: A non-null timestamp column, then any tie-breakers, sorted nulls first.
                Rows with the same timestamp share a task, so deduplicate identical rows first.
            agg_func: An aggregate that can merge its own partial results, such as sum, min or max.
                The output is null where there is no preceding value.
            backward: Aggregate over the following rows instead.
        """
        direction = desc if backward else asc
        is_hot = (
            lit(True) if self.busy_keys is None else col(self.key).isin(*self.busy_keys)
        )
        slice_index = when(
            is_hot, utc.epoch_period_index(order_by[0], self.slice_sec)
        ).otherwise(0)
        sliced = df.withColumns({"_slice": slice_index, "_is_row": lit(True), **values})

        def agg_preceding(window: WindowSpec) -> dict[str, Column]:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return {name: agg_func(name).over(preceding) for name in values}

        key_window = Window.partitionBy(self.key).orderBy(direction("_slice"))
        seed_rows = (
            sliced.filter(is_hot)
            .groupBy(self.key, "_slice")
            .agg(
                lit(False).alias("_is_row"),
                *(agg_func(name).alias(name) for name in values),
            )
            .withColumns(agg_preceding(key_window))
        )
        slice_window = Window.partitionBy(self.key, "_slice").orderBy(
            "_is_row", *map(direction, order_by)
        )
        seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
        if self.busy_keys != ():
            seeded = self.dealt(seeded, self.key, "_slice")
        return (
            seeded.withColumns(agg_preceding(slice_window))
            .filter("_is_row")
            .drop("_slice", "_is_row")
        )

    def dealt(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys``, using the timeline's partition count if set."""
        return (
            df.repartition(self.tasks, *keys) if self.tasks else df.repartition(*keys)
        )
