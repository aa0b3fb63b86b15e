"""Interval overlap self-join whose cost scales with its input and output size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, greatest, least, lit, sequence

from spokehouse.functions import coalesce_zero, explode_records
from spokehouse.operators.timeline import Timeline
from spokehouse.runtime import checkpoint, repartition_across_cores

_PAIRS_PER_ROW = 4_096


def find_overlapping_pairs(
    intervals: DataFrame, timeline: Timeline, id_col: str
) -> DataFrame:
    """Find all pairs of intervals with the same key that overlap for a positive duration.

    ``intervals`` must have one row per key and id, with ``start`` before ``end``. Once a key's
    intervals are indexed by start time, those that begin during a given interval form a contiguous
    range: from its own index to that of the last start before its end. An equi-join on the index
    then returns exactly the overlapping pairs, with no candidates to filter out afterwards.
    """
    key = timeline.key
    indexed = checkpoint(_index_overlapping_intervals(intervals, timeline, id_col))

    # Split a long interval's index range into blocks so no single task explodes all its matches.
    last_index = col("last_partner")
    block_start = col("block")
    blocks = sequence(col("number") + 1, last_index, lit(_PAIRS_PER_ROW).cast("long"))
    match_indices = sequence(
        block_start, least(block_start + _PAIRS_PER_ROW - 1, last_index)
    )
    earlier = indexed.filter(last_index > col("number")).withColumn(
        "block", explode(blocks)
    )
    pair_keys = repartition_across_cores(earlier, key, id_col, "block").select(
        key,
        col(id_col).alias("earlier"),
        col("end").alias("earlier_end"),
        explode(match_indices).alias("number"),
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, so it might broadcast all pairs.
    return pair_keys.join(indexed.hint("merge"), [key, "number"]).select(
        key,
        least("earlier", id_col).alias(f"{id_col}_a"),
        greatest("earlier", id_col).alias(f"{id_col}_b"),
        col("start").alias("overlap_start"),
        least("earlier_end", "end").alias("overlap_end"),
    )


def _index_overlapping_intervals(
    intervals: DataFrame, timeline: Timeline, id_col: str
) -> DataFrame:
    """Return overlapping intervals with their index (``number``) and ``last_partner`` index."""
    is_start = col("change") > 0
    endpoints = explode_records(dict(at="start", change=+1), dict(at="end", change=-1))
    events = timeline.so_far(
        intervals.select(timeline.key, id_col, endpoints),
        ["at", "change", id_col],
        F.sum,
        starts_before=is_start.cast("long"),
        open_before=col("change"),
    )
    return (
        events.groupBy(timeline.key, id_col)
        .agg(
            F.min("at").alias("start"),
            F.max("at").alias("end"),
            F.min(coalesce_zero("starts_before")).alias("number"),
            (F.max("starts_before") - 1).alias("last_partner"),
            bool_or(is_start & (col("open_before") > 0)).alias("interrupts"),
        )
        .filter(col("interrupts") | (col("last_partner") > col("number")))
    )
