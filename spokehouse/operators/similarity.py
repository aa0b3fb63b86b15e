"""Fuzzy string joins by edit distance, using blocking keys to avoid a cross join.

Each string is split into segments. Two edits affect at most two segments, and can be attributed
to two whose lengths each change by at most one character. The remaining segments are identical
in both strings, so their hash serves as a join key. The number of keys is independent of string
length, the keys cover the whole string, and every pair within the distance shares at least one.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from spokehouse.functions import nested_literal
from spokehouse.operators.frames import union_all
from spokehouse.runtime import checkpoint, repartition_across_cores

_NUM_SEGMENTS = 10
_UNCHANGED, _ANY_GROWTH = (0,), (-1, 0, 1)


def find_closest_matches(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """Match each left ``text`` to its closest right values within ``max_edits``, keeping ties.

    Only unmatched strings are retried at the next edit distance, which is much more expensive.
    """
    matches = []
    for edits in range(max_edits + 1):
        matches.append(checkpoint(join_within_edit_distance(left, right, edits)))
        left = left.join(matches[-1], col("text") == col("left_text"), "anti")
    return union_all(matches)


def join_within_edit_distance(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """Pair ``text`` values within ``max_edits`` as ``left_text``, ``right_text``, ``distance``."""
    left_keys = _generate_blocking_keys(left, max_edits, _ANY_GROWTH).toDF(
        "left_text", "key"
    )
    right_keys = _generate_blocking_keys(right, max_edits, _UNCHANGED).toDF(
        "right_text", "key"
    )
    return (
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
        left_keys.join(right_keys.hint("merge"), "key")
        .select("left_text", "right_text")
        .distinct()
        .withColumn("distance", levenshtein("left_text", "right_text").cast("long"))
        .filter(col("distance") <= max_edits)
    )


def _generate_blocking_keys(
    df: DataFrame, edits: int, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Generate a key per string for each combination of edited segments and length changes."""
    patterns = list(
        product(
            combinations(range(_NUM_SEGMENTS), edits),
            product(length_deltas, repeat=edits),
        )
    )
    edited_segments = col("damage")[0]
    deltas = col("damage")[1]
    original_length = length("text") - sum(deltas[i] for i in range(edits))

    def segment_start(segment: Column) -> Column:
        return floor(segment * original_length / _NUM_SEGMENTS).cast("int")

    unedited, start, shift = [], lit(0), lit(0)
    for i in range(edits):
        unedited.append(
            substr("text", start + shift + 1, segment_start(edited_segments[i]) - start)
        )
        start = segment_start(edited_segments[i] + 1)
        shift = shift + deltas[i]
    unedited.append(F.right("text", original_length - start))
    return (
        repartition_across_cores(df.select("text").distinct(), "text")
        .withColumn(
            "damage", explode(nested_literal(patterns, "array<array<array<int>>>"))
        )
        .filter(original_length >= 0)
        .select("text", xxhash64(original_length, edited_segments, *unedited))
    )
