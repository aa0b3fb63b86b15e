"""Exact k-nearest-neighbour search on the globe, using equi-joins on a multi-resolution grid."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from spokehouse.functions import nested_literal, geo
from spokehouse.operators.frames import top_k_per_group

_FINEST_CELL_KM = 0.05
_GLOBAL_LEVEL = 18
_LEVEL_STEP = 2
_CELL_KEYS = ["level", "cell_x", "cell_y", "cell_z"]


def find_k_nearest(
    points: DataFrame,
    places: DataFrame,
    k: int,
    admits: Column | bool = True,
    always: Column | bool = True,
) -> DataFrame:
    """Return the ``k`` nearest places to each point, with no distance limit.

    Both inputs need ``id``, ``latitude`` and ``longitude``. The result has ``point_id``,
    ``place_id``, ``distance_km`` rounded to two decimals, and ``rank`` by distance, then by id.

    Cell size doubles at each grid level. A first pass uses cell counts to find the finest level
    at which a point has ``k`` places in its 27-cell neighbourhood. Those are at most 3.5 cells
    away, so searching with cells four times the size is guaranteed to find every place that is
    nearer or rounds to the same distance.

    Args:
        admits: Predicate on the ``point`` and ``place`` structs that selects eligible pairs.
        always: Predicate on ``place`` that selects places known to be eligible for every point.
            Only those are used to bound the search.
    """
    all_levels = explode(sequence(lit(0), lit(_GLOBAL_LEVEL + _LEVEL_STEP)))
    points = points.select(struct("*").alias("point"), "latitude", "longitude")
    place_index = (
        places.select(
            struct("*").alias("place"),
            "latitude",
            "longitude",
            all_levels.alias("level"),
        )
        .withColumns(_grid_cell_columns())
        .select("place", *_CELL_KEYS)
    )
    min_level_with_k = F.min(when(col("around") >= k, col("level")))
    search_levels = (
        _explode_neighbour_cells(points.withColumn("level", all_levels))
        .join(
            place_index.groupBy(*_CELL_KEYS).agg(count_if(lit(always)).alias("count")),
            _CELL_KEYS,
        )
        .groupBy(*points.columns, "level")
        .agg(F.sum("count").alias("around"))
        .groupBy(*points.columns)
        .agg(
            (coalesce(min_level_with_k, lit(_GLOBAL_LEVEL)) + _LEVEL_STEP).alias(
                "level"
            )
        )
    )
    distance = F.round(
        geo.distance_km("latitude", "longitude", "place.latitude", "place.longitude"), 2
    )
    candidates = (
        _explode_neighbour_cells(search_levels)
        .join(place_index, _CELL_KEYS)
        .filter(lit(admits))
        .select("point.id", "place.id", distance)
        .toDF("point_id", "place_id", "distance_km")
    )
    return top_k_per_group(candidates, ["point_id"], ["distance_km", "place_id"], k)


def _grid_cell_columns() -> dict[str, Column]:
    cell_size = _FINEST_CELL_KM * F.pow(2, "level")
    return {
        f"cell_{axis}": floor(km / cell_size) for axis, km in geo.cartesian_km().items()
    }


def _explode_neighbour_cells(points: DataFrame) -> DataFrame:
    offsets = nested_literal(list(product((-1, 0, 1), repeat=3)), "array<array<int>>")
    return (
        points.withColumns(_grid_cell_columns())
        .withColumn("step", explode(offsets))
        .withColumns(
            {name: col(name) + col("step")[i] for i, name in enumerate(_CELL_KEYS[1:])}
        )
    )
