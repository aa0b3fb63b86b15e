"""The drill-down cube over year, season, segment and start station."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    grouping,
    grouping_id,
    inline,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)

from spokehouse.functions import coalesce_zero, trips, utc
from spokehouse.models.dates import SEASONS

DIMENSIONS = ("year", "season", "trip_segment", "start_station_id")

# All season and segment values in the cube. Season has an extra slot for nulls in the data, and the
# last null of each tuple represents its subtotal.
_SEASON_SLOTS = (*SEASONS, None, None)
_SEGMENT_SLOTS = (*trips.SEGMENTS, None)
_ANY_SEASON = len(_SEASON_SLOTS) - 1
_ANY_SEGMENT = len(_SEGMENT_SLOTS) - 1


def build_demand_cube(fact: DataFrame) -> DataFrame:
    """Aggregate rentals, exact distinct bikes and total seconds for all 16 grouping sets.

    ``level`` is a bitmask of the rolled-up dimensions: 8 for year, 4 for season, 2 for segment
    and 1 for station. It distinguishes subtotals from nulls in the data.
    """
    rentals = fact.withColumn("year", utc.year("start_date"))
    totals = (
        rentals.groupBy(*DIMENSIONS)
        .agg(count("*").alias("rentals"), F.sum("duration_sec").alias("total_sec"))
        .cube(*DIMENSIONS)
        .agg(grouping_id().alias("level"), *_sum_measures("rentals", "total_sec"))
    )
    return (
        totals.unionByName(_count_distinct_bikes(rentals), allowMissingColumns=True)
        .groupBy("level", *DIMENSIONS)
        .agg(*_sum_measures("rentals", "bikes", "total_sec"))
    )


def _count_distinct_bikes(rentals: DataFrame) -> DataFrame:
    """Count distinct bikes per cell without shuffling the 16x row expansion of a plain cube.

    Seasons and segments form only 42 cells, including subtotals, so one bitmask can record the
    cells a bike appears in. That leaves four grouping sets, and bikes are counted by summing bits.
    """
    season_index = _slot_index("season", _SEASON_SLOTS[:_ANY_SEASON])
    segment_index = _slot_index("trip_segment", _SEGMENT_SLOTS[:_ANY_SEGMENT])
    cell_mask = sum(
        call_function("shiftleft", lit(1).cast("long"), lit(_cell_bit_index(*slots)))
        for slots in product((season_index, _ANY_SEASON), (segment_index, _ANY_SEGMENT))
    )
    grouping_sets = [["year", "start_station_id"], ["year"], ["start_station_id"], []]
    year_station_level = 8 * grouping("year") + grouping("start_station_id")
    bike_masks = (
        rentals.filter(isnotnull("bike_id"))
        .select("year", "start_station_id", "bike_id", cell_mask.alias("cells"))
        .groupingSets(
            [[*keys, "bike_id"] for keys in grouping_sets], *grouping_sets[0], "bike_id"
        )
        .agg(year_station_level.alias("place_level"), bit_or("cells").alias("cells"))
    )
    slots = product(range(len(_SEASON_SLOTS)), range(len(_SEGMENT_SLOTS)))
    return (
        bike_masks.groupBy("place_level", *grouping_sets[0])
        .agg(array(*(_count_cell(*cell) for cell in slots)).alias("cells"))
        .select(*grouping_sets[0], inline("cells"))
        .filter(col("bikes") > 0)
    )


def _count_cell(season: int, segment: int) -> Column:
    level = col("place_level") + (
        4 * (season == _ANY_SEASON) + 2 * (segment == _ANY_SEGMENT)
    )
    return struct(
        level.alias("level"),
        lit(_SEASON_SLOTS[season]).alias("season"),
        lit(_SEGMENT_SLOTS[segment]).alias("trip_segment"),
        F.sum(bit_get("cells", lit(_cell_bit_index(season, segment)))).alias("bikes"),
    )


def _slot_index(column: str, values: tuple[str | None, ...]) -> Column:
    """Return the column value's index in ``values``. Unknown values raise to avoid miscounting."""
    indices = [when(col(column).eqNullSafe(value), i) for i, value in enumerate(values)]
    return coalesce(*indices, raise_error(f"The cube has no cell for this {column}"))


def _cell_bit_index(season: Column | int, segment: Column | int) -> Column | int:
    return season * len(_SEGMENT_SLOTS) + segment


def _sum_measures(*measures: str) -> list[Column]:
    return [coalesce_zero(F.sum(measure)).alias(measure) for measure in measures]
