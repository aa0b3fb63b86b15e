"""Predict the end station of a hire."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    row_number,
    when,
    xxhash64,
)

from spokehouse.functions import nested_literal, geo, coalesce_zero, trips
from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.runtime import checkpoint

NUM_PREDICTIONS = 3
_RANKS = range(1, NUM_PREDICTIONS + 1)

# Features known when a hire starts, from coarse to fine. Each level includes the previous ones.
_CONTEXT_COLUMNS = ("area", "start_station_id", "trip_segment")
_AREA_KM = 2

# Prior strength: at this many hires, a context's own counts and its parent have equal weight.
_PRIOR_HIRES = 50


@dataclass(frozen=True)
class DestinationModel:
    """Hierarchical model of the top end stations by network, area, station and station segment.

    Each context's probabilities are its own counts smoothed towards its parent context.
    Predictions back off to the most specific context seen in training.
    """

    stations: DataFrame
    network_guesses: list[int]
    guesses_by_depth: list[DataFrame]

    @classmethod
    def fit(cls, journeys: DataFrame, stations: DataFrame) -> Self:
        """Fit the model in one pass over the journeys with a known end station."""
        labelled = journeys.filter(isnotnull("end_station_id"))
        counts = labelled.groupBy(
            *trips.ROUTE, trips.trip_segment().alias("trip_segment")
        ).count()
        counts = checkpoint(_with_area(counts, stations))

        share = col("count") / F.sum("count").over(Window.partitionBy())
        probs = _rank_destinations(_sum_destination_counts(counts, []), share, [])
        network_top_ids = [
            row.end_station_id for row in probs.orderBy("rank").take(NUM_PREDICTIONS)
        ]
        lookups = []
        for depth in range(1, len(_CONTEXT_COLUMNS) + 1):
            context_cols = list(_CONTEXT_COLUMNS[:depth])
            contexts = counts.select(*context_cols).distinct()
            if lookups:
                parent_top = contexts.join(
                    _filter_top_destinations(probs), context_cols[:-1]
                )
            else:
                network_top = explode(nested_literal(network_top_ids, "array<long>"))
                parent_top = contexts.withColumn("end_station_id", network_top)
            probs = _estimate_context_probabilities(
                counts, parent_top, probs, context_cols
            )
            lookups.append(
                broadcast_if_small(_pivot_top_destinations(probs, context_cols))
            )
        return cls(stations, network_top_ids, lookups)

    def predict(self, journeys: DataFrame) -> DataFrame:
        """Add predictions ``guess_1`` to ``guess_3``, using only the start station and time."""
        scored = _with_area(
            journeys.withColumn("trip_segment", trips.trip_segment()), self.stations
        )
        network_top = nested_literal(self.network_guesses, "array<long>")
        scored = scored.withColumns(
            {f"guess_{n}": get(network_top, n - 1) for n in _RANKS}
        )
        for depth, lookup in enumerate(self.guesses_by_depth, start=1):
            scored = (
                scored.join(lookup, list(_CONTEXT_COLUMNS[:depth]), "left")
                .withColumns(
                    {f"guess_{n}": coalesce(f"end_{n}", f"guess_{n}") for n in _RANKS}
                )
                .select(*scored.columns)
            )
        return scored.select(*journeys.columns, *(f"guess_{n}" for n in _RANKS))


def get_started_journeys(hires: DataFrame) -> DataFrame:
    """Return distinct hires with a start station, whether or not the end station is known."""
    started = hires.filter(isnotnull("start_station_id"))
    return started.select("rental_id", "start_date", *trips.ROUTE).distinct()


def _with_area(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the grid cell of the start station. Stations without coordinates share one area."""
    cell = xxhash64(*(floor(km / _AREA_KM) for km in geo.cartesian_km().values()))
    areas = stations.filter(geo.has_finite_coordinates()).select(
        "id", cell.alias("area")
    )
    joined = df.join(areas, col("start_station_id") == col("id"), "left").drop("id")
    return joined.withColumn("area", coalesce_zero("area"))


def _estimate_context_probabilities(
    counts: DataFrame,
    parent_top: DataFrame,
    parent_probs: DataFrame,
    context_cols: list[str],
) -> DataFrame:
    """Estimate the smoothed probability of each candidate end station in each context.

    Candidates are the destinations observed in the context plus the parent's top destinations,
    ``parent_top``. Any other unobserved destination would rank below the latter.
    """
    candidates = _sum_destination_counts(
        counts.unionByName(parent_top, allowMissingColumns=True), context_cols
    )
    smoothed_count = col("count") + _PRIOR_HIRES * col("chance")
    prob = smoothed_count / (
        F.sum("count").over(Window.partitionBy(*context_cols)) + _PRIOR_HIRES
    )
    return _rank_destinations(
        candidates.join(parent_probs, [*context_cols[:-1], "end_station_id"]),
        prob,
        context_cols,
    )


def _sum_destination_counts(counts: DataFrame, context_cols: list[str]) -> DataFrame:
    return counts.groupBy(*context_cols, "end_station_id").agg(
        coalesce_zero(F.sum("count")).alias("count")
    )


def _rank_destinations(
    candidates: DataFrame, prob: Column, context_cols: list[str]
) -> DataFrame:
    """Rank by probability within each context, which has at most one row per end station."""
    rank_window = Window.partitionBy(*context_cols).orderBy(
        desc("chance"), "end_station_id"
    )
    scored = candidates.select(*context_cols, "end_station_id", prob.alias("chance"))
    return checkpoint(scored.withColumn("rank", row_number().over(rank_window)))


def _filter_top_destinations(ranked: DataFrame) -> DataFrame:
    return ranked.filter(col("rank") <= NUM_PREDICTIONS)


def _pivot_top_destinations(ranked: DataFrame, context_cols: list[str]) -> DataFrame:
    station_by_rank = {n: when(col("rank") == n, col("end_station_id")) for n in _RANKS}
    columns = [
        F.max(station).alias(f"end_{n}") for n, station in station_by_rank.items()
    ]
    return _filter_top_destinations(ranked).groupBy(*context_cols).agg(*columns)
