"""Predict the duration of a one-way hire."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    log2,
    nanvl,
    rint,
)

from spokehouse.functions import coalesce_zero, trips, utc
from spokehouse.models.routes import attach_route_endpoints, route_distance
from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.runtime import checkpoint

# Feature columns and prior count for each effect, in fitting order. Each effect is shrunk towards
# zero, as if this many additional trips had shown no effect.
_EFFECTS = {("distance_band",): 1, ("time_slot",): 20, trips.ROUTE: 10}

_BANDS_PER_DOUBLING = 6
_DOCKING_KM = 0.3
_NO_DISTANCE = -100
_DEFAULT_SEC = 900

# Log durations are summed in fixed point so that the model does not depend on row order.
_FIXED_POINT_SCALE = 10_000


@dataclass(frozen=True)
class DurationModel:
    """A baseline duration, multiplied by factors for distance, time of day and route.

    It is fitted on log durations, so it targets the median and is robust to very long outliers.
    Unseen feature values get a factor of 1, so every trip gets a prediction.
    """

    stations: DataFrame
    typical: int
    effects: dict[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, rides: DataFrame, stations: DataFrame) -> Self:
        """Aggregate rides by route and time slot in one pass, then fit on the aggregates."""
        sums = rides.groupBy(*trips.ROUTE, _time_slot().alias("time_slot")).agg(
            count("*").alias("rides"),
            F.sum(rint(log("duration") * _FIXED_POINT_SCALE)).alias("rest"),
        )
        stats = checkpoint(_with_distance_band(sums, stations))
        mean = stats.agg(F.sum("rest") / F.sum("rides")).first()[0]
        intercept = round(
            math.log(_DEFAULT_SEC) * _FIXED_POINT_SCALE if mean is None else mean
        )

        stats = stats.withColumn("effect", lit(intercept))
        effects = {}
        for keys, prior_count in _EFFECTS.items():
            stats = stats.withColumn("rest", col("rest") - col("rides") * col("effect"))
            effect = rint(F.sum("rest") / (F.sum("rides") + prior_count)).alias(
                "effect"
            )
            effects[keys] = broadcast_if_small(stats.groupBy(*keys).agg(effect))
            stats = stats.drop("effect").join(effects[keys], list(keys))
        return cls(stations, intercept, effects)

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add ``predicted_sec``, using only the start time and the start and end stations."""
        scored = _with_distance_band(rides, self.stations).withColumns(
            {"time_slot": _time_slot(), "logarithm": lit(self.typical)}
        )
        for keys, effects in self.effects.items():
            scored = (
                scored.join(effects, list(keys), "left")
                .withColumn("logarithm", col("logarithm") + coalesce_zero("effect"))
                .drop("effect")
            )
        seconds = exp(col("logarithm") / _FIXED_POINT_SCALE)
        return scored.select(*rides.columns, seconds.alias("predicted_sec"))


def get_valid_duration_rides(hires: DataFrame) -> DataFrame:
    """Return distinct one-way hires with a plausible duration."""
    rides = hires.filter(trips.is_plausible_one_way_ride())
    return rides.select("rental_id", "start_date", *trips.ROUTE, "duration").distinct()


def _time_slot() -> Column:
    """Bucket the start time into three-hour slots, separately for weekdays and weekends."""
    return floor(utc.hour_by_day_type("start_date") / 3)


def _with_distance_band(routes: DataFrame, stations: DataFrame) -> DataFrame:
    km = nanvl(route_distance(), lit(None))
    band = coalesce(
        floor(log2(km + _DOCKING_KM) * _BANDS_PER_DOUBLING), lit(_NO_DISTANCE)
    )
    with_endpoints = attach_route_endpoints(routes, stations)
    return with_endpoints.select(*routes.columns, band.alias("distance_band"))
