"""Predict which bikes will need a workshop visit."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofyear,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    quarter,
)

from spokehouse.functions import coalesce_false, trips, utc
from spokehouse.runtime import checkpoint

# Each bike's visit rate is smoothed with a prior of one visit per this many hires.
_PRIOR_HIRES_PER_VISIT = 500
_REGULARISATION = 0.01

# Fallback when training data is insufficient: the odds are last year's hires times the visit rate.
_UNTRAINED_WEIGHTS = [0.0, 1.0, 0.0, 0.0, 1.0]


def predict_workshop_visit_risk(hires: DataFrame, year: int) -> DataFrame:
    """Predict the ``risk`` of a workshop visit in ``year`` for each bike used the year before.

    A logistic regression is trained on year-end usage and service history from all earlier years.
    The returned ``visited`` column is the actual outcome in ``year`` and is not used by the model.
    """
    history = hires.filter(
        col("start_date") < utc.midnight_literal(date(year + 1, 1, 1))
    )
    bike_years = checkpoint(
        _build_bike_year_features(history).filter(col("year") < year)
    )
    weights, intercept = _fit_logistic_regression(
        bike_years.filter(col("year") < year - 1)
    )
    terms = [col("features")[index] * weight for index, weight in enumerate(weights)]
    log_odds = sum(terms, lit(intercept))
    return bike_years.filter(col("year") == year - 1).select(
        "bike_id", "hires_to_date", "visited", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def _build_bike_year_features(hires: DataFrame) -> DataFrame:
    """Build year-end ``features`` per bike, with a ``visited`` label for the following year."""
    day = utc.day("start_date")
    yearly_usage = (
        hires.filter(isnotnull("bike_id"))
        .groupBy("bike_id", utc.year("start_date").alias("year"))
        .agg(
            count("*").alias("hires"),
            count_if(quarter(day) == 4).alias("recent_hires"),
            count_if(trips.ends_at_workshop()).alias("visits"),
            (366 - dayofyear(F.max(day))).alias("idle_days"),
        )
    )
    by_year = Window.partitionBy("bike_id").orderBy("year")

    def running_total(column: str) -> Column:
        return F.sum(column).over(by_year)

    visit_rate = (running_total("visits") + 1) / (
        running_total("hires") + _PRIOR_HIRES_PER_VISIT
    )
    count_features = ("recent_hires", "hires", "idle_days", running_total("hires"))
    return yearly_usage.select(
        "bike_id",
        "year",
        running_total("hires").alias("hires_to_date"),
        array(*map(log1p, count_features), log(visit_rate)).alias("features"),
        coalesce_false(F.sum("visits").over(by_year.rangeBetween(1, 1)) > 0).alias(
            "visited"
        ),
    )


def _fit_logistic_regression(examples: DataFrame) -> tuple[list[float], float]:
    """Return the fitted weights and intercept, or defaults if there are fewer than two classes."""
    if examples.select("visited").distinct().count() < 2:
        return _UNTRAINED_WEIGHTS, 0.0
    training = examples.select(
        array_to_vector("features").alias("features"),
        col("visited").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(training)
    # Round for reproducibility, since the last digits depend on task completion order.
    return [round(float(weight), 4) for weight in model.coefficients], round(
        model.intercept, 4
    )
