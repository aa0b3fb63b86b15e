"""Job entry points that run each model directly on a directory of source feeds.

Predictive models train on the hires before ``year`` and score the rest. Predictions are returned
alongside the actual outcomes, so every run doubles as a holdout evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.functions import utc
from spokehouse.prediction import destination, duration, profiles, workshop
from spokehouse.settings import HOLDOUT_YEAR
from spokehouse.sources.feeds import Sources


def trip_duration_model(
    spark: SparkSession, source_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return the predicted and actual duration of each one-way hire."""
    sources = Sources(spark, source_dir)
    train_df, test_df = _train_test_split(
        duration.get_valid_duration_rides(sources.hires), year
    )
    return duration.DurationModel.fit(train_df, sources.stations).predict(test_df)


def end_station_prediction(
    spark: SparkSession, source_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return each hire's top three predicted end stations, and the actual one where known."""
    sources = Sources(spark, source_dir)
    train_df, test_df = _train_test_split(
        destination.get_started_journeys(sources.hires), year
    )
    return destination.DestinationModel.fit(train_df, sources.stations).predict(test_df)


def workshop_visit_risk(
    spark: SparkSession, source_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return each active bike's probability of a workshop visit, and the actual outcome."""
    return workshop.predict_workshop_visit_risk(Sources(spark, source_dir).hires, year)


def station_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly departure profiles."""
    return profiles.cluster_profiles(
        profiles.build_hourly_profiles(Sources(spark, source_dir).hires)
    )


def _train_test_split(df: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    is_train = col("start_date") < utc.midnight_literal(date(year, 1, 1))
    return df.filter(is_train), df.filter(~is_train)
