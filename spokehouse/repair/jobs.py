"""Job entry points that run repairs directly on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.repair import duplicates, station_ids, station_names
from spokehouse.sources.feeds import Sources


def dedupe_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate hires, keeping the latest-ending record for each rental id."""
    return duplicates.dedupe_rentals(Sources(spark, source_dir).hires)


def resolve_end_station_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve missing end station ids from end station names where possible."""
    sources = Sources(spark, source_dir)
    return station_ids.resolve_end_station_ids(sources.hires, sources.stations)


def station_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group ids that refer to the same station across name and id changes."""
    sources = Sources(spark, source_dir)
    return station_ids.group_station_identities(sources.hires, sources.stations)


def match_unknown_station_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a matching station for each name with no known id."""
    return station_names.match_unknown_names(Sources(spark, source_dir).hires)


def station_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's names with their validity periods."""
    return station_names.build_name_history(Sources(spark, source_dir).hires)
