"""Job entry points that run each graph analysis directly from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.network import pagerank, paths, zones
from spokehouse.sources.feeds import Sources


def station_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score stations by PageRank, weighted by hire volume."""
    return pagerank.compute_station_pagerank(Sources(spark, source_dir).hires)


def ride_time_shortest_paths(
    spark: SparkSession, source_dir: str, origin: int | None = None
) -> DataFrame:
    """Find the shortest ride time to each station from ``origin`` (default: busiest station)."""
    return paths.find_shortest_paths(
        paths.timed_links(Sources(spark, source_dir).hires), origin
    )


def station_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster stations into zones so that most rides start and end in the same zone."""
    sources = Sources(spark, source_dir)
    return zones.assign_station_zones(sources.hires, sources.stations)
