"""Resolve missing end station ids and group ids that refer to the same station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from spokehouse.functions import first_match, utc
from spokehouse.operators.components import with_connected_component
from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.operators.timeline import Timeline, estimate_num_partitions
from spokehouse.repair.station_names import extract_station_references
from spokehouse.runtime import checkpoint

_NAME, _ID = "end_station_name", "end_station_id"


def resolve_end_station_ids(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolve the end station id for each hire that has an end station name but no id.

    A name's id can change over time, so use the latest id seen with the name as of the hire's
    start. If there is none, fall back to the snapshot. Ties go to the smallest id.
    """
    named_hires = hires.filter(isnotnull(_NAME))
    unresolved = named_hires.filter(isnull(_ID)).select(
        "rental_id", "start_date", _NAME
    )
    lookup_keys = unresolved.select(_NAME, "start_date").distinct()
    events = lookup_keys.unionByName(
        _get_name_id_observations(named_hires), allowMissingColumns=True
    )
    as_of = Timeline(
        _NAME, slice_sec=utc.DAY_SEC, tasks=estimate_num_partitions(hires)
    ).so_far(
        events.withColumn("is_question", isnull(_ID)),
        ["start_date", "is_question"],
        F.max,
        latest=when(isnotnull(_ID), struct("start_date", _ID)),
    )
    snapshot = stations.groupBy(col("name").alias(_NAME)).agg(
        F.min("id").alias("listed_id")
    )
    methods = {"history": isnotnull("latest"), "snapshot": isnotnull("listed_id")}
    return (
        unresolved.join(as_of.filter("is_question"), lookup_keys.columns)
        .join(snapshot, _NAME, "left")
        .select(
            *unresolved.columns,
            coalesce(f"latest.{_ID}", "listed_id").alias("resolved_end_id"),
            first_match(methods, "unresolved").alias("method"),
        )
    )


def _get_name_id_observations(named_hires: DataFrame) -> DataFrame:
    """Return the id per name and timestamp, keeping only the earliest for names with a single id."""
    observations = named_hires.filter(isnotnull(_ID)).select(_NAME, "start_date", _ID)
    name_summary = checkpoint(
        observations.groupBy(_NAME).agg(
            F.min("start_date").alias("start_date"),
            F.min(_ID).alias(_ID),
            (F.min(_ID) != F.max(_ID)).alias("is_ambiguous"),
        )
    )
    ambiguous_names = broadcast_if_small(
        name_summary.filter("is_ambiguous").select(_NAME)
    )
    ambiguous = observations.join(ambiguous_names, _NAME, "semi")
    unambiguous = name_summary.filter(~col("is_ambiguous")).drop("is_ambiguous")
    return (
        ambiguous.groupBy(_NAME, "start_date")
        .agg(F.min(_ID).alias(_ID))
        .unionByName(unambiguous)
    )


def group_station_identities(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Group station ids into connected components linked by shared names."""
    id_name_pairs = checkpoint(
        extract_station_references(hires)
        .union(stations.select("id", "name"))
        .filter(isnotnull("station_id") & (col("station_name") != ""))
        .distinct()
    )
    # Link each id to the smallest id with the same name to avoid generating all pairwise edges.
    anchors = id_name_pairs.groupBy("station_name").agg(
        F.min("station_id").alias("anchor")
    )
    with_anchors = id_name_pairs.join(anchors, "station_name")
    vertices = with_anchors.groupBy("station_id").agg(
        count_if(col("station_id") == col("anchor")).alias("anchored_names")
    )
    edges = with_anchors.select("station_id", "anchor").toDF("a", "b")
    members = with_connected_component(vertices, "station_id", edges, "group_id")
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_ids"), F.sum("anchored_names").alias("group_names")
    )
    return members.join(groups, "group_id").select("station_id", *groups.columns)
