"""Dependency graph of the warehouse models and their source feeds."""

import operator
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from spokehouse.functions import utc
from spokehouse.models import (
    bikes,
    dates,
    incomplete,
    maintenance,
    monthly,
    nightlife,
    rentals,
    routes,
    staging,
    station_demand,
    stations,
)
from spokehouse.operators.lookup import Lookup, materialize_lookup
from spokehouse.runtime import checkpoint, run_concurrently
from spokehouse.settings import DEFAULTS, Settings
from spokehouse.sources.feeds import WAREHOUSE_FEEDS, Sources


class Models:
    """Registry that exposes each model as a lazily defined DataFrame.

    A model is derived from the source feeds unless it is overridden with a materialized DataFrame
    via ``models[name] = rows``. Models first accessed after that build on the override.
    """

    def __init__(self, sources: Sources, settings: Settings = DEFAULTS) -> None:
        self.sources = sources
        self.settings = settings
        self.stored: set[str] = set()

    @classmethod
    def of(
        cls, spark: SparkSession, origin: "Origin", settings: Settings = DEFAULTS
    ) -> Self:
        """Create models from a source directory, or return ``origin`` if already an instance."""
        return (
            origin if isinstance(origin, cls) else cls(Sources(spark, origin), settings)
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Return a model or source feed by name."""
        return (
            self.sources.read(name) if name in WAREHOUSE_FEEDS else getattr(self, name)
        )

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        setattr(self, name, rows)
        self.stored.add(name)
        if name == "fact_rentals":
            self.fact_without_origin = rows
            self.counted_rentals = rows, None

    def pin(self, *names: str) -> Self:
        """Checkpoint the named models so a job can reuse them without recomputation."""
        names = [name for name in names if name not in self.stored]
        dfs = [self[name] for name in names]
        for name, df in zip(
            names, run_concurrently(self.sources.spark, checkpoint, dfs)
        ):
            self[name] = df
        return self

    def pin_stations(self, *other_names: str) -> Self:
        """Checkpoint ``dim_station`` and other models, sharing a scan with the name-to-id map."""
        if "dim_station" not in self.stored:
            self._pin_traffic(self.sources.hires)
        return self.pin("dim_station", *other_names)

    def pin_monthly_starts(self) -> DataFrame:
        """Count hire ``starts`` by ``start_month`` and start station id, backfilled as in staging.

        The same scan supplies the station name-to-id map and the flows for ``dim_station``.
        """
        hires = self.sources.hires.withColumn("start_month", utc.month("start_date"))
        self._pin_traffic(hires, "start_month")
        starts = self._named_starts.filter(isnotnull("start_month"))
        resolved = staging.backfill_start_ids(starts, self._name_map)
        return resolved.select(
            "start_month", "start_station_id", col("legs").alias("starts")
        )

    def pin_rental_totals(self) -> Self:
        """Pre-aggregate the fact table for reuse across segment and hour-of-week reports."""
        totals = checkpoint(rentals.hour_of_week_totals(self.fact_rentals))
        # Only a few hundred rows at any fact table size, so use one partition to avoid shuffles.
        self.counted_rentals = totals.coalesce(1), col("rentals")
        return self

    def _pin_traffic(self, hires: DataFrame, *start_keys: str) -> None:
        traffic = checkpoint(stations.aggregate_station_traffic(hires, *start_keys))
        self._named_starts = traffic.withColumnRenamed("station_id", "start_station_id")
        self._legs = traffic.filter("departures + arrivals > 0")

    @cached_property
    def _named_starts(self) -> DataFrame:
        return self.sources.hires

    @cached_property
    def _name_map(self) -> Lookup:
        return materialize_lookup(staging.station_name_map(self._named_starts))

    @cached_property
    def _legs(self) -> DataFrame:
        return stations.build_station_flow_legs(self.sources.hires)

    @cached_property
    def stg_cycle_hire(self) -> DataFrame:
        cap_sec = self.settings.duration_cap_sec
        return staging.stg_cycle_hire(self.sources.hires, self._name_map, cap_sec)

    @cached_property
    def flagged_hires(self) -> DataFrame:
        """Staged hires without the start station id backfill, which saves a scan of the feed."""
        normalised = staging.normalise_trips(self.sources.hires)
        return staging.flag_trips(normalised, self.settings.duration_cap_sec)

    @cached_property
    def traced_hires(self) -> DataFrame:
        """Flagged hires, each annotated with its row count in the fact table."""
        return rentals.annotate_fact_rows(self.flagged_hires, self.dim_date)

    @cached_property
    def stg_stations(self) -> DataFrame:
        return staging.stg_stations(self.sources.stations)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dates.dim_date(self.sources.holidays, self.sources.events, self.settings)

    @cached_property
    def _calendar(self) -> Lookup:
        return rentals.calendar_lookup(self.dim_date)

    @cached_property
    def dim_station(self) -> DataFrame:
        return stations.dim_station(self.stg_stations, self._legs)

    @cached_property
    def dim_bike(self) -> DataFrame:
        return bikes.dim_bike(self.flagged_hires, self.settings)

    @cached_property
    def fact_rentals(self) -> DataFrame:
        # Each input materializes an independent lookup, so build them concurrently.
        inputs = [lambda: self.stg_cycle_hire, lambda: self._calendar]
        return rentals.fact_rentals(
            *run_concurrently(self.sources.spark, operator.call, inputs)
        )

    @cached_property
    def fact_without_origin(self) -> DataFrame:
        """Fact rows for jobs that do not need start station ids, skipping the backfill scan."""
        customer_trips = rentals.filter_customer_trips(self.flagged_hires)
        with_calendar = rentals.attach_calendar(customer_trips, self._calendar)
        return rentals.add_trip_keys(with_calendar).drop(
            "start_station_id", "is_round_trip"
        )

    @cached_property
    def counted_rentals(self) -> tuple[DataFrame, Column | None]:
        """The fact table and None, or its pre-aggregated totals and their rental count column."""
        return self.fact_rentals, None

    @cached_property
    def _end_totals(self) -> DataFrame | None:
        """Endpoint totals shared by two marts if the fact is stored; else each computes its own."""
        if "fact_rentals" not in self.stored:
            return None
        return checkpoint(rentals.rental_endpoint_totals(self.fact_rentals))

    @cached_property
    def mart_station_demand(self) -> DataFrame:
        endpoints = self._end_totals
        return station_demand.mart_station_demand(
            self.fact_rentals, self.dim_station, endpoints
        )

    @cached_property
    def mart_monthly_trends(self) -> DataFrame:
        return monthly.mart_monthly_trends(self.fact_rentals)

    @cached_property
    def mart_nightlife_demand(self) -> DataFrame:
        return nightlife.mart_nightlife_demand(self.fact_rentals, self.dim_station)

    @cached_property
    def mart_route_volume(self) -> DataFrame:
        return routes.mart_route_volume(
            self.fact_rentals, self.stg_stations, self._end_totals
        )

    @cached_property
    def mart_bike_utilisation(self) -> DataFrame:
        if "fact_rentals" not in self.stored:
            return bikes.utilisation_in_one_pass(self.traced_hires, self.settings)
        workshop_trips = self.mart_maintenance_trips.withColumn(
            "is_maintenance_trip", lit(True)
        )
        return bikes.mart_bike_utilisation(
            self.fact_rentals, workshop_trips, self.dim_bike
        )

    @cached_property
    def mart_maintenance_trips(self) -> DataFrame:
        return maintenance.mart_maintenance_trips(self.flagged_hires)

    @cached_property
    def mart_incomplete_trips(self) -> DataFrame:
        return incomplete.mart_incomplete_trips(self.sources.hires)


# Input to a report or check: a source directory, or the models of a stored warehouse.
Origin = str | Models
