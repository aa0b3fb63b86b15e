"""Warehouse storage and the job that builds and refreshes it."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from spokehouse.functions import explode_records
from spokehouse.models.star import Models
from spokehouse.operators.frames import union_all
from spokehouse.plans.corrections import corrected, touched_months
from spokehouse.plans.fact_store import FactStore
from spokehouse.quality.suite import SuiteResult, run_checks
from spokehouse.runtime import PARQUET_TIMESTAMP_CONF, run_concurrently, default_option
from spokehouse.settings import DEFAULTS, Settings
from spokehouse.sources.feeds import Sources
from spokehouse.sources.outbox import Outbox
from spokehouse.sources.table import CommitMetadata, Table

log = logging.getLogger(__name__)

TARGETS = ("dev", "prod")

# The models a build produces, by layer.
LAYERS = {
    "staging": ("stg_cycle_hire", "stg_stations"),
    "dimensions": ("dim_date", "dim_station", "dim_bike"),
    "facts": ("fact_rentals",),
    "marts": (
        "mart_station_demand",
        "mart_monthly_trends",
        "mart_nightlife_demand",
        "mart_route_volume",
        "mart_bike_utilisation",
        "mart_maintenance_trips",
    ),
}
MATERIALIZED = {
    "staging": "view",
    "dimensions": "table",
    "facts": "incremental",
    "marts": "table",
}
STORED = [
    (layer, name) for layer in LAYERS if layer != "staging" for name in LAYERS[layer]
]

_LAYER_OF = {name: layer for layer, names in LAYERS.items() for name in names}
# Models in a group are built concurrently. Each depends only on the feeds and earlier groups.
_BUILD_ORDER = (
    (*LAYERS["staging"], "dim_date"),
    ("fact_rentals", "dim_station", "dim_bike", "mart_maintenance_trips"),
    tuple(name for name in LAYERS["marts"] if name != "mart_maintenance_trips"),
)


class Warehouse:
    """A single target environment of the warehouse.

    Tables are stored at ``<root>/<target>/<layer>/<model>``. Views are session-scoped and named
    ``<target>_<layer>_<model>``. Targets are isolated, so dev cannot affect prod.
    """

    def __init__(self, spark: SparkSession, root: str, target: str = "dev") -> None:
        if target not in TARGETS:
            raise ValueError(f"target must be one of {TARGETS}, not {target!r}")
        self.spark = spark
        self.target = target
        self.path = f"{root}/{target}"
        self.fact = FactStore(spark, f"{self.path}/facts/fact_rentals")
        self.checks = Outbox(spark, f"{self.path}/checks")
        self._staged: dict[str, DataFrame] = {}

    def table(self, layer: str, model: str) -> Table:
        """Return the table that stores a model."""
        if layer == "facts":
            return self.fact.table
        return Table(self.spark, f"{self.path}/{layer}/{model}")

    def is_built(self) -> bool:
        """Return whether every table exists."""
        return all(self.table(layer, name).exists() for layer, name in STORED)

    def read(self, layer: str, model: str) -> DataFrame:
        """Read a model's latest published version. Staging must be republished in each session."""
        if layer == "staging":
            return self._staged[model]
        return self.fact.read() if layer == "facts" else self.table(layer, model).read()

    def publish(
        self,
        layer: str,
        model: str,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Overwrite a model in full."""
        if layer == "staging":
            self._staged[model] = df
            self._register(layer, model)
        elif layer == "facts":
            self.fact.load_full(df, metadata)
        else:
            self.table(layer, model).replace(df, metadata)

    def models(self, sources: Sources) -> Models:
        """Load the stored models for reporting. Raises FileNotFoundError before a build."""
        models = Models(sources)
        for layer, name in STORED:
            models[name] = self.read(layer, name)
        return models

    def register_views(self) -> None:
        """Register the current snapshot of each stored model as a temp view for ``spark.sql``."""
        for layer, name in STORED:
            self._register(layer, name)

    def inventory(self, row_counts: dict[str, int] | None = None) -> DataFrame:
        """Return the layer, materialization and row count of each published model.

        Models with a precomputed entry in ``row_counts`` are not scanned again.
        """
        published = [("staging", name) for name in sorted(self._staged)] + STORED
        counts = {name: lit(count) for name, count in (row_counts or {}).items()}
        uncounted = []
        for index, (layer, name) in enumerate(published):
            if name not in counts:
                uncounted.append(
                    self.read(layer, name).select(lit(index).alias("number"))
                )
                counts[name] = count_if(col("number") == index)
        entries = [
            dict(
                model=lit(name),
                layer=lit(layer),
                materialized=lit(MATERIALIZED[layer]),
                row_count=col(name).cast("long"),
            )
            for layer, name in published
        ]
        totals = union_all(uncounted).agg(
            *(count.alias(name) for name, count in counts.items())
        )
        return totals.select(explode_records(*entries))

    def _register(self, layer: str, model: str) -> None:
        self.read(layer, model).createOrReplaceTempView(
            f"{self.target}_{layer}_{model}"
        )


class BuildResult(NamedTuple):
    """The model inventory and data quality check results of a build."""

    inventory: DataFrame
    checks: SuiteResult


def build(
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    *,
    full_refresh: bool = False,
    with_updates: bool = False,
    run_id: str | None = None,
) -> BuildResult:
    """Build or refresh the models in dependency order, run the checks and write their report.

    Dimensions and marts are overwritten. The fact table is loaded incrementally from its
    high-water mark unless ``full_refresh`` is set. Failed checks do not roll anything back.
    ``with_updates`` builds from the corrected hires and also reloads the affected months. It is
    implied once the fact table holds corrections; only a full refresh can drop them.

    Table writes are atomic, so an interrupted build is safe to retry. A retry with the same
    ``run_id``, such as the scheduler's logical date, skips the tables already completed.
    """
    with_updates = with_updates or (warehouse.fact.is_corrected() and not full_refresh)
    run_key = f"{run_id or uuid.uuid4().hex} {full_refresh=} {with_updates=} {settings}"
    models = Models(corrected(sources) if with_updates else sources, settings)
    late_months = touched_months(sources.hires, sources.updates) if with_updates else []
    starts = models.pin_monthly_starts()

    def materialize_model(step: tuple[str, str, DataFrame]) -> DataFrame:
        layer, name, df = step
        if warehouse.table(layer, name).marks().get("run") == run_key:
            log.info("Keeping %s, which this run has already built", name)
        elif layer == "facts" and full_refresh:
            warehouse.fact.load_full(
                df, {"run": run_key}, corrected=with_updates, starts=starts
            )
        elif layer == "facts":
            warehouse.fact.load_incremental(
                df, {"run": run_key}, late_months, corrected=with_updates, starts=starts
            )
        else:
            warehouse.publish(layer, name, df, {"run": run_key})
        return warehouse.read(layer, name)

    with default_option(warehouse.spark, *PARQUET_TIMESTAMP_CONF):
        for names in _BUILD_ORDER:
            log.info("Building %s in %s", ", ".join(names), warehouse.path)
            steps = [(_LAYER_OF[name], name, models[name]) for name in names]
            for name, stored in zip(
                names, run_concurrently(warehouse.spark, materialize_model, steps)
            ):
                models[name] = stored

    check_results = run_checks(models, warehouse.checks)
    return BuildResult(warehouse.inventory(check_results.row_counts), check_results)
