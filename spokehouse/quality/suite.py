"""The warehouse data quality suite and its reports."""

import logging
import operator
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_last,
    col,
    count_if,
    explode,
    grouping,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from spokehouse.functions import coalesce_zero
from spokehouse.functions.trips import SEGMENTS
from spokehouse.models.bikes import MODEL_CATEGORIES
from spokehouse.models.dates import DISRUPTION_TYPES, SEASONS
from spokehouse.models.star import Models
from spokehouse.models.stations import FLOW_ROLES
from spokehouse.operators import runs
from spokehouse.operators.frames import union_all
from spokehouse.quality import checks
from spokehouse.quality.checks import Check
from spokehouse.runtime import checkpoint
from spokehouse.sources.outbox import Outbox

log = logging.getLogger(__name__)

REPORT = "quality_report"

# More workshop trips than this suggest that customer journeys are misclassified as maintenance.
MAINTENANCE_ROW_CEILING = 2_000


class SuiteResult(NamedTuple):
    """The stored report of a suite run, and whether every check passed.

    ``row_counts`` holds the sizes of the hire and rental tables, computed while checking their ids.
    """

    report: DataFrame
    passed: bool
    row_counts: dict[str, int]


def warehouse_checks() -> dict[str, list[Check]]:
    """Return the checks for each feed and model."""

    def key_checks(column: str, is_serial: bool = False) -> list[Check]:
        return [checks.not_null(column), checks.unique(column, is_serial)]

    rental_key_checks = key_checks("rental_id", is_serial=True)
    return {
        "cycle_hire": [*rental_key_checks, checks.not_null("start_date")],
        "cycle_stations": key_checks("id"),
        "stg_cycle_hire": rental_key_checks,
        "stg_stations": key_checks("id"),
        "dim_date": [
            *key_checks("date_id"),
            *key_checks("date"),
            checks.accepted_values("season", SEASONS),
            checks.accepted_values("disruption_type", DISRUPTION_TYPES),
        ],
        "dim_station": [
            *key_checks("station_id"),
            checks.accepted_values("flow_role", FLOW_ROLES),
        ],
        "dim_bike": [
            *key_checks("bike_id"),
            checks.accepted_values("model_category", MODEL_CATEGORIES),
        ],
        "fact_rentals": [
            *rental_key_checks,
            *map(
                checks.not_null,
                ("duration_sec", "trip_segment", "start_date", "date_id"),
            ),
            checks.accepted_values("trip_segment", SEGMENTS),
            checks.accepted_range("duration_sec", low=1),
            checks.time_order(),
            checks.fact_exclusions(),
        ],
        "mart_station_demand": [checks.zero_dock_activity()],
        "mart_maintenance_trips": [checks.row_ceiling(MAINTENANCE_ROW_CEILING)],
    }


def quality_report(models: Models, with_row_counts: bool = False) -> DataFrame:
    """Return one row per check with its failure count. No check depends on another passing.

    ``with_row_counts`` adds the model's ``row_count`` to the checks on sequential ids.
    """
    results = []
    for rows, model_checks in _group_checks_by_scan(models):
        # Check sequential ids separately so their many groups don't carry other checks' counters.
        for group, counts in _count_suspect_values(
            rows, [mc for mc in model_checks if mc.check.is_serial]
        ):
            copies = [col("copies")[i] for i in range(len(group))]
            failures = [
                _count_failing_values(mc.check, "value", count)
                for mc, count in zip(group, copies)
            ]
            results.append(
                _aggregate_check_results(
                    counts, group, failures, [coalesce_zero(F.sum(n)) for n in copies]
                )
            )
        if non_serial_checks := [mc for mc in model_checks if not mc.check.is_serial]:
            results.append(_run_checks_in_one_pass(rows, non_serial_checks))
    report = union_all(results).withColumn("passed", col("failures") == 0)
    return report if with_row_counts else report.drop("row_count")


def run_checks(models: Models, store: Outbox) -> SuiteResult:
    """Publish the quality report, log each failed check and return the suite result."""
    sort_keys = map(asc_nulls_last, ("model", "check_name", "column_name"))
    # With only one row per check, sort in a single partition to avoid a global sort's sampling pass.
    results = checkpoint(
        quality_report(models, with_row_counts=True)
        .coalesce(1)
        .sortWithinPartitions(*sort_keys)
    )
    report = store.publish(REPORT, results.drop("row_count"))
    rows = results.collect()
    failed = [row for row in rows if not row.passed]
    for row in failed:
        target = ".".join(filter(None, (row.model, row.column_name)))
        log.warning(
            "Check %s on %s has %d failures", row.check_name, target, row.failures
        )
    row_counts = {row.model: row.row_count for row in rows if row.row_count is not None}
    return SuiteResult(report, not failed, row_counts)


def find_duplicate_keys(models: Models) -> DataFrame:
    """Return the keys that fail the uniqueness checks, cast to strings."""
    return union_all(_find_failing_values(models, "unique", "key_value", "copies"))


def find_unaccepted_values(models: Models) -> DataFrame:
    """Return the values that fail the accepted-values checks."""
    return union_all(
        _find_failing_values(models, "accepted_values", "bad_value", "row_count")
    )


def find_rule_violations(models: Models) -> DataFrame:
    """Return the rentals that violate a row-level rule, both before and after cleaning."""
    rules = checks.rental_rules()
    return union_all(
        checks.broken_rules(models[model], rules).select(lit(model).alias("model"), "*")
        for model in ("stg_cycle_hire", "fact_rentals")
    )


class _ModelCheck(NamedTuple):
    """A check bound to a model. ``copies`` is the number of model rows per scanned row."""

    model: str
    check: Check
    copies: Column


def _group_checks_by_scan(
    models: Models, kind: str | None = None
) -> Iterator[tuple[DataFrame, list[_ModelCheck]]]:
    """Group checks by the DataFrame they scan, optionally filtering by ``kind``.

    Materialised models are checked against their stored data. Other models derived row by row from
    the same feed share a single scan of that feed.
    """
    unit_weight = lit(1)
    hire_weights = {"cycle_hire": unit_weight, "stg_cycle_hire": unit_weight}
    if "fact_rentals" not in models.stored:
        hire_weights["fact_rentals"] = col("fact_rows")
    if "mart_maintenance_trips" not in models.stored:
        hire_weights["mart_maintenance_trips"] = col("is_maintenance_trip").cast("int")
    scan_by_model = dict.fromkeys(
        hire_weights,
        "traced_hires" if "fact_rentals" in hire_weights else "flagged_hires",
    )
    scan_by_model["cycle_stations"] = "stg_stations"

    checks_by_scan = defaultdict(list)
    for model, check_list in warehouse_checks().items():
        for check in check_list:
            if kind in (None, check.name):
                model_check = _ModelCheck(
                    model, check, hire_weights.get(model, unit_weight)
                )
                checks_by_scan[scan_by_model.get(model, model)].append(model_check)
    return (
        (models[name], model_checks) for name, model_checks in checks_by_scan.items()
    )


def _count_suspect_values(
    rows: DataFrame, model_checks: list[_ModelCheck]
) -> Iterator[tuple[list[_ModelCheck], DataFrame]]:
    """Group checks by name and column, and count ``copies`` of each suspect ``value`` per model."""
    check_groups = defaultdict(list)
    for mc in model_checks:
        if mc.check.suspect is not None:
            check_groups[mc.check.name, mc.check.column].append(mc)
    for group in check_groups.values():
        suspect = group[0].check.suspect
        weights = [mc.copies for mc in group]
        if group[0].check.is_serial:
            counts = runs.sum_weights_per_number(rows, suspect, weights)
        else:
            by_value = rows.filter(isnotnull(suspect)).groupBy(suspect.alias("value"))
            counts = by_value.agg(array(*map(F.sum, weights)))
        yield group, counts.toDF("value", "copies")


def _run_checks_in_one_pass(
    rows: DataFrame, model_checks: list[_ModelCheck]
) -> DataFrame:
    """Run checks in one pass, using a grouping set per value check and the grand total for tallies.

    Rows irrelevant to every check are filtered out first, using file statistics where possible.
    """
    row_filters = [mc.check.concerns for mc in model_checks]
    if all(condition is not None for condition in row_filters):
        rows = rows.filter(reduce(operator.or_, row_filters))
    aggregates = [(mc.check.tally or F.sum)(mc.copies) for mc in model_checks]
    names = [f"{mc.check.name}_{mc.check.column}" for mc in model_checks]
    group_keys = {
        name: mc.check.suspect
        for name, mc in zip(names, model_checks)
        if not mc.check.tally
    }
    if not group_keys:
        return _aggregate_check_results(rows, model_checks, aggregates)

    grouped = (
        rows.withColumns(group_keys)
        .groupingSets([*([name] for name in group_keys), []], *group_keys)
        .agg(
            reduce(operator.and_, (grouping(name) == 1 for name in group_keys)).alias(
                "is_total"
            ),
            array(*aggregates).alias("figures"),
        )
    )
    failures = [
        (
            coalesce_zero(F.sum(when(col("is_total"), col("figures")[i])))
            if mc.check.tally
            else _count_failing_values(mc.check, names[i], col("figures")[i])
        )
        for i, mc in enumerate(model_checks)
    ]
    return _aggregate_check_results(grouped, model_checks, failures)


def _count_failing_values(check: Check, value_column: str, copies: Column) -> Column:
    """Count values that occur more often than the check allows. Expects one row per value."""
    return count_if(isnotnull(value_column) & (copies > check.allowed_copies))


def _aggregate_check_results(
    rows: DataFrame,
    model_checks: list[_ModelCheck],
    failures: list[Column],
    row_counts: list[Column] | None = None,
) -> DataFrame:
    results = [
        struct(
            lit(mc.model).alias("model"),
            lit(mc.check.name).alias("check_name"),
            lit(mc.check.column).cast("string").alias("column_name"),
            failure_count.alias("failures"),
            lit(row_count).cast("long").alias("row_count"),
        )
        for mc, failure_count, row_count in zip(
            model_checks, failures, row_counts or [None] * len(model_checks)
        )
    ]
    return rows.agg(array(*results).alias("results")).select(inline("results"))


def _find_failing_values(
    models: Models, kind: str, value_column: str, count: str
) -> Iterator[DataFrame]:
    for rows, model_checks in _group_checks_by_scan(models, kind):
        for group, counts in _count_suspect_values(rows, model_checks):
            check = group[0].check
            model_names = lit([mc.model for mc in group])
            per_model = explode(map_from_arrays(model_names, "copies")).alias(
                "model", count
            )
            yield (
                counts.filter(
                    isnotnull("value") & (array_max("copies") > check.allowed_copies)
                )
                .select(col("value").cast("string").alias(value_column), per_model)
                .filter(col(count) > check.allowed_copies)
                .select(
                    "model", lit(check.column).alias("column_name"), value_column, count
                )
            )
