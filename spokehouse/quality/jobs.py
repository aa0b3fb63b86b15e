"""Job entry points that run checks and audits on a feed directory or stored models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.star import Models, Origin
from spokehouse.quality import audits, profile, rejects, suite
from spokehouse.runtime import resolve_output_folder
from spokehouse.sources.feeds import WAREHOUSE_FEEDS
from spokehouse.sources.outbox import Outbox

log = logging.getLogger(__name__)


def source_profile(spark: SparkSession, origin: Origin) -> DataFrame:
    """Validate the feed schemas and count nulls, distinct values and empty strings per column."""
    sources = Models.of(spark, origin).sources
    return profile.profile_tables(
        {feed: sources.read(feed) for feed in WAREHOUSE_FEEDS}
    )


def quality_report(
    spark: SparkSession, origin: Origin, output_dir: str | None = None
) -> DataFrame:
    """Run all data quality checks and store the results."""
    models = Models.of(spark, origin).pin_stations("dim_date", "dim_bike")
    result = suite.run_checks(
        models, Outbox(spark, resolve_output_folder(spark, output_dir, "checks"))
    )
    log.info("All checks passed: %s", result.passed)
    return result.report


def duplicate_keys(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the keys that occur more than once."""
    return suite.find_duplicate_keys(Models.of(spark, origin))


def unaccepted_values(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the values that fail their column's accepted-values check."""
    return suite.find_unaccepted_values(Models.of(spark, origin))


def rule_violations(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the rentals that violate a row-level rule in staging or the fact table."""
    return suite.find_rule_violations(Models.of(spark, origin))


def trip_quarantine(
    spark: SparkSession, origin: Origin, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the hires excluded from the fact table, partitioned by rejection reason."""
    rejected = rejects.get_rejected_hires(Models.of(spark, origin).stg_cycle_hire)
    store = Outbox(spark, resolve_output_folder(spark, output_dir, "checks"))
    return store.publish(
        "quarantine", rejected.hint("rebalance", "reason"), partition_by="reason"
    )


def monthly_load_reconciliation(spark: SparkSession, origin: Origin) -> DataFrame:
    """Reconcile monthly row counts between the raw hires and the fact table."""
    models = Models.of(spark, origin)
    fact = models.fact_without_origin
    return rejects.reconcile_monthly_counts(
        models.stg_cycle_hire, models.dim_date, fact
    )


def station_usage_audit(spark: SparkSession, origin: Origin) -> DataFrame:
    """Flag stations that are unknown, unused or used while closed."""
    sources = Models.of(spark, origin).sources
    return audits.audit_station_usage(sources.hires, sources.stations)


def bike_overlapping_hires(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return pairs of hires of the same bike that overlap in time."""
    return audits.find_overlapping_hires(Models.of(spark, origin).sources.hires)
