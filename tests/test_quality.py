"""Test that each type of data quality check fails on invalid rows and passes on valid rows."""

from pyspark.sql.functions import lit

from spokehouse.models.star import Models
from spokehouse.quality import rejects, suite
from spokehouse.sources.outbox import Outbox
from tests.compare import collect_sorted_tuples
from tests.feeds import NO_END, parse_utc, hire, make_station, write_feeds


def failures(check, df):
    violation_count = check.violations(df).count()
    if check.tally is not None:
        assert df.agg(check.tally(lit(1))).first()[0] == violation_count
    return violation_count


def test_clean_feeds_pass_all_checks(spark, tmp_path):
    source_dir = write_feeds(
        tmp_path, cycle_hire=[hire(1), hire(2)], cycle_stations=[make_station(1)]
    )
    result = suite.run_checks(
        Models.of(spark, source_dir), Outbox(spark, str(tmp_path))
    )
    assert result.passed
    assert collect_sorted_tuples(result.report, "failures") == [(0,)] * 33


def test_reconciliation_detects_missing_fact_rows(spark, tmp_path):
    hires = [hire(1), hire(2), hire(3, **NO_END)]
    models = Models.of(spark, write_feeds(tmp_path, cycle_hire=hires))
    incomplete_fact_df = models.fact_rentals.filter("rental_id <> 2")
    reconciliation_df = rejects.reconcile_monthly_counts(
        models.stg_cycle_hire, models.dim_date, incomplete_fact_df
    )
    counts = collect_sorted_tuples(
        reconciliation_df,
        "raw_rows",
        "rejected_rows",
        "calendar_extra_rows",
        "fact_rows",
    )
    assert counts == [(3, 1, 0, 1)]
