"""Publish warehouse reports to fixed paths under the target, overwriting the previous run.

    <target>/studies/<table>          the five studies and their supporting tables, as Parquet
    <target>/checks/quality_report    the data quality check results, as Parquet
    <target>/dashboard/<feed>         the dashboard's six feeds, as JSON lines

Studies and feeds read only the stored tables. Reporting never modifies a model.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from spokehouse.operators.frames import union_all
from spokehouse.plans.warehouse import Warehouse
from spokehouse.quality import suite
from spokehouse.reports import dashboard, studies
from spokehouse.sources.feeds import Sources

# The reports that consumers rely on most, each mapped to the measure used to identify its records.
HEADLINE_MEASURES = {
    "demand_patterns_study": "weekday_departures",
    "station_flow_study": "net_outflow",
    "station_flow_profile": "net_flow",
    "seasonality_study": "total_rentals",
    "annual_kpis": "total_rentals",
    "nightlife_study": "total_nightlife_departures",
    "midnight_by_weekday": "midnight_rentals",
    "bike_utilisation_study": "total_bikes",
    "maintenance_summary": "trips",
    suite.REPORT: "failures",
}


def publish(
    sources: Sources, warehouse: Warehouse, checks: suite.SuiteResult | None = None
) -> suite.SuiteResult:
    """Overwrite the studies, dashboard feeds and quality report, and return the check results.

    A build already publishes the quality report. Right after one, pass its ``checks`` to reuse it.
    """
    models = warehouse.models(sources).pin_rental_totals()
    tables = {
        name: df for study in studies.STUDIES for name, df in study(models).items()
    }
    studies.publish_study(tables, f"{warehouse.path}/studies")
    dashboard.export_feeds(models, f"{warehouse.path}/dashboard")
    return checks or suite.run_checks(models, warehouse.checks)


def read_published_values(warehouse: Warehouse) -> DataFrame:
    """Read each published record's ``position`` and ``value`` by path, as a consumer would."""

    def read_report(report: str, measure: str) -> DataFrame:
        folder = (
            warehouse.checks.folder
            if report == suite.REPORT
            else f"{warehouse.path}/studies"
        )
        file_order = Window.orderBy("_metadata.file_name", "_metadata.row_index")
        return warehouse.spark.read.parquet(f"{folder}/{report}").select(
            lit(report).alias("report"),
            row_number().over(file_order).cast("long").alias("position"),
            col(measure).alias("value"),
        )

    return union_all(map(read_report, HEADLINE_MEASURES, HEADLINE_MEASURES.values()))
