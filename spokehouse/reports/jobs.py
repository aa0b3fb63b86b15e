"""Job entry points that run each report on a folder of feeds or on stored models.

Jobs that write output use ``output_dir``, or a new shared scratch folder if it is not given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.models.star import Models, Origin
from spokehouse.operators.frames import union_all
from spokehouse.reports import (
    activity,
    cube,
    dashboard,
    demand,
    fleet,
    nightlife,
    openings,
    routes,
    seasonality,
    stations,
    studies,
)
from spokehouse.runtime import resolve_output_folder
from spokehouse.sources.table import Table

# Predefined views of the risk register.
REGISTER_VIEWS = {
    "default": fleet.RegisterView(),
    "high_risk": fleet.RegisterView(high_risk_only=True, sort_by="total_hours_ridden"),
    "search": fleet.RegisterView(
        search=" 2 ", sort_by="avg_rentals_per_day", ascending=True
    ),
}


def hourly_demand(
    spark: SparkSession, origin: Origin, day_type: str | None = None
) -> DataFrame:
    """Return network-wide departures by hour of day and day type."""
    return demand.hourly_demand(Models.of(spark, origin).mart_station_demand, day_type)


def segment_share(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each market segment's share of rentals."""
    return demand.segment_share(Models.of(spark, origin).fact_without_origin)


def duration_by_segment(spark: SparkSession, origin: Origin) -> DataFrame:
    """Rank segments by trip duration."""
    return demand.duration_by_segment(Models.of(spark, origin).fact_without_origin)


def approx_duration_percentiles(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return approximate trip duration percentiles per start station and segment."""
    return demand.duration_percentiles(Models.of(spark, origin).fact_rentals)


def demand_cube(spark: SparkSession, origin: Origin) -> DataFrame:
    """Build a cube of rental, bike and ride time subtotals for drill-down queries."""
    return cube.build_demand_cube(Models.of(spark, origin).fact_rentals)


def top_imbalanced_stations(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the stations with the highest redistribution priority."""
    return stations.top_imbalanced_stations(Models.of(spark, origin).dim_station)


def station_flow_profile(
    spark: SparkSession, origin: Origin, names: list[str] | None = None
) -> DataFrame:
    """Return hourly net flow for the named stations, defaulting to the top source and sink."""
    models = Models.of(spark, origin).pin_stations()
    if names is None:
        names = stations.find_top_source_and_sink(models.dim_station)
    return stations.station_flow_profile(models.mart_station_demand, names)


def station_feed(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return flow metrics for stations that have coordinates."""
    return stations.station_feed(Models.of(spark, origin).dim_station)


def station_map_markers(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the station markers for the flow map."""
    return stations.highlight_stations(station_feed(spark, origin))


def annual_kpis(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return rentals, mean trip duration and bike-months per year."""
    return seasonality.annual_kpis(Models.of(spark, origin).mart_monthly_trends)


def monthly_feed(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the time series for the monthly chart."""
    return seasonality.monthly_feed(Models.of(spark, origin).mart_monthly_trends)


def flagged_months(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the disrupted or anomalous months to annotate on the monthly chart."""
    return seasonality.flagged_months(Models.of(spark, origin).mart_monthly_trends)


def midnight_by_weekday(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return late-night demand by day of week."""
    return nightlife.midnight_by_weekday(Models.of(spark, origin).fact_without_origin)


def nightlife_routes(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the trip count and mean duration for each nightlife route."""
    return nightlife.nightlife_routes(Models.of(spark, origin).fact_rentals)


def nightlife_hotspots(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the station markers for the nightlife map."""
    return nightlife.nightlife_hotspots(Models.of(spark, origin).mart_nightlife_demand)


def bike_risk_feed(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the usage metrics and risk tier for each bike."""
    return fleet.bike_risk_feed(Models.of(spark, origin).mart_bike_utilisation)


def top_bikes(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the top bikes by rental count."""
    return fleet.top_bikes(Models.of(spark, origin).mart_bike_utilisation)


def usage_histogram(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return histograms of rentals and hours ridden per bike."""
    return fleet.usage_histogram(Models.of(spark, origin).mart_bike_utilisation)


def risk_register(
    spark: SparkSession,
    origin: Origin,
    views: dict[str, fleet.RegisterView] = REGISTER_VIEWS,
) -> DataFrame:
    """Return the first page of each risk register view."""
    models = Models.of(spark, origin).pin("mart_bike_utilisation")
    feed = fleet.bike_risk_feed(models.mart_bike_utilisation)
    return union_all(
        fleet.risk_register(feed, view).select(lit(name).alias("request"), "*")
        for name, view in views.items()
    )


def maintenance_summary(spark: SparkSession, origin: Origin) -> DataFrame:
    """Summarise maintenance durations per workshop."""
    return fleet.maintenance_summary(Models.of(spark, origin).mart_maintenance_trips)


def maintenance_crosstab(spark: SparkSession, origin: Origin) -> DataFrame:
    """Cross-tabulate maintenance trips by workshop and duration bucket."""
    return fleet.maintenance_crosstab(Models.of(spark, origin).mart_maintenance_trips)


def top_routes_by_segment(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each segment's busiest routes, with reverse-direction trip counts."""
    return routes.top_routes_by_segment(Models.of(spark, origin).mart_route_volume)


def leisure_circuits(spark: SparkSession, origin: Origin) -> DataFrame:
    """Rank stations by round-trip count."""
    models = Models.of(spark, origin)
    return routes.leisure_circuits(models.fact_rentals, models.stg_stations)


def station_opening_effect(spark: SparkSession, origin: Origin) -> DataFrame:
    """Estimate each new station's incremental demand and its cannibalisation of neighbours."""
    models = Models.of(spark, origin)
    return openings.opening_effect(models.fact_rentals, models.stg_stations)


def approx_heavy_routes(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return heavy-hitter routes, which exceed a minimum share of a year's one-way hires."""
    return routes.heavy_routes(Models.of(spark, origin).sources.hires)


def speed_by_model(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compare distance and speed between electric and classic bikes."""
    models = Models.of(spark, origin)
    return routes.speed_by_model(
        models.fact_rentals, models.dim_bike, models.stg_stations
    )


def approx_active_counts(
    spark: SparkSession, origin: Origin, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches, then estimate distinct bikes and routes per period from them."""
    sketch_table = Table(
        spark, resolve_output_folder(spark, output_dir, "monthly_sketches")
    )
    sketch_table.replace(
        activity.build_monthly_sketches(Models.of(spark, origin).sources.hires)
    )
    return activity.estimate_active_counts(sketch_table.read())


def demand_patterns_study(
    spark: SparkSession, origin: Origin, output_dir: str | None = None
) -> DataFrame:
    """Publish the demand study and return weekday versus weekend departures by hour."""
    study = studies.demand_patterns(Models.of(spark, origin))
    return studies.publish_study(
        study, resolve_output_folder(spark, output_dir, "studies")
    )


def station_flow_study(
    spark: SparkSession, origin: Origin, output_dir: str | None = None
) -> DataFrame:
    """Publish the flow study and return the redistribution priority list."""
    study = studies.station_flow(Models.of(spark, origin).pin_stations())
    return studies.publish_study(
        study, resolve_output_folder(spark, output_dir, "studies")
    )


def seasonality_study(
    spark: SparkSession, origin: Origin, output_dir: str | None = None
) -> DataFrame:
    """Publish the seasonality study and return monthly rentals with three-sigma bands."""
    study = studies.seasonal_trends(Models.of(spark, origin).pin("mart_monthly_trends"))
    return studies.publish_study(
        study, resolve_output_folder(spark, output_dir, "studies")
    )


def nightlife_study(
    spark: SparkSession, origin: Origin, output_dir: str | None = None
) -> DataFrame:
    """Publish the nightlife study and return the top stations by nightlife departures."""
    study = studies.nightlife_market(Models.of(spark, origin))
    return studies.publish_study(
        study, resolve_output_folder(spark, output_dir, "studies")
    )


def bike_utilisation_study(
    spark: SparkSession, origin: Origin, output_dir: str | None = None
) -> DataFrame:
    """Publish the fleet study and return counts of over-threshold and high-risk bikes."""
    models = Models.of(spark, origin).pin(
        "mart_bike_utilisation", "mart_maintenance_trips"
    )
    study = studies.bike_utilisation(models)
    return studies.publish_study(
        study, resolve_output_folder(spark, output_dir, "studies")
    )


def dashboard_export(
    spark: SparkSession, origin: Origin, output_dir: str | None = None
) -> DataFrame:
    """Export the dashboard feeds as JSON and return control totals for the exported data."""
    models = Models.of(spark, origin).pin_stations()
    exported = dashboard.export_feeds(
        models, resolve_output_folder(spark, output_dir, "dashboard")
    )
    return dashboard.compute_control_totals(exported)
