"""The bike dimension and the bike utilisation mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
)

from spokehouse.functions import exact, first_match, coalesce_false, utc
from spokehouse.models.rentals import EXCLUDING_FLAGS, all_flags_false
from spokehouse.runtime import checkpoint
from spokehouse.settings import DEFAULTS, Settings

# Maps each category to its model name in the source feed.
MODEL_BY_CATEGORY = {"E-Bike": "PBSC_EBIKE", "Classic": "CLASSIC"}
UNKNOWN_MODEL = "Unknown"
MODEL_CATEGORIES = (*MODEL_BY_CATEGORY, UNKNOWN_MODEL)


def filter_usage_trips(staged: DataFrame) -> DataFrame:
    """Filter to hires that count as usage of a known bike.

    Unlike the fact table, this keeps hires that end before they start.
    """
    return staged.filter(_is_usage_trip() & isnotnull("bike_id"))


def bike_lifetime_stats(usage: DataFrame) -> DataFrame:
    """Aggregate lifetime totals per bike, taking the maximum model name if its hires conflict."""
    # Pre-aggregate by model: a direct max over a string column would make Spark sort all hires.
    return _aggregate_lifetime_stats(_compute_partial_aggregates(usage, "bike_model"))


def classify_bikes(stats: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each bike's model category, average rentals per day and retirement flag."""
    model = col("bike_model")
    category_rules = {
        name: model == model_name for name, model_name in MODEL_BY_CATEGORY.items()
    }
    too_many_rentals = col("total_rentals") > settings.retirement_rentals
    too_many_hours = col("total_hours_ridden") > settings.retirement_hours
    return stats.select(
        "bike_id",
        coalesce(model, lit(UNKNOWN_MODEL)).alias("bike_model"),
        first_match(category_rules, UNKNOWN_MODEL).alias("model_category"),
        *stats.drop("bike_id", "bike_model").columns,
        (too_many_rentals | too_many_hours).alias("exceeds_retirement_threshold"),
        _rentals_per_day().alias("avg_rentals_per_day"),
    )


def dim_bike(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one row per ridden bike, derived from hires because there is no fleet register."""
    return classify_bikes(bike_lifetime_stats(filter_usage_trips(staged)), settings)


def bike_usage(fact: DataFrame) -> DataFrame:
    """Aggregate customer usage per bike.

    The fact table has stricter filters than the bike dimension, so totals may differ.
    """
    return _aggregate_customer_usage(_compute_partial_aggregates(fact))


def get_serviced_bikes(staged: DataFrame) -> DataFrame:
    """Return the distinct ids of bikes with a maintenance trip."""
    maintenance_trips = staged.filter(col("is_maintenance_trip") & isnotnull("bike_id"))
    return maintenance_trips.select("bike_id").distinct()


def mark_serviced(usage: DataFrame, serviced: DataFrame) -> DataFrame:
    """Add ``has_workshop_record``."""
    flagged = serviced.withColumn("has_workshop_record", lit(True))
    joined = usage.join(flagged, "bike_id", "left")
    return joined.withColumn(
        "has_workshop_record", coalesce_false("has_workshop_record")
    )


def attach_bike_risk(usage: DataFrame, bikes: DataFrame) -> DataFrame:
    """Join the bike dimension and flag unserviced bikes that exceed the retirement threshold."""
    attrs = bikes.select(
        "bike_id", "bike_model", "model_category", "exceeds_retirement_threshold"
    )
    is_high_risk = col("exceeds_retirement_threshold") & ~col("has_workshop_record")
    return usage.join(attrs, "bike_id", "left").withColumns(
        {
            "avg_rentals_per_day": _rentals_per_day(),
            "is_high_risk_no_maintenance": is_high_risk,
        }
    )


def mart_bike_utilisation(
    fact: DataFrame, staged: DataFrame, bikes: DataFrame
) -> DataFrame:
    """Build the mart of usage, retirement risk and service history per bike.

    Each input is reduced to one row per bike before it is joined.
    """
    return attach_bike_risk(
        mark_serviced(bike_usage(fact), get_serviced_bikes(staged)), bikes
    )


def utilisation_in_one_pass(
    annotated: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the utilisation mart without a materialised fact table.

    Uses a single aggregation over hires annotated with ``fact_rows``.
    """
    is_usage = _is_usage_trip().alias("wears")
    partials = checkpoint(
        _compute_partial_aggregates(
            annotated, "bike_model", "fact_rows", "is_maintenance_trip", is_usage
        )
    )
    copies = explode(array_repeat(lit(0), col("fact_rows").cast("int")))
    usage = _aggregate_customer_usage(partials.withColumn("copy", copies))
    bikes = classify_bikes(
        _aggregate_lifetime_stats(partials.filter("wears")), settings
    )
    return attach_bike_risk(mark_serviced(usage, get_serviced_bikes(partials)), bikes)


def _is_usage_trip() -> Column:
    return all_flags_false(
        flag for flag in EXCLUDING_FLAGS if flag != "is_end_before_start"
    )


def _compute_partial_aggregates(hires: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute mergeable partial aggregates, grouped by non-null ``bike_id`` and ``keys``."""
    return (
        hires.filter(isnotnull("bike_id"))
        .groupBy("bike_id", *keys)
        .agg(
            count("*").alias("rentals"),
            count("duration_min").alias("timed"),
            F.sum(exact.to_scaled_int("duration_sec", decimals=0)).alias("seconds"),
            F.sum(exact.to_scaled_int("duration_min", decimals=2)).alias("hundredths"),
            F.min("start_date").alias("first"),
            F.max("start_date").alias("last"),
            count_if("is_anomalous_duration").alias("anomalous"),
        )
    )


def _aggregate_lifetime_stats(partials: DataFrame) -> DataFrame:
    return partials.groupBy("bike_id").agg(
        F.max("bike_model").alias("bike_model"),
        F.sum("rentals").alias("total_rentals"),
        exact.ratio(F.sum("seconds"), utc.HOUR_SEC).alias("total_hours_ridden"),
        exact.ratio(F.sum("hundredths"), 100 * F.sum("timed")).alias("avg_trip_min"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        _days_between(F.min("first"), F.max("last")).alias("active_lifespan_days"),
        F.sum("anomalous").alias("anomalous_trip_count"),
    )


def _aggregate_customer_usage(partials: DataFrame) -> DataFrame:
    return partials.groupBy("bike_id").agg(
        F.sum("rentals").alias("total_rentals"),
        exact.ratio(F.sum("hundredths"), 100 * 60).alias("total_hours_ridden"),
        exact.ratio(F.sum("hundredths"), 100 * F.sum("timed")).alias("avg_trip_min"),
        F.min("first").alias("first_rental"),
        F.max("last").alias("last_rental"),
        _days_between(F.min("first"), F.max("last")).alias("active_lifespan_days"),
        F.sum("anomalous").alias("anomalous_rentals"),
    )


def _days_between(start: Column, end: Column) -> Column:
    return datediff(utc.day(end), utc.day(start)).cast("long")


def _rentals_per_day() -> Column:
    return exact.ratio("total_rentals", col("active_lifespan_days"))
