"""Fleet wear and maintenance reports, built from the utilisation and maintenance marts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
)

from spokehouse.functions import exact, coalesce_zero, text, trips
from spokehouse.operators.frames import top_k, top_k_per_group
from spokehouse.operators.histogram import compute_histogram
from spokehouse.settings import DEFAULT_TOP_K

MEASURES = (
    "total_rentals",
    "total_hours_ridden",
    "avg_rentals_per_day",
    "active_lifespan_days",
)

# Maps each maintenance duration bucket to its crosstab column name.
STAY_COLUMNS = {
    "same_day": "same_day",
    "short_term_1d+": "short_term",
    "medium_term_7d+": "medium_term",
    "long_term_30d+": "long_term",
}


@dataclass(frozen=True)
class RegisterView:
    """Filter, sort and pagination options for the risk register.

    Attributes:
        search: Substring to match in the bike ID; leading and trailing whitespace is ignored.
        sort_by: ``bike_id`` or one of MEASURES.
    """

    high_risk_only: bool = False
    search: str = ""
    sort_by: str = "total_rentals"
    ascending: bool = False
    page_size: int = 50

    def __post_init__(self) -> None:
        if self.sort_by not in ("bike_id", *MEASURES):
            raise ValueError(f"Cannot sort the register by {self.sort_by!r}")


def bike_feed(utilisation: DataFrame) -> DataFrame:
    """Select the usage metrics and risk flags for each bike."""
    return utilisation.select(
        "bike_id",
        *MEASURES,
        "has_workshop_record",
        "exceeds_retirement_threshold",
        "is_high_risk_no_maintenance",
        "model_category",
    )


def bike_risk_feed(utilisation: DataFrame) -> DataFrame:
    """Return the bike feed with a ``risk_tier`` column added."""
    tier = trips.risk_tier(
        col("exceeds_retirement_threshold"), col("has_workshop_record")
    )
    return bike_feed(utilisation).withColumn("risk_tier", tier)


def fleet_risk_totals(utilisation: DataFrame) -> DataFrame:
    """Count all bikes, those over the retirement threshold, and those also never serviced."""
    return utilisation.agg(
        count("*").alias("total_bikes"),
        count_if("exceeds_retirement_threshold").alias("over_threshold_bikes"),
        count_if("is_high_risk_no_maintenance").alias("high_risk_bikes"),
    )


def top_bikes(utilisation: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` bikes by rental count, with their maintenance flags."""
    flag_columns = ["has_workshop_record", "is_high_risk_no_maintenance"]
    bikes = utilisation.select("bike_id", *MEASURES, *flag_columns)
    return top_k(bikes, [desc("total_rentals"), "bike_id"], k)


def risk_register(
    risk_feed: DataFrame, view: RegisterView = RegisterView()
) -> DataFrame:
    """Return the first page of a view. Null measures always sort last and are returned as 0."""
    condition = (
        col("bike_id").cast("string").contains(view.search.strip(text.WHITESPACE))
    )
    if view.high_risk_only:
        condition &= col("risk_tier") == "High Risk"
    direction = asc_nulls_last if view.ascending else desc_nulls_last
    sort_order = [direction(view.sort_by), "bike_id"]
    bikes = risk_feed.select("bike_id", *MEASURES, "has_workshop_record", "risk_tier")
    page = top_k(bikes.filter(condition), sort_order, view.page_size, rank="position")
    return page.withColumns({measure: coalesce_zero(measure) for measure in MEASURES})


def usage_histogram(utilisation: DataFrame, bins: int = 80) -> DataFrame:
    """Compute histograms of rentals and hours ridden per bike."""
    counts = compute_histogram(
        utilisation, ["total_rentals", "total_hours_ridden"], bins, decimals=1
    )
    return counts.withColumnRenamed("count", "bikes")


def maintenance_summary(maintenance: DataFrame) -> DataFrame:
    """Aggregate trips and durations by workshop and duration bucket, ranked per workshop."""
    bucket_stats = maintenance.groupBy(
        "workshop_name", "maintenance_duration_bucket"
    ).agg(
        count("*").alias("trips"),
        exact.mean("duration_hours", decimals=1).alias("avg_hours"),
        F.max("duration_days").alias("max_days"),
    )
    sort_order = [desc("trips"), "maintenance_duration_bucket"]
    ranked = top_k_per_group(
        bucket_stats, ["workshop_name"], sort_order, len(STAY_COLUMNS)
    )
    return ranked.orderBy("workshop_name", "rank")


def maintenance_crosstab(maintenance: DataFrame) -> DataFrame:
    """Count trips per workshop, with one column per duration bucket."""
    bucket_counts = [
        count_if(col("maintenance_duration_bucket") == bucket).alias(column)
        for bucket, column in STAY_COLUMNS.items()
    ]
    return maintenance.groupBy("workshop_name").agg(*bucket_counts)
