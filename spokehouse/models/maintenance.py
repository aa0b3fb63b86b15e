"""The mart of workshop trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from spokehouse.functions import exact, first_match, utc

# The keyword that identifies each workshop in an end station name, in order of precedence.
WORKSHOP_KEYWORDS = {
    "Clapham Workshop": "clapham",
    "Penton Workshop": "penton",
    "Electrical Workshop": "electrical",
}
OTHER_WORKSHOP = "Other Workshop"

# Duration buckets and their exclusive lower bounds in days, longest first.
STAY_CATEGORY_MIN_DAYS = {
    "long_term_30d+": 30,
    "medium_term_7d+": 7,
    "short_term_1d+": 1,
}
DEFAULT_STAY_CATEGORY = "same_day"


def mart_maintenance_trips(staged: DataFrame) -> DataFrame:
    """Classify all maintenance trips, including invalid ones, by workshop and duration bucket."""
    seconds = col("duration_sec")
    end_name = lower("end_station_name")
    workshop_rules = {
        name: end_name.contains(word) for name, word in WORKSHOP_KEYWORDS.items()
    }
    bucket_rules = {
        name: seconds > days * utc.DAY_SEC
        for name, days in STAY_CATEGORY_MIN_DAYS.items()
    }
    return staged.filter("is_maintenance_trip").select(
        "rental_id",
        "bike_id",
        "start_date",
        "end_date",
        "start_station_name",
        "end_station_name",
        seconds,
        exact.ratio(seconds, utc.HOUR_SEC).alias("duration_hours"),
        exact.ratio(seconds, utc.DAY_SEC).alias("duration_days"),
        first_match(workshop_rules, OTHER_WORKSHOP).alias("workshop_name"),
        first_match(bucket_rules, DEFAULT_STAY_CATEGORY).alias(
            "maintenance_duration_bucket"
        ),
    )
