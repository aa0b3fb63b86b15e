"""Schema definitions for the raw feeds, and schema validation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _nullable_schema(**columns: DataType) -> StructType:
    """Build an all-nullable schema, so bad rows reach validation instead of failing the read."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CYCLE_HIRE = _nullable_schema(
    rental_id=LongType(),
    duration=LongType(),
    duration_ms=LongType(),
    bike_id=LongType(),
    bike_model=StringType(),
    start_date=TimestampType(),
    end_date=TimestampType(),
    start_station_id=LongType(),
    start_station_name=StringType(),
    end_station_id=LongType(),
    end_station_name=StringType(),
    start_station_logical_terminal=LongType(),
    end_station_logical_terminal=LongType(),
    end_station_priority_id=LongType(),
)

# The columns that describe a hire. The others are redundant or nearly always null.
HIRE_COLUMNS = (
    "rental_id",
    "duration",
    "bike_id",
    "bike_model",
    "start_date",
    "end_date",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
)

HIRE_UPDATES = _nullable_schema(
    update_id=LongType(),
    received_at=TimestampType(),
    **{name: CYCLE_HIRE[name].dataType for name in HIRE_COLUMNS},
)

CYCLE_STATIONS = _nullable_schema(
    id=LongType(),
    name=StringType(),
    installed=BooleanType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    locked=StringType(),
    bikes_count=LongType(),
    docks_count=LongType(),
    nbEmptyDocks=LongType(),
    temporary=BooleanType(),
    terminal_name=StringType(),
    install_date=DateType(),
    removal_date=DateType(),
)

UK_BANK_HOLIDAYS = _nullable_schema(holiday_date=DateType())

EXTERNAL_EVENTS = _nullable_schema(
    event_date=DateType(),
    event_name=StringType(),
    event_type=StringType(),
    expected_impact=StringType(),
)

DOCK_READINGS = _nullable_schema(
    reading_id=LongType(),
    station_id=LongType(),
    reported_at=TimestampType(),
    bikes_count=LongType(),
    empty_docks=LongType(),
)

FEED_SCHEMAS = {
    "cycle_hire": CYCLE_HIRE,
    "hire_updates": HIRE_UPDATES,
    "cycle_stations": CYCLE_STATIONS,
    "uk_bank_holidays": UK_BANK_HOLIDAYS,
    "external_events": EXTERNAL_EVENTS,
    "dock_readings": DOCK_READINGS,
}


class SchemaDifference(NamedTuple):
    """A column-level schema difference, whose kind is ``added``, ``missing`` or ``type``."""

    column: str
    kind: str
    detail: str


class SchemaMismatch(ValueError):
    """Raised when data does not match the expected schema."""

    def __init__(self, dataset: str, differences: Sequence[SchemaDifference]) -> None:
        self.differences = list(differences)
        details = "; ".join(f"{diff.column} {diff.detail}" for diff in differences)
        super().__init__(f"Unexpected columns for {dataset}: {details}")


def compare(expected: StructType, actual: StructType) -> list[SchemaDifference]:
    """Return all differences in column names and types, ignoring order and nullability."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    differences = []
    for name in expected_types | actual_types:
        if name not in actual_types:
            differences.append(SchemaDifference(name, "missing", "is missing"))
        elif name not in expected_types:
            differences.append(SchemaDifference(name, "added", "was added"))
        elif actual_types[name] != expected_types[name]:
            differences.append(
                SchemaDifference(
                    name, "type", f"is {actual_types[name]}, not {expected_types[name]}"
                )
            )
    return differences
