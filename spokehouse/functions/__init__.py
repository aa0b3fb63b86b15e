"""Shared column expressions, implemented using only built-in Spark functions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing other values through unchanged."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM in one call (``lit`` makes one per element)."""
    return from_json(lit(json.dumps(value)), data_type)


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def coalesce_false(flag: ColumnOrName) -> Column:
    """Replace nulls with false."""
    return coalesce(flag, lit(False))


def first_match(cases: dict[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def explode_matching_labels(cases: dict[str, Column]) -> Column:
    """Emit one row for each label whose condition is true."""
    labels = [when(condition, label) for label, condition in cases.items()]
    return explode(array_compact(array(*labels)))


def explode_records(*records: dict[str, ColumnOrName | int | None]) -> Column:
    """Explode each input row into one row per record, avoiding the repeated scans of a union.

    Strings are treated as column names and other scalars as literals.
    """
    structs = [
        struct(*(lit(as_column(value)).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
