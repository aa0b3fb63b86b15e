"""Cleaning helpers for free-text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif

from spokehouse.functions import ColumnOrName

# The characters with the Unicode property White_Space.
WHITESPACE = "\t\n\v\f\r \x85\xa0 " "           " "    　"


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return empty_to_null(btrim(text, lit(WHITESPACE)))
