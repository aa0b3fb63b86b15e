"""Lookup tables that are broadcast only after their size has been measured.

Spark cannot reliably estimate the size of an aggregate over a large table. By the time adaptive
query execution knows it, the other side of the join has already been shuffled. Materializing the
lookup first avoids that shuffle without assuming that the lookup will always be small.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length

from spokehouse.functions import coalesce_zero
from spokehouse.runtime import checkpoint

BROADCAST_LIMIT_SETTING = "spark.spokehouse.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
_BYTES_PER_FIELD = 16


class Lookup(NamedTuple):
    """A materialized lookup table; ``rows`` carries a broadcast hint if ``is_small``."""

    rows: DataFrame
    is_small: bool


def materialize_lookup(df: DataFrame) -> Lookup:
    """Checkpoint a table of primitive columns and check its size against the broadcast limit."""
    checkpointed = checkpoint(df)
    string_bytes = [
        coalesce_zero(octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_bytes, lit(_BYTES_PER_FIELD * len(df.columns)))
    size = checkpointed.agg(coalesce_zero(F.sum(row_bytes))).first()[0]
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        Lookup(broadcast(checkpointed), True)
        if size <= limit
        else Lookup(checkpointed, False)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a join's right side if it fits, else leave it to Spark's skew-aware shuffle."""
    return materialize_lookup(df).rows
