"""Storage and load strategies for the rental fact table."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    equal_null,
    floor,
    lit,
    pmod,
    shiftleft,
    when,
)

from spokehouse.functions import coalesce_zero, trips, utc
from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.runtime import default_option
from spokehouse.sources.table import CommitMetadata, Table

START_MONTH = "start_month"
ROWS_PER_FILE_SETTING = "spark.spokehouse.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 1_000_000

_CORRECTED = "corrected"
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
# Recent months tend to be in a few files, so with one split per core a single task would read them.
_SPLITS_PER_CORE = 8


def with_start_month(df: DataFrame) -> DataFrame:
    """Add the partition column for stored hires and rentals."""
    return df.withColumn(START_MONTH, utc.month("start_date"))


def collect_start_months(df: DataFrame) -> list[date]:
    """Collect the sorted, distinct start months. The result is small: one entry per partition."""
    months = with_start_month(df).select(START_MONTH).distinct()
    return sorted(row[START_MONTH] for row in months.collect())


def with_station_slice(
    rentals: DataFrame, starts: DataFrame | None = None
) -> DataFrame:
    """Add a ``slice`` column that splits each month into roughly file-sized start station ranges.

    A station that exceeds one file gets its own slices, hashed by end station. Range bounds come
    from counts per month and station, which scan only a few columns. Pass precomputed ``starts``
    to skip that scan. They may be approximate, but must cover every month and station in the data.
    """
    if starts is None:
        starts = rentals.withColumn("starts", lit(1))
    conf = rentals.sparkSession.conf
    row_count = col("count")
    rows_per_file = int(conf.get(ROWS_PER_FILE_SETTING, str(DEFAULT_ROWS_PER_FILE)))
    offset = (
        F.sum(row_count).over(Window.partitionBy("month").orderBy("station"))
        - row_count
    )
    ranges = (
        starts.groupBy(
            col(START_MONTH).alias("month"), col("start_station_id").alias("station")
        )
        .agg(F.sum("starts").alias("count"))
        .withColumns(
            {
                "range": floor(offset / rows_per_file),
                "parts": ceil(row_count / rows_per_file),
            }
        )
        .filter((col("range") > 0) | (col("parts") > 1))
    )
    join_condition = (col(START_MONTH) == col("month")) & equal_null(
        "start_station_id", "station"
    )
    bucket = when(col("parts") > 1, pmod(F.hash("end_station_id"), col("parts")) + 1)
    slice_id = (shiftleft(coalesce_zero("range"), 32) + coalesce_zero(bucket)).alias(
        "slice"
    )
    return rentals.join(broadcast_if_small(ranges), join_condition, "left").select(
        *rentals.columns, slice_id
    )


class FactStore:
    """The rental fact table, partitioned by start month and clustered by start and end station.

    Loads are atomic, so an interrupted load is safe to retry. All loads except a full load raise
    SchemaMismatch if the input columns differ from the stored schema.

    The ``corrected`` flag marks input that includes late-arriving and corrected hires. Once the
    table holds such rows, only a full load can revert it to the originally published hires.

    Passing ``starts``, the counts per month and station, scans the input once instead of twice.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, START_MONTH, trips.ROUTE, slicer=with_station_slice
        )

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read all rentals, or only ``months``. Other partitions are pruned before file listing."""
        return self.table.read(months).drop(START_MONTH)

    def high_water_mark(self) -> date | None:
        """Return the month of the latest stored rental, without scanning any data."""
        return max(map(date.fromisoformat, self.table.partitions()), default=None)

    def is_corrected(self) -> bool:
        """Return whether corrections have been loaded since the last uncorrected full load."""
        return bool(self.table.marks().get(_CORRECTED))

    def load_full(
        self,
        fact: DataFrame,
        metadata: CommitMetadata | None = None,
        corrected: bool = False,
        starts: DataFrame | None = None,
    ) -> None:
        """Overwrite the entire table."""
        metadata = (metadata or {}) | {_CORRECTED: corrected}
        self._sliced_by(starts).replace(with_start_month(fact), metadata)

    def load_incremental(
        self,
        fact: DataFrame,
        metadata: CommitMetadata | None = None,
        late_months: Collection[date] = (),
        corrected: bool = False,
        starts: DataFrame | None = None,
    ) -> None:
        """Load from the high-water mark onwards, plus ``late_months``. Fully load an empty table.

        The high-water mark month is reloaded in full. Whole partitions are overwritten, so
        starting at the latest stored rental would lose the earlier rows of that month.
        """
        if self.is_corrected() and not corrected:
            raise ValueError(
                f"Loading published hires would undo corrections in {self.table.path}"
            )
        df = self._storable(fact)
        metadata = (metadata or {}) | {_CORRECTED: corrected}
        watermark = self.high_water_mark()
        if watermark is None:
            self._sliced_by(starts).replace(df, metadata)
        else:
            months = [watermark, *late_months]
            should_load = (col(START_MONTH) >= watermark) | col(START_MONTH).isin(
                months
            )
            table = self._sliced_by(
                None if starts is None else starts.filter(should_load)
            )
            min_splits = (
                _SPLITS_PER_CORE * self.table.spark.sparkContext.defaultParallelism
            )
            with default_option(df.sparkSession, _SPLITS_SETTING, min_splits):
                table.replace_partitions(
                    df.filter(_start_date_predicate(months) & should_load),
                    months,
                    metadata,
                )

    def correct_months(self, fact: DataFrame, months: Collection[date]) -> None:
        """Overwrite ``months`` from the corrected ``fact``, clearing any it has no rows for."""
        if months:
            should_load = _start_date_predicate(months) & col(START_MONTH).isin(
                list(months)
            )
            df = self._storable(fact).filter(should_load)
            self.table.replace_partitions(df, months, {_CORRECTED: True})

    def append(self, fact: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append rentals to their monthly partitions."""
        self.table.append(self._storable(fact), metadata)

    def monthly_totals(self) -> DataFrame:
        """Return control totals for each month currently stored."""
        return (
            self.table.read()
            .groupBy(col(START_MONTH).alias("month_start"))
            .agg(
                count("*").alias("rows"),
                coalesce_zero(F.sum("duration_sec")).alias("seconds"),
            )
        )

    def _sliced_by(self, starts: DataFrame | None) -> Table:
        return replace(self.table, slicer=partial(with_station_slice, starts=starts))

    def _storable(self, fact: DataFrame) -> DataFrame:
        # Validate the schema before deriving the month, since start_date itself may be invalid.
        validated = self.table.conform(
            fact.withColumn(START_MONTH, lit(None).cast("date"))
        )
        return with_start_month(validated)


def _start_date_predicate(months: Collection[date]) -> Column:
    """Return a lower bound that can be pushed down to the scan, unlike one on the derived month."""
    return col("start_date") >= utc.midnight_literal(min(months))
