"""Readers for the raw feeds: one Parquet file or folder per feed, named ``<feed>.parquet``."""

import re
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from spokehouse.runtime import run_concurrently
from spokehouse.sources import schemas
from spokehouse.sources.layouts import select_one_file_per_schema

# The feeds that the warehouse is built from. Corrections arrive separately, as hire_updates.
WAREHOUSE_FEEDS = (
    "cycle_hire",
    "cycle_stations",
    "uk_bank_holidays",
    "external_events",
)


class FeedStream(NamedTuple):
    """A feed's streaming DataFrame and a schema check to run on new files before each batch."""

    rows: DataFrame
    verify: Callable[[], object]


class Sources:
    """Lazily loads the feeds in a folder using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._verified: set[str] = set()

    def with_hires(self, hires: DataFrame) -> "Sources":
        """Return a copy with the hires feed replaced, e.g. by corrected hires or a catalog table."""
        sources = Sources(self.spark, self.folder)
        sources._opened = self._opened | {
            "cycle_hire": hires.select(*schemas.HIRE_COLUMNS)
        }
        return sources

    @property
    def hires(self) -> DataFrame:
        """Published hire records; may contain duplicate IDs and duplicate rows."""
        return self.read("cycle_hire")

    @property
    def updates(self) -> DataFrame:
        """Late-arriving, corrected and redelivered hires, each as a full record."""
        return self.read("hire_updates")

    @property
    def stations(self) -> DataFrame:
        """The current snapshot of the docking stations, one row per ID."""
        return self.read("cycle_stations")

    @property
    def holidays(self) -> DataFrame:
        """The manually maintained list of public holidays."""
        return self.read("uk_bank_holidays")

    @property
    def events(self) -> DataFrame:
        """The manually maintained list of disruptions."""
        return self.read("external_events")

    @property
    def readings(self) -> DataFrame:
        """Polled station occupancy readings; may contain duplicate rows."""
        return self.read("dock_readings")

    def read(self, feed: str) -> DataFrame:
        """Read a feed by name.

        Raises SchemaMismatch if a declared column is missing or has a different type in any file.
        """
        if feed not in self._opened:
            self._opened[feed] = self._open(feed)
        return self._opened[feed]

    def stream(self, feed: str, max_bytes_per_batch: int = 64 << 30) -> FeedStream:
        """Read a feed as a file stream, including files of any age."""
        self._open(feed)
        # The file stream source treats a plain path as a folder; a glob also matches a single file.
        glob_pattern = re.sub(r"[^/]+$", r"{\g<0>}", self._path(feed))
        stream_df = (
            self.spark.readStream.schema(schemas.FEED_SCHEMAS[feed])
            .option("maxBytesPerTrigger", max_bytes_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(glob_pattern)
        )
        return FeedStream(stream_df, verify=lambda: self._open(feed))

    def _open(self, feed: str) -> DataFrame:
        """Read the feed's current files, validating the schemas of any not yet verified."""
        expected_schema = schemas.FEED_SCHEMAS[feed]

        def validate_schema(file: str) -> None:
            diffs = schemas.compare(
                expected_schema, self.spark.read.parquet(unquote(file)).schema
            )
            if breaking_changes := [diff for diff in diffs if diff.kind != "added"]:
                raise schemas.SchemaMismatch(f"{feed} in {file}", breaking_changes)

        df = self.spark.read.schema(expected_schema).parquet(self._path(feed))
        new_files = set(df.inputFiles()) - self._verified
        run_concurrently(
            self.spark,
            validate_schema,
            select_one_file_per_schema(self.spark, new_files),
        )
        self._verified |= new_files
        return df

    def _path(self, feed: str) -> str:
        return f"{self.folder}/{feed}.parquet"
