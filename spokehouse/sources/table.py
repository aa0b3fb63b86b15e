"""A Parquet table with atomic, manifest-based commits.

Spark's overwrite modes delete the old files before the new ones are in place, so a failed job can
leave a table partially written. Here each load is written to a new directory and committed by
publishing a small manifest that lists the table's directories::

    <table>/_loads/load=id-3f2a/start_month=2022-05-01/part-00000.parquet
    <table>/_loads/load=id-9c41/start_month=2022-06-01/part-00000.parquet
    <table>/_manifests/v00000002.json

Readers see either the old manifest or the new one, and a load may read the table it overwrites.
Tools skip names that begin with an underscore, so reading the table's path as plain files fails
instead of mixing loads. Data is never deleted here: ``superseded_folders`` lists what a retention
job can remove. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.sources import schemas
from spokehouse.sources.folder import Folder

CommitMetadata = dict[str, str | int | dict]
Partition = date | str


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    marks: CommitMetadata = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A table at a path, optionally partitioned by a date or label column.

    Attributes:
        partition_by: The partition column.
        cluster_by: The sort order within the files of a partition.
        slicer: Adds a ``slice`` column that assigns a partition's rows to files. If omitted,
            large partitions are split by size only.

    The write methods accept commit metadata (``marks``), such as a streaming batch ID. It is
    committed atomically with the data, so a restarted job knows exactly which writes completed.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    slicer: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether any load has been committed, even an empty one."""
        return self._current().version > 0

    def marks(self) -> CommitMetadata:
        """Return the commit metadata, with the latest value for each key."""
        return self._current().marks

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._current().folders}
        )

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return [f"{self._loads}/{folder}" for folder in self._current().folders]

    def superseded_folders(self) -> list[str]:
        """List replaced or uncommitted directories, which are safe to delete while no job runs."""
        loads = Folder(self.spark, self._loads).names("load=")
        all_folders = {
            f"{self._loads}/{folder}"
            for load_dir in loads
            for folder in self._folders_of(load_dir)
        }
        return sorted(all_folders - set(self.folders()))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions, isolated from later writes."""
        manifest = self._current()
        if partitions is None:
            return self._scan(manifest, manifest.folders)
        selected = set(map(str, partitions))
        return self._scan(
            manifest,
            [f for f in manifest.folders if _parse_partition_value(f) in selected],
        )

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the whole table with ``df``. This is the only write that may change the schema."""
        self._load(df, lambda partition: False, marks)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        marks: CommitMetadata | None = None,
    ) -> None:
        """Drop the given partitions and append ``df``, whose rows may belong to any partition."""
        replaced = set(map(str, partitions))
        self._load(self.conform(df), lambda partition: partition not in replaced, marks)

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions(df, (), marks)

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite partitions fragmented across more than ``max_folders`` directories."""
        if not self.partition_by:
            self.replace(self.read().hint("rebalance"))
            return
        folder_counts = Counter(map(_parse_partition_value, self._current().folders))
        if fragmented := [
            name for name, count in folder_counts.items() if count > max_folders
        ]:
            self.replace_partitions(self.read(fragmented), fragmented)

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder columns to match the table. Raise SchemaMismatch if names or types differ."""
        manifest = self._current()
        if not manifest.version:
            return df
        table_schema = StructType.fromJson(manifest.schema)
        if differences := schemas.compare(table_schema, df.schema):
            raise schemas.SchemaMismatch(self.path, differences)
        return df.select(*table_schema.names)

    def _scan(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        if not manifest.version:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._loads)
        return reader.parquet(*(f"{self._loads}/{name}" for name in folders)).select(
            *schema.names
        )

    def _load(
        self,
        df: DataFrame,
        should_retain: Callable[[str], bool],
        marks: CommitMetadata | None,
    ) -> None:
        manifest = self._current()
        load_dir = f"load=id-{uuid.uuid4().hex}"
        retained_folders = [
            folder
            for folder in manifest.folders
            if should_retain(_parse_partition_value(folder))
        ]
        new_manifest = _Manifest(
            version=manifest.version + 1,
            schema=df.schema.toNullable().jsonValue(),
            folders=retained_folders + self._write(df, load_dir),
            marks=manifest.marks | (marks or {}),
        )
        self._manifests().publish_text(
            _manifest_name(new_manifest.version), json.dumps(asdict(new_manifest))
        )

    def _write(self, df: DataFrame, load_dir: str) -> list[str]:
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.slicer:
            df = self.slicer(df)
            partition_cols = [*partition_cols, "slice"]
        if partition_cols:
            # Wide rows sort faster when the sort keys are the leading columns.
            df = df.select(*partition_cols, *df.drop(*partition_cols).columns)
            # Rebalancing coalesces small partitions into one task and splits large ones by size.
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *self.cluster_by
            )
        df.write.parquet(
            f"{self._loads}/{load_dir}", partitionBy=partition_cols or None
        )
        return self._folders_of(load_dir)

    def _folders_of(self, load_dir: str) -> list[str]:
        if not self.partition_by:
            return [load_dir]
        names = Folder(self.spark, f"{self._loads}/{load_dir}").names(
            f"{self.partition_by}="
        )
        return [f"{load_dir}/{name}" for name in names]

    @property
    def _loads(self) -> str:
        return f"{self.path}/_loads"

    def _manifests(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_manifests")

    def _current(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so binary search avoids a listing."""
        manifests, upper_bound = self._manifests(), 1

        def is_missing(version: int) -> bool:
            return not manifests.holds(_manifest_name(version))

        while not is_missing(upper_bound):
            upper_bound *= 2
        if (
            latest_version := bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        ):
            return _Manifest(
                **json.loads(manifests.read_text(_manifest_name(latest_version)))
            )
        return _Manifest()


def _manifest_name(version: int) -> str:
    return f"v{version:08d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
