"""A versioned Parquet table with atomic commits.

Spark cannot overwrite files that it is reading, and a failed overwrite leaves a partial table. So
every write goes to a new directory, and a small manifest then lists the directories that make up
the table:

    data/_write=<id>/_slice=<value>/part-*.parquet
    versions/<branch>/0000000007.json
    erasures/0000000001.json

Readers use the latest manifest. Files are never modified or deleted, which is enough to support
rollback and trial builds. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import ChainMap, Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from itertools import groupby
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from seatlake.concurrency import run_concurrently
from seatlake.functions.times import from_micros
from seatlake.operators.batches import process_in_batches
from seatlake.operators.incremental import get_high_water_mark
from seatlake.operators.schema import require_schema, sync_schema
from seatlake.storage.files import Folder, escape_glob
from seatlake.storage.layout import PARTITION_COLUMN, UNPARTITIONED, Layout

MAIN_BRANCH = "main"
WRITE_ID_COLUMN = "_write"
DELETE_FLAG_COLUMN = "erase"
NULL_PARTITION_DIR = "__HIVE_DEFAULT_PARTITION__"
SMALL_FILE_BYTES = 4 << 20

# Optional input column on write: true for rows that are carried over unchanged.
CARRIED_OVER_COLUMN = "_carried"

CommitMetadata = Mapping[str, Any]
PartitionValues = Collection[str | None]


class TableNotFoundError(LookupError):
    """Raised when the table or the requested version has not been committed."""


@dataclass(frozen=True)
class FileGroup:
    """A directory of Parquet files belonging to a single partition."""

    slice: str | None
    folder: str
    files: int
    size_bytes: int


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot with its statistics and commit metadata."""

    schema: StructType
    layout: Layout
    parts: tuple[FileGroup, ...]
    row_count: int
    mark: datetime | None
    inserted: int
    updated: int = 0
    number: int = 0
    operation: str = "overwrite"
    notes: CommitMetadata = field(default_factory=dict)

    @property
    def size_bytes(self) -> int:
        return sum(group.size_bytes for group in self.parts)

    @property
    def file_count(self) -> int:
        return sum(group.files for group in self.parts)

    @property
    def slices(self) -> set[str | None]:
        return {group.slice for group in self.parts}

    @property
    def slice_bytes(self) -> Counter[str | None]:
        sizes = Counter()
        for group in self.parts:
            sizes[group.slice] += group.size_bytes
        return sizes

    def parts_outside(self, slices: PartitionValues) -> tuple[FileGroup, ...]:
        """Return the file groups outside the given partitions."""
        return tuple(group for group in self.parts if group.slice not in slices)

    def slices_changed_since(self, earlier: TableVersion) -> set[str | None]:
        """Return the partitions written or cleared between `earlier` and this version."""
        return {group.slice for group in set(self.parts) ^ set(earlier.parts)}

    def to_json(self) -> str:
        return json.dumps(
            {**asdict(self), "schema": self.schema.jsonValue()},
            default=datetime.isoformat,
        )

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        manifest = json.loads(text)
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        layout = manifest["layout"]
        manifest["layout"] = Layout(**{**layout, "sort_by": tuple(layout["sort_by"])})
        manifest["parts"] = tuple(FileGroup(**group) for group in manifest["parts"])
        manifest["mark"] = manifest["mark"] and datetime.fromisoformat(manifest["mark"])
        return cls(**manifest)


def _get_storage_schema(df: DataFrame) -> StructType:
    return StructType(
        [
            column
            for column in df.schema
            if column.name not in (PARTITION_COLUMN, CARRIED_OVER_COLUMN)
        ]
    ).toNullable()


def _distribute_without_derived_columns(
    df: DataFrame, layout: Layout, derived_columns: Mapping[str, Column]
) -> DataFrame:
    null_placeholders = {
        name: lit(None).cast(df.schema[name].dataType) for name in derived_columns
    }
    distributed_df = layout.distribute(df.withColumns(null_placeholders))
    for name, expr in derived_columns.items():
        distributed_df = distributed_df.withColumn(name, expr).withMetadata(
            name, df.schema[name].metadata
        )
    return distributed_df


class Table:
    """A stateless handle to a stored table. Every call starts from the committed state.

    `before_publish(table, version)` runs after the files are written but before readers can see them.
    If it raises, the table is left unchanged. `after_publish` runs once the commit is visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        branch: str = MAIN_BRANCH,
        before_publish: Callable[[Table, TableVersion], None] | None = None,
        after_publish: Callable[[Table, TableVersion], None] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, path)
        self._log = f"versions/{branch}"
        self._before_publish = before_publish
        self._after_publish = after_publish

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None before the first write."""
        name = self.folder.last_name(f"{self._log}/*.json")
        return self._load(int(name.removesuffix(".json"))) if name else None

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, defaulting to the current one."""
        current = self.current()
        if current is None or (
            number is not None and not 1 <= number <= current.number
        ):
            raise TableNotFoundError(
                f"{self.name} has no version {'yet' if number is None else number}"
            )
        return current if number is None else self._load(number)

    def history(self) -> Iterator[TableVersion]:
        """Yield all versions, newest first."""
        current = self.current()
        if current:
            yield current
            yield from map(self._load, range(current.number - 1, 0, -1))

    def read(
        self, version: TableVersion | None = None, slices: PartitionValues | None = None
    ) -> DataFrame:
        """Read a version, optionally limited to some partitions. Later writes don't affect the result."""
        version = version or self.version()
        schema = version.schema
        partition_by = version.layout.slice_by
        file_groups = [
            group for group in version.parts if slices is None or group.slice in slices
        ]
        if not file_groups:
            return sync_schema(self.spark.range(0).filter("false"), schema)
        paths = [
            escape_glob(f"{self.folder.path}/{group.folder}") for group in file_groups
        ]
        if partition_by not in schema.names:
            return self.spark.read.schema(schema).parquet(*paths)
        # Read the partition column from the directory names to enable partition pruning.
        partition_fields = [
            StructField(WRITE_ID_COLUMN, StringType()),
            StructField(PARTITION_COLUMN, schema[partition_by].dataType),
        ]
        reader = self.spark.read.schema(StructType([*schema, *partition_fields]))
        df = reader.option("basePath", f"{self.folder.path}/data").parquet(*paths)
        return (
            df.drop(partition_by)
            .withColumnRenamed(PARTITION_COLUMN, partition_by)
            .to(schema)
        )

    def overwrite(
        self,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        notes: CommitMetadata | None = None,
        derived_columns: Mapping[str, Column] | None = None,
    ) -> TableVersion:
        """Overwrite the whole table, including its schema and layout.

        `derived_columns` maps column names to expressions over the other columns. They are computed after
        the shuffle to reduce its size, so the layout must not depend on them.
        """
        distributed_df = (
            _distribute_without_derived_columns(df, layout, derived_columns)
            if derived_columns
            else layout.distribute(df)
        )
        base = self.current()
        written = self._write(distributed_df, layout)
        return self._publish(base, replace(written, notes=dict(notes or {})))

    def append(
        self,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        notes: CommitMetadata | None = None,
    ) -> TableVersion:
        """Append rows without rewriting existing files. `layout` applies only when creating the table."""
        base = self.current()
        if base is None:
            return self.overwrite(df, layout, notes)
        return self.replace_slices(base, (), df, notes, "append")

    def replace_slices(
        self,
        base: TableVersion,
        slices: PartitionValues,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        operation: str = "merge",
        repeated: int = 0,
    ) -> TableVersion:
        """Atomically clear the given partitions of `base` and add `df`. Other partitions keep their files.

        `repeated` is the number of additional rows to count as updated although their values are unchanged.
        """
        staged = self._with_slices_replaced(base, slices, df)
        staged = replace(staged, updated=staged.updated + repeated)
        return self._publish(
            base,
            replace(staged, operation=operation, notes={**base.notes, **(notes or {})}),
        )

    def adopt(self, version: TableVersion, operation: str) -> TableVersion:
        """Commit files that are already in this table's directory, without copying them."""
        return self._publish(self.current(), replace(version, operation=operation))

    def restore(self, number: int) -> TableVersion:
        """Roll back to an earlier version. Intermediate versions remain readable."""
        return self.adopt(self.version(number), "restore")

    def compact(self, everything: bool = False) -> TableVersion:
        """Compact and sort partitions with too many small files, or all partitions if `everything` is set."""
        base = self.version()
        file_counts, sizes = Counter(), base.slice_bytes
        for group in base.parts:
            file_counts[group.slice] += group.files
        fragmented = {
            name
            for name in file_counts
            if file_counts[name] > base.layout.spread + sizes[name] // SMALL_FILE_BYTES
        }
        partitions = base.slices if everything else fragmented
        if not partitions:
            return base

        def cluster_partitions(batch: PartitionValues, single_task: bool) -> DataFrame:
            return base.layout.cluster(self.read(base, batch), single_task)

        written = self._write(
            process_in_batches(
                self.spark,
                {name: sizes[name] for name in partitions},
                cluster_partitions,
            ),
            base.layout,
        )
        file_groups = base.parts_outside(partitions) + written.parts
        return self._publish(
            base, replace(base, parts=file_groups, operation="compact")
        )

    def erase(self, redact: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Atomically apply `redact` to every version on every branch and return the replaced directories.

        `redact` must keep every row in its partition and flag unchanged rows in `CARRIED_OVER_COLUMN`.
        The replaced directories are no longer read by any version, but they are not deleted.
        """
        writes: dict[str, TableVersion] = {}
        for branch in self.folder.names("versions/*"):
            for version in Table(
                self.spark, self.name, self.folder.path, branch
            ).history():
                for write_dir, file_groups in groupby(
                    version.parts, lambda group: group.folder.split("/")[1]
                ):
                    candidate = replace(version, parts=tuple(file_groups))
                    # The version that committed a write lists all of its file groups, with their original schema.
                    if write_dir not in writes or len(candidate.parts) >= len(
                        writes[write_dir].parts
                    ):
                        writes[write_dir] = candidate

        def rewrite_files(write_dir: str) -> dict[str, dict]:
            original = writes[write_dir]
            redacted_df = redact(self.read(original))
            if redacted_df.filter(~col(CARRIED_OVER_COLUMN)).isEmpty():
                return {}
            by_partition = {
                group.slice: group
                for group in self._write(
                    original.layout.distribute(redacted_df), original.layout
                ).parts
            }
            return {
                group.folder: asdict(by_partition[group.slice])
                for group in original.parts
            }

        replacements = dict(
            ChainMap(*run_concurrently(self.spark, writes, rewrite_files).values())
        )
        if replacements:
            self.folder.create_text(
                f"erasures/{len(self._erasures()) + 1:010d}.json",
                json.dumps(replacements),
            )
        if self._after_publish:
            self._after_publish(
                self, replace(self.version(), operation=DELETE_FLAG_COLUMN)
            )
        return [f"{self.folder.path}/{name}" for name in sorted(replacements)]

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List older directories not referenced by the latest `keep_versions` versions. Nothing is deleted."""
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        folders = [
            {group.folder for group in version.parts} for version in self.history()
        ]
        unused = (
            set()
            .union(*folders[keep_versions:])
            .difference(*folders[:keep_versions])
            .union(*self._erasures())
        )
        return [f"{self.folder.path}/{name}" for name in sorted(unused)]

    def _load(self, number: int) -> TableVersion:
        version = TableVersion.from_json(
            self.folder.read_text(f"{self._log}/{number:010d}.json")
        )
        for replacements in self._erasures():
            file_groups = (
                (
                    FileGroup(**replacements[group.folder])
                    if group.folder in replacements
                    else group
                )
                for group in version.parts
            )
            version = replace(version, parts=tuple(file_groups))
        return version

    def _erasures(self) -> list[dict[str, dict]]:
        """Return each erasure's mapping of replaced directories to redacted file groups, oldest first."""
        return [
            json.loads(self.folder.read_text(f"erasures/{name}"))
            for name in self.folder.names("erasures/*.json")
        ]

    def _rows_in(self, version: TableVersion, slices: PartitionValues) -> int:
        if not version.parts_outside(slices):
            return version.row_count
        return (
            self.read(version, slices).count()
            if version.slices.intersection(slices)
            else 0
        )

    def _with_slices_replaced(
        self, base: TableVersion, slices: PartitionValues, df: DataFrame
    ) -> TableVersion:
        require_schema(_get_storage_schema(df), base.schema, self.name)
        retained_groups = base.parts_outside(slices)
        written = self._write(base.layout.distribute(df), base.layout)
        inserted = written.row_count - self._rows_in(base, slices)
        staged = replace(
            base,
            parts=retained_groups + written.parts,
            row_count=base.row_count + inserted,
            mark=written.mark,
            inserted=inserted,
            updated=written.inserted - inserted,
        )
        if (
            retained_groups
            and base.mark is not None
            and (written.mark is None or written.mark < base.mark)
        ):
            return replace(
                staged, mark=get_high_water_mark(self.read(staged), base.layout.mark)
            )
        return staged

    def _write(self, df: DataFrame, layout: Layout) -> TableVersion:
        """Write already distributed rows to a new directory and return an uncommitted version.

        Metrics are observed in the final stage, where Spark counts the rows of a retried
        task only once.
        """
        folder = f"data/{WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        metrics = [
            "count(1) AS rows",
            f"count_if({CARRIED_OVER_COLUMN if CARRIED_OVER_COLUMN in df.columns else 'false'}) AS carried",
            f"unix_micros(max(timestamp({layout.mark or 'NULL'}))) AS mark",
        ]
        observation = Observation()
        observed_df = df.observe(observation, *map(F.expr, metrics))
        layout.write(
            observed_df.drop(CARRIED_OVER_COLUMN), f"{self.folder.path}/{folder}"
        )
        stats = observation.get
        return TableVersion(
            schema=_get_storage_schema(df),
            layout=layout,
            parts=self._parts_in(folder, layout) if stats["rows"] else (),
            row_count=stats["rows"],
            mark=None if stats["mark"] is None else from_micros(stats["mark"]),
            inserted=stats["rows"] - stats["carried"],
        )

    def _parts_in(self, folder: str, layout: Layout) -> tuple[FileGroup, ...]:
        if layout.slice_by is None:
            file_count, size_bytes = self.folder.usage(folder)
            marker_count = len(self.folder.names(f"{folder}/_*"))
            return (FileGroup(None, folder, file_count - marker_count, size_bytes),)
        file_groups = []
        for name in self.folder.names(f"{folder}/{PARTITION_COLUMN}=*"):
            value = unquote(name.partition("=")[2])
            path = f"{folder}/{name}"
            file_groups.append(
                FileGroup(
                    None if value == NULL_PARTITION_DIR else value,
                    path,
                    *self.folder.usage(path),
                )
            )
        return tuple(file_groups)

    def _publish(self, base: TableVersion | None, staged: TableVersion) -> TableVersion:
        manifest_json = replace(staged, number=base.number + 1 if base else 1).to_json()
        version = TableVersion.from_json(manifest_json)
        if self._before_publish:
            self._before_publish(self, version)
        self.folder.create_text(
            f"{self._log}/{version.number:010d}.json", manifest_json
        )
        if self._after_publish:
            self._after_publish(self, version)
        return version
