"""A directory of tables, grouped into schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seatlake.session import configure, new_scratch_path
from seatlake.storage.catalog import repoint_views
from seatlake.storage.files import Folder
from seatlake.storage.layout import (
    DAILY_PARTITIONING,
    UNPARTITIONED,
    Layout,
    PartitionScheme,
    get_partition_scheme,
)
from seatlake.storage.table import MAIN_BRANCH, Table, TableVersion


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under `root`, each stored in `<schema>/<table>`.

    A `branch` other than main shares the data directories but has its own versions, which are not
    visible from main. `schema_prefix`, such as 'dev_', avoids name collisions between warehouses
    that share a SQL catalog. If `serves_sql` is set, runs register frequently queried tables there.
    The `before_publish` hook is passed to every table.
    """

    spark: SparkSession
    root: str
    slicing: PartitionScheme = DAILY_PARTITIONING
    branch: str = MAIN_BRANCH
    schema_prefix: str = ""
    serves_sql: bool = False
    before_publish: Callable[[Table, TableVersion], None] | None = None

    def __post_init__(self) -> None:
        configure(self.spark)
        object.__setattr__(self, "root", Folder(self.spark, self.root).path)

    def path(self, *segments: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *segments])

    def table(self, name: str) -> Table:
        """Return a handle to the table `schema.table`. Its directories are created on first write."""
        after_publish = repoint_views if self.branch == MAIN_BRANCH else None
        return Table(
            self.spark,
            name,
            self.path(*name.split(".")),
            self.branch,
            self.before_publish,
            after_publish,
        )

    def table_names(self) -> list[str]:
        """List the names of all tables with a committed version on this branch."""
        folder = Folder(self.spark, self.root)
        return [
            f"{schema}.{table}"
            for schema in folder.names("*")
            for table in folder.names(f"{schema}/*")
            if folder.last_name(f"{schema}/{table}/versions/{self.branch}/*.json")
        ]

    def store(
        self, name: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite a table with `df` and read back the written version."""
        table = self.table(name)
        return table.read(table.overwrite(df, layout))


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open the warehouse at `root`, using the session's partition scheme for new tables.

    Without `root`, use a new directory in the shared scratch space and skip catalog registration,
    so that catalog names keep pointing to the real warehouse.
    """
    return Warehouse(
        spark,
        root or new_scratch_path(spark, "warehouse"),
        get_partition_scheme(spark),
        serves_sql=bool(root),
    )
