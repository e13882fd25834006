"""Data quality checks. Each check returns its failing rows and passes if there are none."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, isnotnull

from seatlake.concurrency import run_concurrently
from seatlake.functions.parsing import evaluate_once, read_id
from seatlake.functions.text import quoted, sql_text
from seatlake.models.columns import pii_columns
from seatlake.operators.compare import find_differing_rows
from seatlake.operators.id_sets import IdSet, is_id_column
from seatlake.operators.joins import lookup, union_all
from seatlake.operators.records import find_duplicate_keys
from seatlake.session import create_literal_df
from seatlake.storage.slicewise import differing_stored_rows
from seatlake.storage.table import Table
from seatlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"
LOG_LEVELS = {WARN: logging.WARNING, ERROR: logging.ERROR}

# Excluded from reconciliation: layers are written by different runs, so their timestamps can differ.
TIMESTAMP_AUDIT_COLUMNS = ("updated_at",)

# Loads a table by name.
TableLoader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class StoredTableLoader:
    """A `TableLoader` that also exposes the `stored` tables, so checks can use their storage layout."""

    read: TableLoader
    stored: Mapping[str, Table]

    def __call__(self, name: str) -> DataFrame:
        return self.read(name)


@dataclass(frozen=True)
class Check(ABC):
    """Base class for checks on a column. A failure with severity 'warn' never stops a build."""

    table: str
    column: str
    _: KW_ONLY
    name: str
    severity: str = ERROR

    @abstractmethod
    def failing(self, loader: TableLoader) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class RowRule(Check):
    """Check a SQL condition on each row. As in a CHECK constraint, a null result passes."""

    condition: str

    @property
    def broken(self) -> str:
        return f"NOT ({self.condition})"

    def failing(self, loader: TableLoader) -> DataFrame:
        return loader(self.table).filter(self.broken)


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique in each group defined by the `within` columns."""

    within: tuple[str, ...] = ()
    _: KW_ONLY
    name: str = "unique"

    def failing(self, loader: TableLoader) -> DataFrame:
        df = loader(self.table).filter(isnotnull(self.column))
        if not self.within and is_id_column(df, self.column):
            df = IdSet.around_repeats(df.select(self.column)).search(df, self.column)
        return find_duplicate_keys(df, [*self.within, self.column])


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every non-null value is in `values`. Each distinct invalid value is one failure."""

    values: tuple[str, ...]
    _: KW_ONLY
    name: str = "accepted_values"

    def failing(self, loader: TableLoader) -> DataFrame:
        invalid_df = loader(self.table).filter(~col(self.column).isin(*self.values))
        return invalid_df.groupBy(self.column).agg(expr("count(1) AS row_count"))


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every non-null value exists in `target`, by default in the same-named column."""

    target: str
    target_column: str | None = None
    _: KW_ONLY
    name: str = "relationships"

    def _known(self, loader: TableLoader) -> DataFrame:
        return loader(self.target).selectExpr(
            f"{self.target_column or self.column} AS {self.column}"
        )

    def missing_values(self, loader: TableLoader) -> DataFrame:
        """Return the foreign keys missing from the target, each with the `row_count` of referencing rows."""
        grouped = loader(self.table).filter(isnotnull(self.column)).groupBy(self.column)
        return grouped.agg(expr("count(1) AS row_count")).join(
            self._known(loader), self.column, "left_anti"
        )

    def failing(self, loader: TableLoader) -> DataFrame:
        df = loader(self.table).filter(isnotnull(self.column))
        target_keys_df = self._known(loader)
        if is_id_column(df, self.column) and is_id_column(target_keys_df, self.column):
            return IdSet.of(target_keys_df, store=False).search(
                df, self.column, "left_anti"
            )
        return lookup(df, target_keys_df, self.column, "left_anti")


@dataclass(frozen=True)
class Audit(Check):
    """Base class for checks that a table, keyed by `column`, is in sync with its `upstream` table."""

    upstream: str


@dataclass(frozen=True)
class CompletenessAudit(Audit):
    """Check that every parseable ID in a raw table has been staged. Each missing ID is one failure."""

    _: KW_ONLY
    name: str = "source_drift"

    def failing(self, loader: TableLoader) -> DataFrame:
        source_ids_df = loader(self.upstream).select(
            evaluate_once(read_id(self.column)).alias(self.column)
        )
        return (
            source_ids_df.dropna()
            .distinct()
            .join(loader(self.table), self.column, "left_anti")
        )


@dataclass(frozen=True)
class ReconciliationAudit(Audit):
    """Check that both tables have the same rows in their shared columns. Each mismatched key is one failure."""

    _: KW_ONLY
    name: str = "audit"

    def failing(self, loader: TableLoader) -> DataFrame:
        upstream_df = loader(self.upstream)
        downstream_df = loader(self.table)
        excluded_cols = {
            *TIMESTAMP_AUDIT_COLUMNS,
            *set(upstream_df.columns) - set(downstream_df.columns),
        }
        if (
            isinstance(loader, StoredTableLoader)
            and {self.upstream, self.table} <= loader.stored.keys()
        ):
            diff_df = differing_stored_rows(
                loader.stored[self.upstream],
                loader.stored[self.table],
                excluded_cols,
                self.column,
            )
        else:
            diff_df = find_differing_rows(
                upstream_df, downstream_df, excluded_cols, self.column
            )
        row_struct = (
            f"struct({', '.join(map(quoted, diff_df.drop('in_a', 'in_b').columns))})"
        )
        agg_exprs = (
            f"max(IF(in_a, {row_struct}, NULL)) AS expected",
            f"max(IF(in_b, {row_struct}, NULL)) AS found",
        )
        return diff_df.groupBy(self.column).agg(*map(expr, agg_exprs))


def not_null(table: str, *columns: str) -> list[RowRule]:
    """Build a not-null check for each column. Empty strings pass."""
    return [
        RowRule(table, column, f"{quoted(column)} IS NOT NULL", name="not_null")
        for column in columns
    ]


def in_range(
    table: str,
    column: str,
    low: float | None = None,
    high: float | None = None,
    strictly: bool = False,
    **kwargs: str,
) -> RowRule:
    """Build a check that the column is within the given bounds, inclusive unless `strictly` is set."""
    op = "<" if strictly else "<="
    bound_predicates = [
        (low, f"{low} {op} {quoted(column)}"),
        (high, f"{quoted(column)} {op} {high}"),
    ]
    condition = " AND ".join(
        predicate for bound, predicate in bound_predicates if bound is not None
    )
    return RowRule(table, column, condition or "true", **{"name": "in_range", **kwargs})


def greater_than(
    table: str, column: str, other_column: str, or_equal: bool = False, **kwargs: str
) -> RowRule:
    """Build a check that `column` is greater than (or optionally equal to) `other_column`."""
    condition = f"{quoted(column)} {'>=' if or_equal else '>'} {quoted(other_column)}"
    return RowRule(table, column, condition, **{"name": "greater_than", **kwargs})


def matches(table: str, column: str, pattern: str, **kwargs: str) -> RowRule:
    """Build a check that the entire string matches a regular expression."""
    anchored_pattern = sql_text(rf"\A(?:{pattern})\z")
    return RowRule(
        table,
        column,
        f"{quoted(column)} RLIKE {anchored_pattern}",
        **{"name": "matches", **kwargs},
    )


def collect_rule_violations(
    rules: Sequence[RowRule], label_fn: Callable[[RowRule], str]
) -> Column:
    """Return an array column with the SQL value `label_fn(rule)` for each rule the row violates."""
    labels = ", ".join(f"IF({rule.broken}, {label_fn(rule)}, NULL)" for rule in rules)
    return expr(f"array_compact(array({labels}))")


def find_rule_failures(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return each row once per violated rule, with `check_name` and `column_name`, in a single scan."""
    violations = collect_rule_violations(
        rules, lambda rule: f"struct({', '.join(_check_label_exprs(rule))})"
    )
    return df.filter(" OR ".join(rule.broken for rule in rules)).select(
        "*", inline(violations)
    )


def _check_label_exprs(check: Check) -> list[str]:
    return [
        f"{sql_text(check.name)} AS check_name",
        f"{sql_text(check.column)} AS column_name",
    ]


def _serialize_failures(failures: DataFrame) -> DataFrame:
    """Failures of any shape as JSON. More people read these than the tables, so personal data stays out."""
    excluded_cols = {"check_name", "column_name", *pii_columns(failures.schema)}
    payload_cols = ", ".join(
        quoted(name) for name in failures.columns if name not in excluded_cols
    )
    return failures.selectExpr(
        "check_name", "column_name", f"to_json(struct({payload_cols})) AS failing_row"
    )


def find_check_failures(loader: TableLoader, checks: Sequence[Check]) -> DataFrame:
    """Return the failures of checks on a single table as `check_name`, `column_name` and `failing_row`."""
    df = loader(checks[0].table)
    rules = [check for check in checks if isinstance(check, RowRule)]
    failure_dfs = [
        check.failing(loader).selectExpr("*", *_check_label_exprs(check))
        for check in checks
        if check not in rules
    ]
    if rules:
        failure_dfs.append(find_rule_failures(df, rules))
    return union_all(map(_serialize_failures, failure_dfs))


@dataclass(frozen=True)
class CheckReport:
    """Failure counts for each check that was run."""

    failures: dict[Check, int]

    def status(self, check: Check) -> str:
        return check.severity if self.failures[check] else PASS

    def count(self, status: str) -> int:
        """Return the number of checks with the given status."""
        return sum(self.status(check) == status for check in self.failures)

    @property
    def failed(self) -> bool:
        return self.count(ERROR) > 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per check."""
        rows = [
            {
                "table_name": check.table,
                "check_name": check.name,
                "column_name": check.column,
                "severity": check.severity,
                "failures": failure_count,
                "status": self.status(check),
            }
            for check, failure_count in self.failures.items()
        ]
        base_schema = (
            "table_name string, check_name string, column_name string, severity string"
        )
        return create_literal_df(
            spark, rows, f"{base_schema}, failures bigint, status string"
        )


def run_checks(
    warehouse: Warehouse, loader: TableLoader, checks: Sequence[Check]
) -> CheckReport:
    """Run all checks, even if some fail, and write the failing rows to `quality.<table>_failures`."""
    if len({(check.table, check.name, check.column) for check in checks}) < len(checks):
        raise ValueError("Checks on the same column need different names")
    get_table = attrgetter("table")
    checks_by_table = {
        table: list(group)
        for table, group in groupby(sorted(checks, key=get_table), get_table)
    }

    def check_table(table: str) -> dict[tuple[str, str], int]:
        failures_df = warehouse.store(
            f"quality.{table}_failures",
            find_check_failures(loader, checks_by_table[table]),
        )
        counts = failures_df.groupBy("check_name", "column_name").count().collect()
        return {(name, column): failure_count for name, column, failure_count in counts}

    failure_counts = run_concurrently(warehouse.spark, checks_by_table, check_table)
    report = CheckReport(
        {
            check: failure_counts[check.table].get((check.name, check.column), 0)
            for check in checks
        }
    )
    for status, level in LOG_LEVELS.items():
        if report.count(status):
            log.log(
                level,
                "%d checks on %s have status %s",
                report.count(status),
                ", ".join(checks_by_table),
                status,
            )
    return report


def store_findings(
    warehouse: Warehouse, name: str, findings_df: DataFrame, severity: str = ERROR
) -> DataFrame:
    """Overwrite `quality.<name>` with the findings of one check or audit, log their count and return them."""
    table = warehouse.table(f"quality.{name}")
    version = table.overwrite(findings_df, notes={"severity": severity})
    if version.row_count:
        log.log(
            LOG_LEVELS[severity], "%s has %d findings", table.name, version.row_count
        )
    return table.read(version)
