"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seatlake.sources.raw import FEEDS

UPLOAD_COLUMNS = {
    "file_id": pa.int64(),
    "folder": pa.string(),
    "file_name": pa.string(),
    "uploaded_at": pa.timestamp("us"),
    "content": pa.string(),
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def build_arrow_table(name: str, rows: Sequence[Sequence[object]]) -> pa.Table:
    """Build an Arrow table from `upload_files` rows or raw rows of (record_id, loaded_at, business columns...)."""
    columns = UPLOAD_COLUMNS
    if name in FEEDS:
        columns = {"record_id": pa.int64(), "loaded_at": pa.timestamp("us")}
        columns |= dict.fromkeys(FEEDS[name].columns, pa.string())
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def write_inputs(folder: Path, **tables: Sequence[Sequence[object]]) -> str:
    """Write the raw tables and uploads to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in (*FEEDS, "upload_files"):
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def run_concurrently(
    jobs: Iterable[Callable], run_job: Callable[[Callable], DataFrame]
) -> Callable[[Callable], pa.Table]:
    """Run small jobs concurrently and return a function that gets a job's result or re-raises its exception."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            job: pool.submit(lambda job: run_job(job).toArrow(), job) for job in jobs
        }
    return lambda job: futures[job].result()


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _comparable(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return float(f"{value:.11g}") if isinstance(value, float) else value


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, with naive UTC timestamps and floats rounded to 11 significant digits."""
    return list(
        zip(
            *[
                map(_comparable, column.to_pylist())
                for column in _to_arrow_table(result).columns
            ]
        )
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence[object]]
) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual_counts = Counter(rows_of(result))
    expected_counts = Counter(tuple(map(_comparable, row)) for row in expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that the result's columns, types and rows match DuckDB's output for `query`."""
    actual = _to_arrow_table(result)
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_rows(actual, rows_of(expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def job_name(job: Callable) -> str:
    return job.__name__


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark quickly evicts skipped stages from its status store.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle records written by all jobs that `action` triggers."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written by all jobs that `action` triggers."""
    return sum(stage.shuffleWriteBytes() for stage in _collect_stages(spark, action))
