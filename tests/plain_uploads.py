"""Reference implementation of upload ingestion using Python's CSV and JSON parsers, for checking the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import re
import unicodedata
from collections.abc import Iterator

from seatlake.sources.sql import DISCOVERED_UPLOADS
from tests.support import run_sql

RowCells = dict[str, str | None]


def column_name(header: str) -> str:
    normalized = header.strip().lower().translate(str.maketrans(" /\\-.", "_____"))
    name = re.sub(
        "_+",
        "_",
        "".join(
            c for c in normalized if c == "_" or unicodedata.category(c)[0] in "LN"
        ),
    )
    return name if name[:1].isalpha() or name[:1] == "_" else "_" + name


def parse_csv_rows(content: str | None) -> list[list[str]]:
    buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    return [row for row in csv.reader(buffer) if row]


def parse_csv_header(content: str | None) -> list[str]:
    return next(iter(parse_csv_rows(content)), [])


def sheet_cells(content: str | None) -> list[RowCells]:
    columns = [column_name(cell) for cell in parse_csv_header(content)]
    if len(set(columns)) < len(columns):
        return []
    padding = [""] * len(columns)
    return [
        {name: cell or None for name, cell in zip(columns, row + padding)}
        for row in parse_csv_rows(content)[1:]
    ]


def model_cells(content: str | None) -> Iterator[RowCells]:
    def dict_or_empty(value: object) -> dict:
        return value if isinstance(value, dict) else {}

    try:
        document = json.loads(
            content or "", parse_float=str, parse_int=str, parse_constant=int
        )
    except ValueError:
        return
    for manufacturer, models in dict_or_empty(document).items():
        for model, specs in dict_or_empty(models).items():
            non_null_specs = {
                column_name(name): str(value)
                for name, value in dict_or_empty(specs).items()
                if value is not None
            }
            yield {**non_null_specs, "manufacturer": manufacturer, "model": model}


def list_uploaded_files(data_dir: str) -> list[dict]:
    return run_sql(data_dir, "FROM upload_files").to_pylist()


def list_matched_files(data_dir: str) -> list[dict]:
    """Return the files selected for ingestion with their target `table_name`, oldest first."""
    matched_files_sql = f"SELECT file_id, table_name FROM ({DISCOVERED_UPLOADS})"
    query = f"FROM upload_files JOIN ({matched_files_sql}) USING (file_id) ORDER BY uploaded_at, file_id"
    return run_sql(data_dir, query).to_pylist()


def get_landed_rows(data_dir: str) -> list[tuple[dict, RowCells]]:
    """Return a (source file, cells) pair for each ingested row, oldest first."""
    return [
        (file, cells)
        for file in list_matched_files(data_dir)
        for cells in (
            model_cells
            if file["table_name"] == "supply.airplane_model"
            else sheet_cells
        )(file["content"])
    ]
