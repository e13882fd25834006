"""Flatten airplane model files: JSON documents of the form {manufacturer: {model: {attribute: value}}}."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, transform

from seatlake.functions.text import safe_name
from seatlake.sources.sheets import NO_CONTENT

INVALID_JSON = "invalid_json"


def _extract_models(content_column: str) -> Column:
    """Extract each document's models in file order as [name, text] pairs, or null if it is not a JSON object.

    Parsing runs in Python because Spark's JSON readers normalize numbers ('1.50' to '1.5'), ignore
    trailing content, and either lose key order or cannot distinguish strings from objects.
    The helpers are nested so that executors do not need the package installed.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def get_items(value: object) -> list[tuple[str, object]]:
        return list(value.items()) if isinstance(value, dict) else []

    def to_string(value: object) -> str | None:
        if isinstance(value, (dict, list)):
            value = json.dumps(value, ensure_ascii=False)
        # A JSON escape can produce an unpaired surrogate, which a string column cannot store.
        return None if value is None else str(value).encode(errors="replace").decode()

    def flatten_document(document: str | None) -> list[list[list[str | None]]] | None:
        try:
            catalog = json.loads(
                document or "",
                parse_int=str,
                parse_float=str,
                parse_constant=reject_constant,
            )
        except (ValueError, RecursionError):
            return None
        models = [
            [
                list(map(to_string, pair))
                for pair in (
                    ("manufacturer", manufacturer),
                    ("model", model),
                    *get_items(attrs),
                )
            ]
            for manufacturer, manufacturer_models in get_items(catalog)
            for model, attrs in get_items(manufacturer_models)
        ]
        return models if isinstance(catalog, dict) else None

    @arrow_udf("array<array<array<string>>>")
    def flatten_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(flatten_document, documents.to_pylist()),
            pa.list_(pa.list_(pa.list_(pa.string()))),
        )

    return flatten_batch(content_column)


def parse_model_files(files_df: DataFrame) -> DataFrame:
    """Parse each JSON document in `content` into one row per model, with the same schema as `parse_sheets`.

    Manufacturers with non-object values are skipped, and models with non-object values have no
    attributes. If several attributes have the same sanitized name, the first is kept.
    """
    passthrough = [name for name in files_df.columns if name != "content"]
    problem = f"CASE WHEN content IS NULL THEN '{NO_CONTENT}' WHEN models IS NULL THEN '{INVALID_JSON}' END"
    cells_sql = """map_from_entries(filter(
        zip_with(names, pairs, (name, pair) -> struct(name AS name, pair[1] AS text)),
        (cell, i) -> array_position(names, cell.name) = i + 1
    ))"""
    return (
        files_df.withColumn("models", _extract_models("content"))
        .selectExpr(
            *passthrough,
            f"{problem} AS problem",
            "posexplode(coalesce(models, array(NULL))) AS (position, pairs)",
        )
        .hint("rebalance")
        .withColumn("names", transform("pairs", lambda pair: safe_name(pair[0])))
        .selectExpr(
            *passthrough, "position + 1 AS position", f"{cells_sql} AS cells", "problem"
        )
    )
