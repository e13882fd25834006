"""Read sheets with all values as strings.

Uploaded sheets are CSV documents stored in a column, each with its own header. Spark's CSV source
requires files with a common schema, so these documents are parsed with regular expressions in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_format,
    expr,
    isnan,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_substr,
    replace,
    rint,
    split,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from seatlake.functions.parsing import evaluate_once
from seatlake.functions.text import quoted, safe_name
from seatlake.sources.uploads import read_uploads

# RFC 4180. A quote is only special at the start of a cell, and a carriage return only before a
# line feed. Possessive quantifiers avoid backtracking and stack growth on long cells.
QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
CELL_PATTERN = rf"(?:{QUOTED_CELL_PATTERN})?+[^,]*+"
NON_EMPTY_LINE_PATTERN = (
    rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_CELL_PATTERN}|"|\r(?!\n))++'
)

NO_CONTENT = "no_content"
COLLIDING_COLUMNS = "colliding_columns"

# Shuffle adjacent lines to the same partition so that their shared header compresses well.
LINES_PER_CHUNK = 256

# At or above this magnitude, a double cannot represent every digit exactly.
PLAIN_NUMBER_LIMIT = 1e16


def _strip_bom(column: str) -> Column:
    return when(col(column).startswith("\ufeff"), substr(column, lit(2))).otherwise(
        col(column)
    )


def _split_csv_line(line: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(
            cell
        )

    raw_cells = regexp_extract_all(concat(lit(","), line), lit(f",({CELL_PATTERN})"))
    return when(line.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(line, ",")
    )


def with_header(sheets_df: DataFrame) -> DataFrame:
    """Parse each sheet's header into `raw_names` and sanitized `column_names`. Both are null for an empty sheet."""
    header_line = regexp_substr(_strip_bom("content"), lit(NON_EMPTY_LINE_PATTERN))
    return (
        sheets_df.withColumn("raw_names", header_line)
        .withColumn("raw_names", _split_csv_line(col("raw_names")))
        .withColumn(
            "column_names", transform("raw_names", lambda name: safe_name(name))
        )
    )


def _extract_data_lines(sheets_df: DataFrame, passthrough: Sequence[str]) -> DataFrame:
    """Explode each sheet's lines, skipping the header. An invalid sheet yields one null line with `problem` set."""
    problem = expr(
        f"CASE WHEN content IS NULL THEN '{NO_CONTENT}' "
        f"WHEN size(array_distinct(column_names)) < size(column_names) THEN '{COLLIDING_COLUMNS}' END"
    )
    lines = regexp_extract_all(_strip_bom("content"), lit(NON_EMPTY_LINE_PATTERN), 0)
    exploded_lines = posexplode(
        when(isnull("problem"), lines).otherwise(expr("array(NULL)"))
    )
    return (
        with_header(sheets_df)
        .withColumn("problem", problem)
        .select(
            *passthrough,
            "column_names",
            "problem",
            exploded_lines.alias("position", "line"),
        )
        .filter("position > 0 OR line IS NULL")
    )


def parse_sheets(sheets_df: DataFrame) -> DataFrame:
    """Parse each CSV sheet in `content` into one row per record, with its `position` and `cells`.

    `cells` maps the sheet's sanitized column names to raw string values, or to null for an empty or
    missing cell. An unparseable sheet yields a single row with `problem` set. The content is
    scanned once, and its lines are rebalanced across all tasks before being split into cells.
    """
    passthrough = [name for name in sheets_df.columns if name != "content"]
    chunk_key = xxhash64(*passthrough, expr(f"position DIV {LINES_PER_CHUNK}"))
    cells_sql = "map_from_arrays(column_names, transform(column_names, (name, i) -> nullif(get(texts, i), '')))"
    return (
        _extract_data_lines(sheets_df, passthrough)
        .withColumn("run", chunk_key)
        .hint("rebalance", "run")
        .withColumn("texts", evaluate_once(_split_csv_line(col("line"))))
        .selectExpr(
            *passthrough,
            "position",
            f"IF(problem IS NULL, {cells_sql}, NULL) AS cells",
            "problem",
        )
    )


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and sanitized column names of all uploaded CSV files, flagging name collisions."""
    sheets_df = read_uploads(spark, data_dir).filter(
        "endswith(lower(file_name), '.csv')"
    )
    headers_sql = """inline(transform(column_names, (name, i) -> struct(
        i + 1 AS ordinal,
        raw_names[i] AS raw_name,
        name AS column_name,
        size(array_remove(column_names, name)) < size(column_names) - 1 AS collides
    )))"""
    return with_header(sheets_df).selectExpr("file_id", headers_sql)


def _cell_to_string(name: str, data_type: DataType) -> Column:
    value = col(quoted(name))
    if isinstance(data_type, (DoubleType, FloatType)):
        is_integral = (F.abs(value) < PLAIN_NUMBER_LIMIT) & (value == rint(value))
        fixed_point = concat(value.cast("bigint").cast("string"), lit(".0"))
        return when(is_integral, fixed_point).when(~isnan(value), value.cast("string"))
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return replace(date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"), lit(".000000"))
    return value.cast("string")


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column of a typed sheet to string.

    NaN, which spreadsheet readers use for blank cells, becomes null. Whole numbers within
    `PLAIN_NUMBER_LIMIT` never use scientific notation, and timestamps include fractional seconds only if nonzero.
    """
    return df.select(
        *[
            _cell_to_string(field.name, field.dataType).alias(field.name)
            for field in df.schema
        ]
    )


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns with `safe_name`. Raises ValueError if the sanitized names collide."""
    headers = array(*[safe_name(lit(name)) for name in df.columns])
    names = df.sparkSession.range(0, 1, 1, 1).select(headers).first()[0]
    duplicate_names = sorted({name for name in names if names.count(name) > 1})
    if duplicate_names:
        raise ValueError(f"Several columns would be named {', '.join(duplicate_names)}")
    return df.toDF(*names)


def read_csv_sheet(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a common header as strings. Large files are splittable unless `multiline` is set."""
    return spark.read.csv(
        path, header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
