"""Read a source delivered as SQLite files with one table each.

The files are read in parallel, one rowid range per task, so they must be on a shared file system
that all executors mount at the same path. They are opened read-only.

SQLite is dynamically typed, so a number may be stored as text. Its CAST converts any text to a
number, e.g. 'N/A' to 0. This reader requires the entire value to parse as the column's type.
"""

import math
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import literal
from tierwise.functions.numeric import total
from tierwise.operators.frames import extend, project, literal_table
from tierwise.sources.catalog import SourceSchemaError
from tierwise.sources.schemas import Schema, to_ddl

BYTES_PER_TASK = 128 * 1024 * 1024
ROWS_PER_FETCH = 50_000

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


class _NumericType(NamedTuple):
    """A numeric type's SQLite name, SQL predicate for stored values, and regex for text values."""

    stored_as: str
    fits: str
    pattern: str


_NUMERIC_TYPES = {
    # Beyond 2^53, an id stored as a REAL has already lost precision.
    "bigint": _NumericType(
        "INTEGER",
        "typeof({0}) = 'integer'"
        " OR typeof({0}) = 'real' AND {0} = round({0}) AND abs({0}) < 1 << 53",
        "[+-]?[0-9]+",
    ),
    "double": _NumericType(
        "REAL",
        "typeof({0}) IN ('integer', 'real')",
        r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    ),
}


def read_sqlite(
    spark: SparkSession,
    files: Sequence[Path],
    schema: Schema,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read the schema's columns from each file's table, or the first by name if it has several.

    Invalid ids and amounts become null and are counted in the row's ``rejected_values``.
    """
    select_exprs, raw_schema, parse_exprs = [], {}, {}
    for column, dtype in schema.items():
        if dtype not in _NUMERIC_TYPES:
            select_exprs.append(f"CAST({column} AS TEXT)")
            raw_schema[column] = dtype
            continue
        sqlite_type, type_check, pattern = _NUMERIC_TYPES[dtype]
        number_col = f"_number_{column}"
        text_col = f"_text_{column}"
        select_exprs += [
            f"CASE WHEN {type_check.format(column)} THEN CAST({column} AS {sqlite_type}) END",
            f"""CASE WHEN typeof({column}) = 'blob' THEN 'blob'
                     WHEN NOT ({type_check.format(column)}) THEN CAST({column} AS TEXT) END""",
        ]
        raw_schema |= {number_col: dtype, text_col: "string"}
        cast_expr = f"try_cast({text_col} AS {dtype})"
        is_number = f"{text_col} RLIKE {literal(rf'^{pattern}\z')}"
        is_finite = f"abs(double({cast_expr})) < double('Infinity')"
        parse_exprs[column] = (
            f"IF({is_number} AND {is_finite}, {cast_expr}, {number_col})"
        )
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in raw_schema.items()}
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            query = f"SELECT {', '.join(select_exprs)} FROM {split['name']} WHERE rowid BETWEEN ? AND ?"
            with closing(sqlite3.connect(split["uri"], uri=True)) as connection:
                cursor = connection.execute(query, (split["first"], split["last"]))
                while rows := cursor.fetchmany(ROWS_PER_FETCH):
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    ranges = [
        split for file in files for split in _rowid_ranges(file, schema, bytes_per_task)
    ]
    tasks_df = literal_table(
        spark,
        [(task_id, *split) for task_id, split in enumerate(ranges)],
        "task int, uri string, name string, first long, last long",
    )
    raw_df = tasks_df.repartitionById(len(ranges), "task").mapInArrow(
        read_ranges, to_ddl(raw_schema)
    )
    rejected_count = total(
        f"int(_text_{column} IS NOT NULL AND {column} IS NULL)"
        for column in parse_exprs
    )
    return project(
        extend(raw_df, **parse_exprs), *schema, rejected_values=rejected_count
    )


def _rowid_ranges(
    file: Path, schema: Schema, bytes_per_task: int
) -> list[tuple[str, str, int, int]]:
    """Split a file into one (URI, table, first rowid, last rowid) tuple per task."""
    uri = f"{file.resolve().as_uri()}?mode=ro"
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        table = _resolve_table(connection, file, schema)
        bounds_query = (
            f"SELECT (SELECT min(rowid) FROM {table}), (SELECT max(rowid) FROM {table})"
        )
        first, last = (
            bound or 0 for bound in connection.execute(bounds_query).fetchone()
        )
    num_tasks = math.ceil(file.stat().st_size / bytes_per_task)
    starts = sorted(
        {first + (last - first + 1) * i // num_tasks for i in range(num_tasks + 1)}
    )
    return [(uri, table, start, end - 1) for start, end in pairwise(starts)]


def _resolve_table(connection: sqlite3.Connection, file: Path, schema: Schema) -> str:
    """Validate that the file's table has the schema's columns and return its quoted name."""
    [(name,)] = connection.execute(
        "SELECT min(name) FROM sqlite_schema WHERE type = 'table' AND name NOT GLOB 'sqlite_*'"
    )
    if name is None:
        raise SourceSchemaError(f"{file} has no table")
    cursor = connection.execute("SELECT lower(name) FROM pragma_table_info(?)", [name])
    table_columns = {column for (column,) in cursor}
    if missing := [column for column in schema if column not in table_columns]:
        raise SourceSchemaError(
            f"Table '{name}' of {file} lacks the columns {', '.join(missing)}"
        )
    return '"' + name.replace('"', '""') + '"'
