"""Helpers for DataFrame transformations written as Spark SQL expression strings.

SQL strings and ``Column`` objects produce the same plan, but each ``Column`` operator makes about
a dozen JVM calls, which adds up to seconds for a table with fifty computed columns.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tierwise.functions.literals import Constant, array, literal

# Maps output column names to SQL expressions.
Record = Mapping[str, str]


def alias_expressions(expressions: Record) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select columns and named expressions; expressions may reference earlier aliases."""
    return rows.selectExpr(*columns, *alias_expressions(expressions))


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append computed columns; expressions may reference earlier aliases."""
    return project(rows, "*", **expressions)


def aggregate(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Compute the named aggregates grouped by ``keys``, or globally if no keys are given."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[Constant, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending each one's mapping key as ``label_col``."""
    return union(
        df.selectExpr(f"{literal(key)} AS {label_col}", "*") for key, df in dfs.items()
    )


def explode_records(
    rows: DataFrame, records: Iterable[Record], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one output row per record."""
    return rows.selectExpr(*keep, f"inline({_struct_array(records)})")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from constants, such as fitted model coefficients.

    Unlike with ``createDataFrame``, reading the result does not require a Python worker.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    parsed = F.from_json(F.lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array of any length, passed to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def summary_rows(rows: DataFrame, records: Iterable[Record]) -> DataFrame:
    """Compute one row of global aggregates per record in a single pass, even for empty input."""
    return aggregate(rows, records=_struct_array(records)).selectExpr("inline(records)")


def _struct_array(records: Iterable[Record]) -> str:
    return array(
        f"struct({', '.join(alias_expressions(record))})" for record in records
    )
