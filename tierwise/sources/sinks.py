"""Write results as CSV for external consumers and as Parquet for downstream jobs.

Each output is a directory that is overwritten in full and committed once it contains ``_SUCCESS``.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tierwise.sources import storage
from tierwise.sources.catalog import MissingSourceError
from tierwise.sources.schemas import Schema, to_ddl

# Standard CSV with doubled quotes. Spark's defaults trim whitespace and escape with backslashes.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so a single task has to read each file in full.
MAX_ROWS_PER_CSV = 500_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame of any size in parallel as CSV files, each with a header."""
    writer = rows.write.options(**CSV_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_CSV)
    writer.csv(path, mode="overwrite")


def write_report(rows: DataFrame, path: str, *order_by: Column | str) -> None:
    """Write a report of bounded size as a single sorted CSV file."""
    sorted_df = rows.repartition(1).sortWithinPartitions(*order_by)
    sorted_df.write.options(**CSV_DIALECT).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a committed CSV output, failing on a header mismatch or malformed row."""
    if not storage.is_committed(spark, path):
        raise MissingSourceError(
            f"No finished output at {path}; run the job that writes it first"
        )
    reader = spark.read.schema(to_ddl(schema)).options(**CSV_DIALECT)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def publish_report(rows: DataFrame, path: str, *order_by: Column | str) -> DataFrame:
    """Write a report with :func:`write_report` and read it back."""
    write_report(rows, path, *order_by)
    return read_csv(rows.sparkSession, path, dict(rows.dtypes))


def publish_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return read_table(rows.sparkSession, path, dict(rows.dtypes))


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table with its columns in schema order, including partition columns."""
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def write_document(spark: SparkSession, document: Mapping, path: str) -> None:
    """Write a small JSON document, such as a run's settings, overwriting any existing one.

    The document is stored in the ``_SUCCESS`` marker itself, so it is never newer than its commit.
    """
    storage.write_file(
        spark, f"{path}/{storage.SUCCESS_MARKER}", json.dumps(document).encode()
    )


def read_document(spark: SparkSession, path: str) -> dict | None:
    """Return the JSON document at ``path``, or None if it is missing, uncommitted or malformed."""
    if not storage.is_committed(spark, path):
        return None
    try:
        return json.loads(storage.read_file(spark, f"{path}/{storage.SUCCESS_MARKER}"))
    except json.JSONDecodeError:
        return None
