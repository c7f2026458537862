"""Ingest SQLite source files into the Parquet tables that all other jobs read."""

import logging
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tierwise.concurrency import run_concurrently
from tierwise.functions.numeric import sum_or_zero, total
from tierwise.operators.frames import aggregate, project, union_with_label, union
from tierwise.sources.catalog import MissingSourceError
from tierwise.sources.schemas import CORE_TABLES, SCHEMAS
from tierwise.sources.sinks import publish_report, publish_table
from tierwise.sources.sqlite import read_sqlite
from tierwise.sources.storage import materialize, releases_scratch

log = logging.getLogger(__name__)

CONTROL_TOTALS = "totales_importacion"
REJECTED_VALUES = "valores_rechazados"


@releases_scratch
def import_sqlite(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Convert the seven SQLite sources to typed Parquet tables, and return control totals.

    Each source consists of all files matching ``*<table>.db`` or ``<table>/*.db``. No rows are
    dropped; non-numeric ids and amounts become null and are counted per source in a report. All
    files are read before any table is overwritten. The control totals are computed from the written
    rows, per source and customer.
    """
    source_dfs = [
        read_sqlite(spark, _find_source_files(data_dir, name), SCHEMAS[name])
        for name in CORE_TABLES
    ]
    staged_dfs = run_concurrently(
        spark, [partial(materialize, df) for df in source_dfs]
    )
    staged_dfs = dict(zip(CORE_TABLES, staged_dfs))

    def publish_source(name: str) -> DataFrame:
        typed_df = staged_dfs[name].drop("rejected_values")
        published_df = publish_table(typed_df, f"{output_dir}/{name}.parquet")
        rejected_df = (
            staged_dfs[name]
            .filter("rejected_values > 0")
            .select("numero_id", "rejected_values")
        )
        return union([_select_control_measures(published_df), rejected_df])

    measure_dfs = run_concurrently(
        spark, [partial(publish_source, name) for name in CORE_TABLES]
    )
    measures = ("row_count", "rejected_values", "amount_sum", "text_length")
    totals_df = aggregate(
        union_with_label("source", dict(zip(CORE_TABLES, measure_dfs))),
        "source",
        "numero_id",
        **{measure: sum_or_zero(measure) for measure in measures},
    )
    rejected_counts = {
        name: aggregate(df, rejected_values=sum_or_zero("rejected_values"))
        for name, df in staged_dfs.items()
    }
    report_path = f"{output_dir}/{REJECTED_VALUES}"
    report_df = publish_report(
        union_with_label("source", rejected_counts), report_path, "source"
    )
    log.info("Rejected values: %s", dict(report_df.collect()))
    return publish_table(totals_df, f"{output_dir}/{CONTROL_TOTALS}")


def _find_source_files(data_dir: str, name: str) -> list[Path]:
    files = sorted(
        [*Path(data_dir).glob(f"*{name}.db"), *Path(data_dir).glob(f"{name}/*.db")]
    )
    if not files:
        raise MissingSourceError(
            f"Source '{name}': no *{name}.db or {name}/*.db in {data_dir}"
        )
    return files


def _select_control_measures(df: DataFrame) -> DataFrame:
    amounts = [
        f"coalesce({column}, 0)" for column, dtype in df.dtypes if dtype == "double"
    ]
    lengths = [
        f"coalesce(length({column}), 0)"
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    sums = {"amount_sum": total(amounts), "text_length": total(["0L", *lengths])}
    return project(df, "numero_id", row_count="1", **sums)
