"""Ingest the raw ledgers into typed tables and quarantine invalid rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierwise.concurrency import run_concurrently
from tierwise.functions.numeric import sum_or_zero
from tierwise.functions.text import parse_snapshot_date
from tierwise.operators.frames import (
    aggregate,
    extend,
    project,
    union_with_label,
    union,
)
from tierwise.plans.ledgers import REJECTION_REASON
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import LEDGERS
from tierwise.sources.sinks import publish_table
from tierwise.sources.storage import resolve_output_dir

TYPED_LEDGERS = "saldos_validos"
QUARANTINE = "saldos_cuarentena"

# Zero and negative balances are valid, so only null balances are rejected.
VALIDATION_STATUS = (
    f"coalesce({REJECTION_REASON}, IF(saldo IS NULL, 'no_balance', 'accepted'))"
)


def _cast_accepted_snapshots(snapshots_df: DataFrame) -> DataFrame:
    columns = {column: column for column in snapshots_df.columns} | {
        "fecha": parse_snapshot_date("fecha")
    }
    return project(snapshots_df.filter(f"{VALIDATION_STATUS} = 'accepted'"), **columns)


def ledger_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid rows with parsed dates, and quarantine the rest as is with a rejection reason.

    Returns the row count, total balance and date range per ledger and validation status, computed
    from the written tables.
    """
    table_names = [ledger.table for ledger in LEDGERS]
    sources = Sources(spark, data_dir).checked(table_names)
    output_dir = resolve_output_dir(spark, output_dir)
    outputs = {
        f"{TYPED_LEDGERS}/{name}": _cast_accepted_snapshots(sources.table(name))
        for name in table_names
    }
    validated_df = extend(sources.snapshots(), verdict=VALIDATION_STATUS)
    outputs[QUARANTINE] = validated_df.filter("verdict != 'accepted'")
    *typed_dfs, quarantined_df = run_concurrently(
        spark,
        [
            partial(publish_table, df, f"{output_dir}/{name}")
            for name, df in outputs.items()
        ],
    )

    accepted_df = extend(
        union_with_label("ledger", dict(zip(table_names, typed_dfs))),
        verdict="'accepted'",
    )
    return aggregate(
        union([accepted_df, quarantined_df.drop("fecha")]),
        "ledger",
        "verdict",
        row_count="count(*)",
        saldo_sum=sum_or_zero("saldo"),
        first_date="min(fecha)",
        last_date="max(fecha)",
    )
