"""Streaming tables built from ledger snapshots, which can arrive out of order."""

from pyspark.sql import DataFrame

from tierwise.functions.numeric import sum_or_zero, total
from tierwise.functions.text import parse_snapshot_date
from tierwise.operators.frames import aggregate, extend, project
from tierwise.plans.ledgers import REJECTION_REASON, LEDGER_AGGREGATES, drop_null_ids
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.schemas import INVESTMENT_LEDGERS
from tierwise.streaming.live_table import (
    GROWING_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    LiveTable,
)

MONTHLY_BALANCES = "saldos_mensuales"
INVESTMENT_POSITIONS = "posicion_inversion"
CURRENT_BALANCES = "saldo_vigente"
REJECTED_BALANCES = "saldo_vigente_cuarentena"

_CURRENT_BALANCE_SCHEMA = {
    "numero_id": "bigint",
    "cut_day": "date",
    "saldo": "double",
    "producto": "string",
}


def live_monthly_balances(snapshots: DataFrame, output_dir: str) -> LiveTable:
    """Aggregate row counts and balances by ledger and month; late rows update their own month.

    Snapshots without a valid date are grouped under a null month. State is one row per output row.
    """
    monthly_df = aggregate(
        snapshots,
        "ledger",
        f"trunc({parse_snapshot_date('fecha')}, 'MM') AS cut_month",
        row_count="count(*)",
        null_balances="count_if(saldo IS NULL)",
        negative_balances="count_if(saldo < 0)",
        saldo_sum=sum_or_zero("saldo"),
        saldo_max="max(saldo)",
    )
    path = f"{output_dir}/{MONTHLY_BALANCES}"
    return LiveTable.of_aggregate(
        monthly_df, path, ["ledger", "cut_month"], SMALL_STATE_SETTINGS
    )


def live_investment_position(snapshots: DataFrame, output_dir: str) -> LiveTable:
    """Track each customer's balance, historical total and months in the three investment ledgers.

    State is one row of aggregates per customer, and each batch writes only the rows it updated.
    """
    ledger_filters = [
        f"FILTER (WHERE ledger = '{ledger.table}')" for ledger in INVESTMENT_LEDGERS
    ]
    latest = LEDGER_AGGREGATES["latest"]
    months = LEDGER_AGGREGATES["months"]
    positions = aggregate(
        drop_null_ids(snapshots),
        "numero_id",
        n_reg=LEDGER_AGGREGATES["n_reg"],
        inversion_saldo_hist=LEDGER_AGGREGATES["saldo_sum"],
        inversion_saldo_last=total(
            f"coalesce(({latest} {clause}).saldo, 0)" for clause in ledger_filters
        ),
        inversion_meses=total(
            f"bigint(size({months} {clause}))" for clause in ledger_filters
        ),
    )
    path = f"{output_dir}/{INVESTMENT_POSITIONS}"
    return LiveTable.of_aggregate(
        positions, path, ["numero_id"], GROWING_STATE_SETTINGS
    )


def live_latest_balance(snapshots: DataFrame, output_dir: str) -> LiveTable:
    """Track each customer's latest savings snapshot, quarantining rows without an id or valid date.

    The table resolves conflicts by latest date, then highest balance. A late or replayed row thus
    never overwrites a newer one, and a batch needs neither streaming state nor a table read.
    """
    precedence_cols = ("cut_day", "saldo", "producto")
    table = KeyedTable(
        snapshots.sparkSession,
        f"{output_dir}/{CURRENT_BALANCES}",
        _CURRENT_BALANCE_SCHEMA,
        key=["numero_id"],
        precedence=precedence_cols,
    )

    def compute_updates(batch_df: DataFrame, label: str) -> DataFrame:
        flagged_df = extend(batch_df, verdict=REJECTION_REASON)
        quarantine_path = f"{output_dir}/{REJECTED_BALANCES}/arrival={label}"
        flagged_df.filter("verdict IS NOT NULL").write.parquet(
            quarantine_path, mode="overwrite"
        )
        valid_df = extend(
            flagged_df.filter("verdict IS NULL"), cut_day=parse_snapshot_date("fecha")
        )
        latest_df = aggregate(
            valid_df, "numero_id", best=f"max(struct({', '.join(precedence_cols)}))"
        )
        return project(latest_df, "numero_id", "best.*")

    return LiveTable(snapshots, table, compute_updates)
