"""Incrementally update per-customer ledger aggregates without rereading old snapshots."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import literal
from tierwise.operators.frames import project
from tierwise.plans.ledgers import LEDGER_FEATURES, PRODUCT_SUMS, aggregate_snapshots
from tierwise.sources.catalog import MissingSourceError, Sources, SourceSchemaError
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.schemas import LEDGERS
from tierwise.sources.storage import materialize

log = logging.getLogger(__name__)

LEDGER_METRICS = "cifras_por_producto"

_KEY = ["numero_id", "ledger"]

# Each aggregate's type and the SQL that merges its stored (``old``) and incoming (``new``) values.
_AGGREGATE_MERGE_SPECS = {
    "n_reg": ("bigint", "new.n_reg + coalesce(old.n_reg, 0)"),
    "months": (
        "array<string>",
        "array_union(new.months, coalesce(old.months, array()))",
    ),
    "saldo_count": ("bigint", "new.saldo_count + coalesce(old.saldo_count, 0)"),
    "saldo_sum": ("double", "new.saldo_sum + coalesce(old.saldo_sum, 0)"),
    "saldo_max": ("double", "greatest(new.saldo_max, old.saldo_max)"),
    "latest": (
        "struct<fecha: string, saldo: double>",
        "greatest(new.latest, old.latest)",
    ),
    # For rows stored without these sums, keep them null to avoid reporting a partial total.
    **{
        column: ("double", f"new.{column} + IF(old.n_reg IS NULL, 0, old.{column})")
        for column in PRODUCT_SUMS
    },
}
_SCHEMA = {
    "numero_id": "bigint",
    "ledger": "string",
    **{column: data_type for column, (data_type, _) in _AGGREGATE_MERGE_SPECS.items()},
    "first_delivery": "string",
    "last_delivery": "string",
}


class LedgerStore:
    """Persistent aggregates keyed by customer and ledger.

    Merges are order-independent, so a late-arriving snapshot never overwrites a newer balance, and
    a month that spans several deliveries is counted once.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = KeyedTable(spark, f"{output_dir}/{LEDGER_METRICS}", _SCHEMA, _KEY)

    def merge(self, delivery: str, snapshots_df: DataFrame) -> bool:
        """Merge a delivery's snapshots, upserting only the affected customers.

        The snapshots must have a ``ledger`` column. The delivery name is the idempotency key:
        resubmitting it is a no-op and returns False.
        """
        if self._table.has(delivery):
            log.info("Delivery %s had been merged before", delivery)
            return False
        new_df = materialize(aggregate_snapshots(snapshots_df))
        old_df = self._table.read(matching=new_df.select(*_KEY))
        merged_df = project(
            new_df.alias("new").join(old_df.alias("old"), _KEY, "left"),
            *_KEY,
            **{
                column: merge_expr
                for column, (_, merge_expr) in _AGGREGATE_MERGE_SPECS.items()
            },
            first_delivery=f"coalesce(old.first_delivery, {literal(delivery)})",
            last_delivery=literal(delivery),
        )
        self._table.upsert(delivery, merged_df)
        log.info("Delivery %s is merged", delivery)
        return True

    def tallies(self) -> DataFrame:
        """Return the aggregates per customer and ledger; raise if missing or incomplete."""
        path = self._table.path
        if not self._table.labels(last=1):
            raise MissingSourceError(f"No delivery has been merged into {path}")
        aggregates_df = project(self._table.read(), *_KEY, *_AGGREGATE_MERGE_SPECS)
        if not aggregates_df.filter(
            " OR ".join(f"{name} IS NULL" for name in PRODUCT_SUMS)
        ).isEmpty():
            raise SourceSchemaError(
                f"{path} lacks the sums by product; merge into a new folder"
            )
        return aggregates_df

    def figures(self) -> DataFrame:
        """Return the features per ledger and customer, with the latest delivery's merge action."""
        latest_delivery = literal("".join(self._table.labels(last=1)))
        return project(
            self._table.read(),
            "ledger",
            "numero_id",
            **LEDGER_FEATURES,
            merge_action=f"""CASE WHEN first_delivery = {latest_delivery} THEN 'insert'
                                  WHEN last_delivery = {latest_delivery} THEN 'update' ELSE 'keep' END""",
        )


def merge_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: str
) -> bool:
    """Idempotently merge a directory of newly delivered ledger rows into the stored aggregates."""
    sources = Sources(spark, data_dir).checked([ledger.table for ledger in LEDGERS])
    return LedgerStore(spark, output_dir).merge(delivery, sources.snapshots())
