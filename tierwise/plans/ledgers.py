"""Per-customer aggregation of ledger snapshots.

All features of a ledger come from one aggregation: one scan, one shuffle, and map-side combining
for hot keys (pooled accounts) of any size. The aggregation keeps a customer's distinct month keys
rather than their rows, so its state grows with the number of months, not with the row count.

In a large ledger, a task rarely reads two snapshots of the same customer, and the partial aggregate
of a single snapshot is twice its size. In that case, only hot keys are aggregated map-side.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.numeric import sum_or_zero
from tierwise.functions.text import contains_word, month_key, parse_snapshot_date
from tierwise.operators.frames import aggregate, project
from tierwise.session import clone_session
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import LEDGERS, Ledger
from tierwise.sources.storage import scratch_folder, stored_bytes

# Above this Parquet size, a ledger is split across too many tasks for map-side aggregation to help.
LARGE_LEDGER_BYTES = 32 << 20

# The minimum support that Spark's freqItems accepts.
_MIN_SHARE = 1e-4

# Grouping by date barely reduces the row count, so each task holds nearly all of its input.
SNAPSHOTS_PER_TASK = 500_000
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Snapshot aggregates. Partial results can be merged without rereading the snapshots.
# Structs compare field by field with nulls first, so ``latest`` is the maximum balance on the
# maximum date string.
LEDGER_AGGREGATES = {
    "n_reg": "count(*)",
    "months": f"collect_set({month_key('fecha')})",
    "saldo_count": "count(saldo)",
    "saldo_sum": sum_or_zero("saldo"),
    "saldo_max": "max(saldo)",
    "latest": "max(struct(fecha, saldo))",
}

# Balance sums by product type. The snapshots must have a ``ledger`` column.
PRODUCT_SUMS = {
    column: sum_or_zero(
        "saldo",
        where=f"ledger = '{ledger.table}' AND {contains_word('producto', keyword)}",
    )
    for ledger in LEDGERS
    for column, keyword in ledger.product_words.items()
}

# Output features derived from the aggregates. Missing values default to 0.
LEDGER_FEATURES = {
    "n_reg": "n_reg",
    "n_meses": "bigint(size(months))",
    "saldo_sum": "saldo_sum",
    "saldo_avg": "saldo_sum / greatest(saldo_count, 1)",
    "saldo_max": "coalesce(saldo_max, 0)",
    "saldo_last": "coalesce(latest.saldo, 0)",
}

# Rejection reason for a snapshot with no customer id or no valid date; null for valid snapshots.
REJECTION_REASON = f"""CASE WHEN numero_id IS NULL THEN 'no_id'
                           WHEN fecha IS NULL THEN 'no_date'
                           WHEN {parse_snapshot_date("fecha")} IS NULL THEN 'bad_date' END"""


def drop_null_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null customer id."""
    return rows.filter("numero_id IS NOT NULL")


def ledger_columns(ledger: Ledger) -> dict[str, str]:
    """Return the names and types of the ledger's columns in the customer base, in order."""
    count_columns = [f"{ledger.prefix}_{name}" for name in ("n_reg", "n_meses")]
    amount_columns = [
        f"{ledger.prefix}_{name}" for name in ("saldo_sum", "saldo_avg", "saldo_max")
    ]
    amount_columns += [*ledger.product_words, f"{ledger.prefix}_saldo_last"]
    return dict.fromkeys(count_columns, "bigint") | dict.fromkeys(
        amount_columns, "double"
    )


def tally_ledger(snapshots: DataFrame, ledger: Ledger) -> DataFrame:
    """Aggregate one ledger's snapshots per customer."""
    product_sums = {
        column: sum_or_zero("saldo", where=contains_word("producto", keyword))
        for column, keyword in ledger.product_words.items()
    }
    return aggregate(
        drop_null_ids(snapshots), "numero_id", **LEDGER_AGGREGATES, **product_sums
    )


def tally_scattered_ledger(snapshots: DataFrame, ledger: Ledger) -> DataFrame:
    """Aggregate like :func:`tally_ledger`, but use map-side aggregation only for hot keys.

    One pass over the ids finds every key that could fill half a partition, among at most 10,000
    candidates. Other rows are shuffled unaggregated. The choice of keys never affects the result.
    """
    valid_df = drop_null_ids(snapshots)
    num_partitions = int(valid_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (hot_keys,) = valid_df.freqItems(
        ["numero_id"], max(0.5 / num_partitions, _MIN_SHARE)
    ).first()
    is_hot_key = (
        f"numero_id IN ({', '.join(map(str, hot_keys))})" if hot_keys else "false"
    )
    # Put both numeric columns first so the repetitive strings are contiguous and compress better.
    non_skewed_df = valid_df.filter(f"NOT {is_hot_key}").select(
        *dict.fromkeys(["numero_id", "saldo", *valid_df.columns])
    )
    non_skewed_aggregates = tally_ledger(non_skewed_df.repartition("numero_id"), ledger)
    return non_skewed_aggregates.unionByName(
        tally_ledger(valid_df.filter(is_hot_key), ledger)
    )


def aggregate_ledger(sources: Sources, ledger: Ledger) -> DataFrame:
    """Aggregate a stored ledger per customer, choosing a strategy by size to minimise shuffle."""
    is_large = (
        stored_bytes(sources.spark, sources.path(ledger.table)) > LARGE_LEDGER_BYTES
    )
    aggregate_fn = tally_scattered_ledger if is_large else tally_ledger
    return aggregate_fn(sources.ledger(ledger), ledger)


def aggregate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots from multiple ledgers per customer and ledger."""
    return aggregate(
        drop_null_ids(snapshots),
        "numero_id",
        "ledger",
        **LEDGER_AGGREGATES,
        **PRODUCT_SUMS,
    )


def summarise_ledger(tallies: DataFrame, ledger: Ledger) -> DataFrame:
    """Derive the columns of :func:`ledger_columns` from the ledger's per-customer aggregates."""
    feature_exprs = {
        f"{ledger.prefix}_{name}": expr for name, expr in LEDGER_FEATURES.items()
    }
    return project(tallies, "numero_id", *ledger.product_words, **feature_exprs)


def ledger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, active months and sum/mean/max/latest balance per ledger and customer."""
    aggregates = aggregate_snapshots(Sources(spark, data_dir).snapshots())
    return project(aggregates, "ledger", "numero_id", **LEDGER_FEATURES)


def product_balance_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum balances per customer and product type; a name matching two keywords counts for both."""
    ledgers = [ledger for ledger in LEDGERS if ledger.product_words]
    snapshots = Sources(spark, data_dir).snapshots(ledgers)
    return aggregate(drop_null_ids(snapshots), "numero_id", **PRODUCT_SUMS)


def latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot per customer and ledger, with the row count for its date string.

    Runs in a cloned session that scales the partition count with the input to bound task size.
    The result is written to a scratch directory and read back in the caller's session.
    """
    min_partitions = math.ceil(
        Sources(spark, data_dir).snapshots().count() / SNAPSHOTS_PER_TASK
    )
    num_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    tuned_spark = clone_session(
        spark,
        _SMALL_PARTITION_SETTINGS
        | {"spark.sql.shuffle.partitions": str(num_partitions)},
    )
    balances_by_date = aggregate(
        drop_null_ids(Sources(tuned_spark, data_dir).snapshots()),
        "numero_id",
        "ledger",
        "fecha",
        saldo="max(saldo)",
        rows_on_date="count(*)",
    )
    latest_df = aggregate(
        balances_by_date,
        "numero_id",
        "ledger",
        latest="max(struct(fecha, saldo, rows_on_date))",
    )
    balances = project(latest_df, "ledger", "numero_id", "latest.*")
    path = scratch_folder(spark)
    balances.write.parquet(path, mode="append")
    return spark.read.schema(balances.schema).parquet(path)
