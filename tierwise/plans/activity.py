"""Monthly ledger metrics: holder counts, activity streaks and approximate distributions.

Only snapshots with a valid date are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import array, double
from tierwise.functions.numeric import sum_or_zero
from tierwise.functions.text import parse_snapshot_date
from tierwise.operators.frames import aggregate, extend, project, explode_records
from tierwise.operators.quantiles import DEFAULT_RANK_ERROR
from tierwise.plans.ledgers import drop_null_ids
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import INVESTMENT_LEDGERS, LEDGERS, Ledger

BALANCE_PERCENTILES = (50, 70, 75, 80, 90, 95, 99)

# A HyperLogLog sketch with 2^16 registers has a standard error of 0.4% and takes 64 KB.
SKETCH_BITS = 16


def dated_snapshots(sources: Sources, ledgers: Sequence[Ledger] = LEDGERS) -> DataFrame:
    """Return snapshots with a valid date, adding the parsed ``day`` and its ``cut_month``."""
    valid_df = extend(
        sources.snapshots(ledgers), day=parse_snapshot_date("fecha")
    ).filter("day IS NOT NULL")
    return extend(valid_df, cut_month="trunc(day, 'MM')")


def monthly_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holders, entries, exits and closing balance per ledger and calendar month.

    Snapshots are first aggregated to one row per holder and month, so each partition of the
    retention window is bounded by the number of months, even for a pooled account.
    """
    closing_balances = aggregate(
        drop_null_ids(dated_snapshots(Sources(spark, data_dir))),
        "numero_id",
        "ledger",
        "cut_month",
        balance="max(struct(day, saldo)).saldo",
    )
    holder_window = "OVER (PARTITION BY numero_id, ledger ORDER BY cut_month)"
    monthly_totals = aggregate(
        extend(
            closing_balances,
            stayed=f"lag(cut_month) {holder_window} = add_months(cut_month, -1)",
        ),
        "ledger",
        "cut_month",
        holders="count(*)",
        stayers="count_if(stayed)",
        closing_balance=sum_or_zero("balance"),
    )
    ledger_window = "OVER (PARTITION BY ledger ORDER BY cut_month)"
    previous_holders = f"IF(lag(cut_month) {ledger_window} = add_months(cut_month, -1), lag(holders) {ledger_window}, 0)"
    return project(
        monthly_totals,
        "ledger",
        "cut_month",
        "holders",
        "holders - stayers AS entered",
        f"{previous_holders} - stayers AS exited",
        "closing_balance",
    )


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each investor's streaks of consecutive months with any investment snapshot."""
    active_months = aggregate(
        drop_null_ids(dated_snapshots(Sources(spark, data_dir), INVESTMENT_LEDGERS)),
        "numero_id",
        months="sort_array(collect_set(cut_month))",
    )
    streaks = extend(
        active_months,
        starts="array_except(months, transform(months, m -> add_months(m, 1)))",
        ends="array_except(months, transform(months, m -> add_months(m, -1)))",
        lengths="zip_with(starts, ends, (s, e) -> int(months_between(e, s)) + 1)",
    )
    return project(
        streaks,
        "numero_id",
        first_month="months[0]",
        last_month="element_at(months, -1)",
        active_months="size(months)",
        streaks="size(lengths)",
        longest_streak="array_max(lengths)",
        last_streak="element_at(lengths, -1)",
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance percentiles per ledger and month, shuffling only the sketches."""
    probabilities = array(
        double(percentile / 100) for percentile in BALANCE_PERCENTILES
    )
    quantiles_df = aggregate(
        dated_snapshots(Sources(spark, data_dir)).filter("saldo IS NOT NULL"),
        "ledger",
        "cut_month",
        row_count="count(*)",
        estimates=f"percentile_approx(saldo, {probabilities}, {round(1 / DEFAULT_RANK_ERROR)})",
    )
    return explode_records(
        quantiles_df,
        (
            {
                "pct": str(percentile),
                "row_count": "row_count",
                "estimate": f"estimates[{index}]",
            }
            for index, percentile in enumerate(BALANCE_PERCENTILES)
        ),
        keep=["ledger", "cut_month"],
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers with a positive balance per ledger and month, with cube totals.

    Totals merge the per-group HLL sketches, which avoids double counting and a second scan.
    """
    sketches = aggregate(
        drop_null_ids(dated_snapshots(Sources(spark, data_dir))).filter("saldo > 0"),
        "ledger AS product",
        "cut_month",
        snapshots="count(*)",
        holders=f"hll_sketch_agg(numero_id, {SKETCH_BITS})",
    )
    return spark.sql(
        """
        SELECT coalesce(product, 'all') AS ledger,
               coalesce(substr(string(cut_month), 1, 7), 'all') AS period,
               sum(snapshots) AS row_count,
               hll_sketch_estimate(hll_union_agg(holders)) AS customers_estimate
        FROM {sketches}
        GROUP BY CUBE (product, cut_month)
        """,
        sketches=sketches,
    )
