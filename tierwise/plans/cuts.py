"""Point-in-time scores at historical balance cutoffs.

A cutoff includes ledger rows with a valid date on or before it; the customer master and income
estimates are undated and used in full. Each ledger is scanned and shuffled once regardless of the
number of cutoffs, and all cutoffs share the same percentile passes.
"""

import calendar
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import array, literal
from tierwise.functions.numeric import total
from tierwise.functions.text import month_key
from tierwise.operators.frames import (
    Record,
    aggregate,
    extend,
    project,
    explode_records,
)
from tierwise.operators.quantiles import Groups, quantile_columns
from tierwise.plans.customers import (
    CAPACITY,
    left_join_by_customer,
    build_customer_features,
    join_customers_null_safe,
)
from tierwise.plans.ledgers import LEDGER_AGGREGATES, drop_null_ids
from tierwise.plans.scoring import fit_scorecard
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import INVESTMENT_LEDGERS
from tierwise.sources.storage import materialize

# Default balance cutoff date for jobs.
LATEST_CUTOFF = date(2025, 1, 31)

# One year of monthly cutoffs, including both endpoints.
HISTORY_CUTOFFS = 13

# Number of equal-width bins used to compare score distributions across cutoffs.
SCORE_BANDS = 10

_STATIC_COLUMNS = ("numero_id", *CAPACITY, "estimador_ingreso")


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def monthly_cutoffs(end_date: date, count: int) -> list[date]:
    """Return ``count`` ascending cutoff dates: the preceding month ends, then ``end_date``."""
    return [month_end(end_date, -offset) for offset in range(count - 1, 0, -1)] + [
        end_date
    ]


@dataclass(frozen=True)
class CutScores:
    """Customer scores at multiple cutoffs, each based on that cutoff's percentiles.

    Attributes:
        days: the cutoff dates in ascending order.
        positions: one row per customer with ``last_<k>`` and ``months_<k>`` for the k-th cutoff.
        scorecard: the scoring expressions, which look up percentiles by ``cut_day``.
    """

    days: Sequence[date]
    positions: DataFrame
    scorecard: Record

    @classmethod
    def of(
        cls, sources: Sources, cutoff_dates: Iterable[date], rules: Rules
    ) -> "CutScores":
        """Read the sources once and compute the percentiles for all cutoffs."""
        cutoffs = sorted(set(cutoff_dates))
        positions = materialize(_positions_at_cutoffs(sources, cutoffs))
        quantile_fn = partial(quantile_columns, within=Groups("cut_day", cutoffs))
        return cls(
            cutoffs,
            positions,
            fit_scorecard(
                _explode_cutoff_inputs(positions, cutoffs), rules, quantile_fn
            ),
        )

    def at(self, cutoff: date) -> DataFrame:
        """Return one scored row per customer at ``cutoff``, reading only that cutoff's columns."""
        inputs = project(
            self.positions,
            *_STATIC_COLUMNS,
            **_inputs_at_cutoff(cutoff, self.days.index(cutoff)),
        )
        return extend(inputs, **self.scorecard)

    def at_every_cut(self) -> DataFrame:
        """Return one scored row per customer and ``cut_day``."""
        return extend(
            _explode_cutoff_inputs(self.positions, self.days), **self.scorecard
        )


def _explode_cutoff_inputs(positions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    return explode_records(
        positions,
        (_inputs_at_cutoff(cutoff, k) for k, cutoff in enumerate(cutoffs)),
        keep=_STATIC_COLUMNS,
    )


def _inputs_at_cutoff(cutoff: date, k: int) -> dict[str, str]:
    return {
        "cut_day": literal(cutoff),
        "inversion_saldo_last": f"last_{k}",
        "inversion_meses": f"months_{k}",
        "tiene_productos_inversion": f"int(months_{k} > 0)",
    }


def _positions_at_cutoffs(sources: Sources, cutoffs: Sequence[date]) -> DataFrame:
    customers = build_customer_features(sources, ledgers=())
    for ledger in INVESTMENT_LEDGERS:
        snapshots = sources.as_of(cutoffs[-1]).ledger(ledger)
        customers = left_join_by_customer(
            customers, _ledger_at_cutoffs(snapshots, ledger.prefix, cutoffs)
        )
    feature_names = [
        f"{feature}_{k}" for k in range(len(cutoffs)) for feature in ("last", "months")
    ]
    total_exprs = {
        feature: total(
            f"coalesce({ledger.prefix}_{feature}, 0)" for ledger in INVESTMENT_LEDGERS
        )
        for feature in feature_names
    }
    return project(customers, *_STATIC_COLUMNS, **total_exprs)


def _ledger_at_cutoffs(
    snapshots: DataFrame, prefix: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute ``<prefix>_last_<k>`` and ``<prefix>_months_<k>`` per customer as of cutoff k."""
    cutoff_indices = range(len(cutoffs))
    # Each snapshot is aggregated once, at the first cutoff that includes it, then forward-filled.
    # Dates are valid here, so they can be compared as strings with the day after the cutoff.
    when_clauses = " ".join(
        f"WHEN fecha < '{cutoff + timedelta(days=1)}' THEN {k}"
        for k, cutoff in enumerate(cutoffs)
    )
    aggregates = aggregate(
        extend(drop_null_ids(snapshots), first_cut=f"CASE {when_clauses} END"),
        "numero_id",
        months=f"sort_array({LEDGER_AGGREGATES['months']})",
        **{
            f"new_{k}": f"{LEDGER_AGGREGATES['latest']} FILTER (WHERE first_cut = {k})"
            for k in cutoff_indices
        },
    )
    cutoff_exprs = {}
    for k in cutoff_indices:
        latest = f"coalesce({', '.join(f'new_{i}' for i in range(k, -1, -1))})"
        cutoff_exprs[f"{prefix}_last_{k}"] = f"{latest}.saldo"
        cutoff_exprs[f"{prefix}_months_{k}"] = (
            f"array_position(months, {month_key(f'{latest}.fecha')})"
        )
    return project(aggregates, "numero_id", **cutoff_exprs)


def tier_migration(
    spark: SparkSession,
    data_dir: str,
    cut_day: date = LATEST_CUTOFF,
    rules: Rules = RULES,
    months_apart: int = 6,
) -> DataFrame:
    """Compute customer counts and amounts for each tier transition between two cutoffs."""
    previous_cutoff = month_end(cut_day, -months_apart)
    scores = CutScores.of(Sources(spark, data_dir), [previous_cutoff, cut_day], rules)
    tier_column = "segmento_prioridad"
    amount_column = "monto_potencial_12m"
    return aggregate(
        join_customers_null_safe(
            project(
                scores.at(previous_cutoff),
                "numero_id",
                from_tier=tier_column,
                amount_before=amount_column,
            ),
            project(
                scores.at(cut_day),
                "numero_id",
                to_tier=tier_column,
                amount_after=amount_column,
            ),
        ),
        "from_tier",
        "to_tier",
        customers="count(*)",
        share_of_from="count(*) / sum(count(*)) OVER (PARTITION BY from_tier)",
        monto_before="sum(amount_before)",
        monto_after="sum(amount_after)",
    )


def score_stability_by_cut(
    spark: SparkSession,
    data_dir: str,
    cut_day: date = LATEST_CUTOFF,
    rules: Rules = RULES,
) -> DataFrame:
    """Measure score drift over a year of monthly cutoffs to detect bad data loads.

    Tier shares are fixed and cannot reveal drift, so this uses the population stability index
    (PSI) over ten score bins, against both the previous and the first cutoff. A PSI below 0.1 is
    commonly considered stable, and above 0.25 a shift. Each bin count is smoothed by adding 0.5,
    so the logarithm is defined for empty bins.
    """
    scores = CutScores.of(
        Sources(spark, data_dir), monthly_cutoffs(cut_day, HISTORY_CUTOFFS), rules
    )
    bin_expr = f"least(floor(score_adopcion * {SCORE_BANDS}), {SCORE_BANDS - 1})"
    histograms = aggregate(
        extend(scores.at_every_cut(), band=bin_expr),
        "cut_day",
        customers="count(*)",
        score_promedio="avg(score_adopcion)",
        sizes=array(
            f"count_if(band = {bin_index})" for bin_index in range(SCORE_BANDS)
        ),
    )
    bin_counts = project(histograms, "*", "posexplode(sizes) AS (band, size)")
    bin_window = "OVER (PARTITION BY band ORDER BY cut_day)"
    bin_shares = extend(
        extend(bin_counts, share=f"(2 * size + 1) / (2 * customers + {SCORE_BANDS})"),
        before=f"lag(share) {bin_window}",
        at_first=f"first(share) {bin_window}",
    )
    return aggregate(
        bin_shares,
        "cut_day",
        "customers",
        "score_promedio",
        psi_previous="sum((share - before) * ln(share / before))",
        psi_first="sum((share - at_first) * ln(share / at_first))",
    )
