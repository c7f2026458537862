"""Rank-based row selection: exact stratified sampling and top-N queries."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.literals import literal
from tierwise.operators.frames import project
from tierwise.operators.quantiles import Groups, Quantile, with_quantiles


def with_stratified_sample_flag(
    df: DataFrame,
    flag_col: str,
    fraction: float,
    key: str,
    strata: Groups,
    seed: int | str,
) -> DataFrame:
    """Append a boolean ``flag_col`` marking ``fraction`` of each stratum, to within one row.

    A row is sampled if the seeded hash of its unique key is below the stratum's exact hash
    quantile. The sample is independent of row order and partitioning, and no stratum is sorted or
    shuffled. Single-row strata are never sampled.
    """
    key_hash = f"shiftrightunsigned(xxhash64({key}, {literal(seed)}), 11)"  # 53 bits fit a double exactly.
    with_threshold_df = with_quantiles(
        df, {"_bar": Quantile(key_hash, fraction)}, strata
    )
    return project(with_threshold_df, *df.columns, **{flag_col: f"{key_hash} < _bar"})


def top_n_rows(df: DataFrame, score_col: str, tie_breaker: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the highest non-null scores, in descending order.

    A plain ``orderBy().limit()`` sends ``n`` rows from every partition to one task. Filtering on
    the exact n-th highest score first leaves about ``n`` rows in total.
    """
    scored_df = df.filter(f"{score_col} IS NOT NULL")
    row_count = scored_df.count()
    if row_count > n > 0:
        cutoff = Quantile(score_col, Fraction(row_count - n, row_count - 1))
        scored_df = (
            with_quantiles(scored_df, {"_bar": cutoff})
            .filter(f"{score_col} >= _bar")
            .drop("_bar")
        )
    return scored_df.orderBy(F.desc(score_col), F.asc_nulls_last(tie_breaker)).limit(n)
