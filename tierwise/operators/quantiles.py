"""Distributed population quantiles for datasets of any size.

Spark's exact ``percentile`` collects all distinct values in one task. This module instead locates
each target rank by iterative histogram refinement: the first pass counts values in log-spaced
buckets, and each later pass splits only the buckets that contain a target rank. A pass is one scan
with map-side aggregation and covers all columns, levels and groups. Equal values share a bucket,
so heavy ties end the search early instead of causing skew. Each pass narrows the range by a factor
of a few thousand: a million rows take two or three passes, a trillion about five.

The input is scanned several times and must not change between passes, so materialize it first.
"""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierwise.functions.literals import Constant, array, double, literal
from tierwise.operators.frames import aggregate, extend, project

# Histogram resolution, which limits the data collected to the driver. Doubles span 1,420 powers of
# e, so the first pass has at most 45,440 buckets per series and later passes 4,097 per target rank.
BUCKETS_PER_POWER_OF_E = 32
SPLITS_PER_PASS = 4096

# Maximum rank error of an approximate quantile, as a fraction of the row count.
DEFAULT_RANK_ERROR = 0.0005

# A histogram bin: (min value, max value, row count).
_HistogramBin = tuple[float, float, int]


class Quantile(NamedTuple):
    """The quantile at ``level`` (0 to 1) of the expression ``of``. Nulls and NaN are ignored."""

    of: str
    level: float | Fraction


class Groups(NamedTuple):
    """A grouping for per-group quantiles, with one group for each listed value of ``column``."""

    column: str
    values: Sequence[Constant]


class _Bucket(NamedTuple):
    """A range of consecutively ranked values in one series, from ``low`` to ``high``."""

    series: int
    first_rank: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def exact_quantiles(
    rows: DataFrame, wanted: Iterable[Quantile]
) -> dict[Quantile, float | None]:
    """Compute exact, linearly interpolated quantiles; expressions with no values yield None."""
    return _quantiles_by_group(rows, list(wanted), "0", 1)[0]


def quantile_columns(
    rows: DataFrame, wanted: Mapping[str, Quantile], within: Groups | None = None
) -> dict[str, str]:
    """Compute exact quantiles, globally or per group, and return them as named SQL expressions."""
    if within is None:
        results = exact_quantiles(rows, wanted.values())
        return {name: double(results[quantile]) for name, quantile in wanted.items()}
    group = f"int(array_position({array(map(literal, within.values))}, {within.column})) - 1"
    by_group = _quantiles_by_group(
        rows, list(wanted.values()), group, len(within.values)
    )
    return {
        name: f"get({array(double(results[quantile]) for results in by_group)}, {group})"
        for name, quantile in wanted.items()
    }


def with_quantiles(
    rows: DataFrame, wanted: Mapping[str, Quantile], within: Groups | None = None
) -> DataFrame:
    """Append the columns returned by :func:`quantile_columns`."""
    return extend(rows, **quantile_columns(rows, wanted, within))


def estimated_quantile_columns(
    rows: DataFrame,
    wanted: Mapping[str, Quantile],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> dict[str, str]:
    """Approximate :func:`quantile_columns` in a single pass using mergeable sketches."""
    measures = list(dict.fromkeys(quantile.of for quantile in wanted.values()))
    levels = sorted({float(quantile.level) for quantile in wanted.values()})
    measures_df = project(
        rows, **{f"measure_{i}": measure for i, measure in enumerate(measures)}
    )
    estimates = measures_df.approxQuantile(measures_df.columns, levels, rank_error)
    results = {
        (measure, level): estimate
        for measure, measure_estimates in zip(measures, estimates)
        for level, estimate in zip(levels, measure_estimates)
    }
    return {
        name: double(results.get((expr, float(level))))
        for name, (expr, level) in wanted.items()
    }


def _quantiles_by_group(
    rows: DataFrame, wanted: Sequence[Quantile], group: str, group_count: int
) -> list[dict[Quantile, float | None]]:
    """Compute quantiles per group, where ``group`` is a SQL expression for a row's group index."""
    results = [dict.fromkeys(wanted) for _ in range(group_count)]
    if not wanted:
        return results
    measures = list(dict.fromkeys(quantile.of for quantile in wanted))
    measure_array = array(f"double({measure})" for measure in measures)
    values = (
        rows.selectExpr(
            f"{group} AS population", f"posexplode({measure_array}) AS (measure, value)"
        )
        .filter("population >= 0 AND value IS NOT NULL AND NOT isnan(value)")
        .selectExpr(f"population * {len(measures)} + measure AS series", "value")
    )
    initial_buckets = _log_buckets(values)

    positions = {}
    for series, buckets in initial_buckets.items():
        last_rank = sum(bucket.size for bucket in buckets) - 1
        for quantile in wanted:
            if quantile.of == measures[series % len(measures)]:
                # Use exact fractions so floating-point error cannot shift an integer position.
                positions[series, quantile] = Fraction(str(quantile.level)) * last_rank
    ranks = {
        (series, round_fn(position))
        for (series, _), position in positions.items()
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(values, initial_buckets, ranks)

    for (series, quantile), position in positions.items():
        rank, fraction = divmod(position, 1)
        below = values_by_rank[series, rank]
        above = values_by_rank[series, math.ceil(position)]
        results[series // len(measures)][quantile] = _interpolate(
            below, above, float(fraction)
        )
    return results


def _find_values_at_ranks(
    values: DataFrame,
    initial_buckets: Mapping[int, list[_Bucket]],
    ranks: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], float]:
    """Find the value at each (series, rank), splitting its bucket until the bounds determine it."""
    buckets = {
        (series, rank): _find_bucket(initial_buckets[series], rank)
        for series, rank in ranks
    }
    while True:
        results = {
            (series, rank): buckets[series, rank].value_at(rank)
            for series, rank in buckets
        }
        unresolved_ranks = [key for key, value in results.items() if value is None]
        if not unresolved_ranks:
            return results
        children = _split_buckets(
            values, sorted({buckets[key] for key in unresolved_ranks})
        )
        for series, rank in unresolved_ranks:
            buckets[series, rank] = _find_bucket(children[buckets[series, rank]], rank)


def _log_buckets(values: DataFrame) -> dict[int, list[_Bucket]]:
    bin_expr = f"floor(signum(value) * log1p(abs(value)) * {BUCKETS_PER_POWER_OF_E})"
    histograms = _histograms(values, "series", bin_expr)
    return {
        series: _build_ranked_buckets(series, 0, bins)
        for series, bins in histograms.items()
    }


def _split_buckets(
    values: DataFrame, buckets: Sequence[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split each bucket into equal-width bins, or one bin per distinct value if it is small.

    A bucket's minimum and maximum always fall in different bins, so the search terminates.
    """
    by_series: list[list[dict]] = [
        [] for _ in range(max(b.series for b in buckets) + 1)
    ]
    for parent, bucket in enumerate(buckets):
        by_series[bucket.series].append({"parent": parent, **bucket._asdict()})
    bounds_type = (
        "array<array<struct<parent: int, size: bigint, low: double, high: double>>>"
    )
    bounds = f"from_json({literal(json.dumps(by_series))}, '{bounds_type}')"
    candidates_df = values.selectExpr("value", f"inline(get({bounds}, series))")
    equal_width_bin = f"floor((value - low) / (high - low) * {SPLITS_PER_PASS})"
    histograms = _histograms(
        candidates_df.filter("value >= low AND value <= high"),
        "parent",
        f"IF(size <= {SPLITS_PER_PASS}, value, {equal_width_bin})",
    )
    children = {}
    for parent, bucket in enumerate(buckets):
        children[bucket] = _build_ranked_buckets(
            bucket.series, bucket.first_rank, histograms[parent]
        )
        if sum(child.size for child in children[bucket]) != bucket.size:
            raise RuntimeError(
                "The rows changed between two percentile passes; materialize them"
            )
    return children


def _histograms(
    values: DataFrame, key: str, step: str
) -> dict[int, list[_HistogramBin]]:
    """Collect the non-empty histogram bins for each key, binning by the expression ``step``."""
    bins_df = aggregate(
        values,
        key,
        f"{step} AS step",
        least="min(value)",
        greatest="max(value)",
        size="count(*)",
    )
    histograms = defaultdict(list)
    for key_value, _, low, high, size in bins_df.collect():
        histograms[key_value].append((low, high, size))
    return histograms


def _build_ranked_buckets(
    series: int, first_rank: int, bins: Iterable[_HistogramBin]
) -> list[_Bucket]:
    buckets = []
    for low, high, size in sorted(bins):
        buckets.append(_Bucket(series, first_rank, size, low, high))
        first_rank += size
    return buckets


def _find_bucket(buckets: Sequence[_Bucket], rank: int) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]


def _interpolate(below: float, above: float, share: float) -> float:
    """Interpolate linearly from the nearer endpoint to stay in bounds despite rounding error."""
    if below == above:
        return below
    delta = above - below
    return below + delta * share if share < 0.5 else above - delta * (1 - share)
