"""Distributed running aggregates that avoid processing an entire group in a single task.

Sampled sort keys define range partitions ("slices") of roughly equal size, and one shuffle assigns
each row to its slice. Each slice evaluates a local window and merges it with the cumulative result
of the preceding slices. A group of any size, including the whole table, can therefore span as many
tasks as needed. Sampling affects only partition balance, never the results.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tierwise.operators.frames import aggregate, extend, project
from tierwise.sources.storage import materialize

SLICE = "_slice"
SAMPLED_KEYS_PER_SLICE = 100
MAX_SAMPLED_KEYS = 250_000


class SortKey(NamedTuple):
    """A sort column and its ordering. Defaults to ascending with nulls first."""

    column: str
    descending: bool = False
    nulls_last: bool = False

    def sql(self) -> str:
        """Render this key as an ORDER BY term."""
        direction = "DESC" if self.descending else "ASC"
        return (
            f"{self.column} {direction} NULLS {'LAST' if self.nulls_last else 'FIRST'}"
        )

    def follows(self, other: str, if_equal: str) -> str:
        """Build a predicate for whether the column sorts after ``other``; ties use ``if_equal``."""
        comparison = f"{self.column} {'<' if self.descending else '>'} {other}"
        null_check = f"{self.column if self.nulls_last else other} IS NULL"
        return f"IF({self.column} <=> {other}, {if_equal}, coalesce({comparison}, {null_check}))"


def descending(column: str) -> SortKey:
    """Return a descending sort key with nulls last."""
    return SortKey(column, descending=True, nulls_last=True)


class RunningAggregate(NamedTuple):
    """A running ``function`` over the expression ``of``; ``merge`` combines two partial results."""

    function: str
    of: str
    merge: str


def running_sum(expr: str) -> RunningAggregate:
    """Define a cumulative sum through the current row, treating nulls as 0."""
    return RunningAggregate(
        "sum", f"coalesce({expr}, 0)", "coalesce({before}, 0) + {own}"
    )


def running_count() -> RunningAggregate:
    """Define a cumulative count, equivalent to a one-based row number."""
    return running_sum("1")


def running_min(expr: str) -> RunningAggregate:
    """Define a cumulative minimum through the current row, ignoring nulls."""
    return RunningAggregate("min", expr, "least({before}, {own})")


def _slice_bounds(
    keys: DataFrame, order: Sequence[SortKey], num_slices: int
) -> list[str]:
    """Sample the keys and return the lower bound of each slice after the first, as JSON."""
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    distinct_count = aggregate(keys, keys=f"approx_count_distinct({key_hash})").first()[
        0
    ]
    sample_size = min(num_slices * SAMPLED_KEYS_PER_SLICE, MAX_SAMPLED_KEYS)
    sorted_df = keys.sparkSession.sql(
        f"SELECT * FROM {{sample}} ORDER BY {', '.join(map(SortKey.sql, order))} LIMIT {4 * sample_size}",
        sample=keys.filter(
            f"{key_hash} % {max(1, distinct_count // sample_size)} = 0"
        ).distinct(),
    )
    samples = [key for (key,) in project(sorted_df, "to_json(struct(*))").collect()]
    return [
        samples[len(samples) * i // num_slices] for i in range(1, num_slices) if samples
    ]


def partition_into_slices(
    rows: DataFrame, order: Sequence[SortKey], keys_from: DataFrame
) -> DataFrame:
    """Range-partition rows into balanced slices and append the partition ID as ``_slice``.

    Each slice maps directly to the partition with the same ID. A window would hash-partition the
    IDs instead, assigning several slices to one task while leaving others idle.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = keys_from.select(*(sort_key.column for sort_key in order))
    bounds = _slice_bounds(keys, order, num_partitions)
    bounds_array = F.from_json(F.lit(f"[{','.join(bounds)}]"), ArrayType(keys.schema))

    # Binary search over the bounds, unrolled into one pair of columns per iteration.
    search_exprs, slice_id = {}, "0"
    for step in (1 << power for power in reversed(range(len(bounds).bit_length()))):
        bound, at_or_after = f"_bound_{step}", "true"
        for sort_key in reversed(order):
            at_or_after = sort_key.follows(
                f"{bound}.{sort_key.column}", if_equal=at_or_after
            )
        search_exprs[bound] = f"get(_bounds, {slice_id} + {step - 1})"
        search_exprs[f"_at_{step}"] = (
            f"{slice_id} + IF({bound} IS NOT NULL AND {at_or_after}, {step}, 0)"
        )
        slice_id = f"_at_{step}"
    assigned_df = extend(rows.withColumn("_bounds", bounds_array), **search_exprs)
    return project(assigned_df, *rows.columns, **{SLICE: slice_id}).repartitionById(
        num_partitions, SLICE
    )


def with_running_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order: Sequence[SortKey | str],
    by: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Append running aggregates ordered by ``order`` within each ``by`` group.

    ``order`` should be unique within a group, since tied rows share a slice. Sampling scans the
    keys twice; pass ``keys_from`` to read the same keys from a cheaper source.
    """
    sort_keys = [SortKey(key) if isinstance(key, str) else key for key in order]
    partitioned_df = partition_into_slices(
        rows, [*map(SortKey, by), *sort_keys], rows if keys_from is None else keys_from
    )
    local_window = f"PARTITION BY {', '.join([SLICE, *by])} ORDER BY {', '.join(map(SortKey.sql, sort_keys))}"
    over_running = f"OVER ({local_window} ROWS UNBOUNDED PRECEDING)"
    partials_df = materialize(
        extend(
            partitioned_df,
            **{
                name: f"{fn}({expr}) {over_running}"
                for name, (fn, expr, _) in aggregates.items()
            },
            _closes=f"lead(false, 1, true) OVER ({local_window})",
        )
    )

    # Carry forward each slice's exact last value so sums of non-negative values stay monotonic.
    cross_slice_window = (
        f"{'PARTITION BY ' + ', '.join(by) if by else ''} ORDER BY {SLICE}"
    )
    over_preceding = (
        f"OVER ({cross_slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    join_keys = [SLICE, *by]
    offsets_df = project(
        partials_df.filter("_closes"),
        **{f"_at_{key}": key for key in join_keys},
        **{
            f"_before_{name}": f"{fn}({name}) {over_preceding}"
            for name, (fn, _, _) in aggregates.items()
        },
        _continues=f"row_number() OVER ({cross_slice_window}) > 1",
    ).filter("_continues")

    # Only a slice's first group can continue from an earlier slice, so the broadcast has at most
    # one row per slice.
    join_condition = F.expr(" AND ".join(f"{key} <=> _at_{key}" for key in join_keys))
    return project(
        partials_df.join(F.broadcast(offsets_df), join_condition, "left"),
        *rows.columns,
        **{
            name: agg.merge.format(before=f"_before_{name}", own=name)
            for name, agg in aggregates.items()
        },
    )
