"""Salted joins for skewed keys.

Each key's rows are spread over as many salt values as there are shuffle partitions. Only one row
per key and salt is shuffled by the key alone, so no task processes an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.frames import aggregate, extend, project

_SALT = "_salt"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    n_salts = shuffle_partitions(rows.sparkSession)
    return extend(rows, **{_SALT: f"pmod(xxhash64({spread_by}), {n_salts})"})


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with few rows per key. ``spread_by`` should vary within a key."""
    salted_df = _add_salt(rows, spread_by)
    salted_lookup_df = (
        salted_df.select(*keys, _SALT).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, _SALT], how).drop(_SALT)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregations: tuple[str, str],
) -> DataFrame:
    """Add group aggregates to each row, each given as (``min``, ``max`` or ``sum``, expression)."""
    salted_df = _add_salt(rows, spread_by)
    partial_aggs = {
        name: f"{function}({expr})" for name, (function, expr) in aggregations.items()
    }
    final_aggs = {
        name: f"{function}({name}) OVER (PARTITION BY {', '.join(keys)})"
        for name, (function, _) in aggregations.items()
    }
    agg_df = project(
        aggregate(salted_df, *keys, _SALT, **partial_aggs), *keys, _SALT, **final_aggs
    )
    return salted_df.join(agg_df, [*keys, _SALT]).drop(_SALT)
