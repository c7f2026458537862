"""Imputation, scaling and categorical encoding, with all statistics fitted on the training set.

MLlib's built-in stages differ in ways that affect a regularised model: its imputer uses an
approximate median and does not support strings, and its scaler divides by the sample standard
deviation and zeroes constant columns.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.literals import array, double, literal
from tierwise.operators.frames import Record, aggregate, project
from tierwise.operators.quantiles import Quantile, exact_quantiles
from tierwise.operators.running import running_count, with_running_aggregates
from tierwise.sources.storage import materialize

# Wider aggregations generate code too large for the JVM to compile and run many times slower.
COLUMNS_PER_AGGREGATE = 13


def medians(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column, omitting columns with no values."""
    quantiles = exact_quantiles(train_df, (Quantile(column, 0.5) for column in columns))
    return {
        quantile.of: median
        for quantile, median in quantiles.items()
        if median is not None
    }


def level_counts(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``frequency`` of each non-null ``level`` per ``category`` (the column index)."""
    long_df = project(train_df, f"posexplode({array(columns)}) AS (category, level)")
    return aggregate(
        long_df.filter("level IS NOT NULL"), "category", "level", frequency="count(*)"
    )


def modes(counts: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's mode from :func:`level_counts`, breaking ties by smallest value."""
    modes_df = aggregate(
        counts, "category", mode="min(struct(-frequency, level)).level"
    )
    return {columns[category]: mode for category, mode in modes_df.collect()}


def fill_nulls(column: str, fill_values: Mapping[str, float | str]) -> str:
    """Build an expression that imputes nulls. A column with no fill value is left unchanged."""
    return (
        f"coalesce({column}, {literal(fill_values[column])})"
        if column in fill_values
        else column
    )


def spreads(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's population standard deviation, or 1 if it is constant or all null.

    Results are rounded to 12 significant digits. Further digits depend on the order in which
    partial aggregates are merged and would make training non-deterministic.
    """
    stddevs = {}
    for batch in batched(columns, COLUMNS_PER_AGGREGATE):
        stddev_exprs = {
            c: f"IF(min({c}) < max({c}), stddev_pop({c}), 1)" for c in batch
        }
        stddevs |= aggregate(train_df, **stddev_exprs).first().asDict()
    return {column: float(f"{stddevs[column]:.12g}") for column in columns}


def scale_by_spread(expr: str, stddev: float) -> str:
    """Scale by the standard deviation without centring, which preserves zeros and signs."""
    return f"{expr} / {double(stddev)}"


def level_table(counts: DataFrame) -> DataFrame:
    """Add a global zero-based index, ``position``, to :func:`level_counts` and materialize it.

    Levels are ordered by column, then by code point within each column.
    """
    indexed_df = with_running_aggregates(
        counts, {"place": running_count()}, ["category", "level"]
    )
    return materialize(project(indexed_df, *counts.columns, position="int(place - 1)"))


def with_level_indices(
    df: DataFrame, levels_df: DataFrame, category_exprs: Record
) -> DataFrame:
    """Append a level index column per entry of ``category_exprs``; unseen levels get null.

    Entries must be in category order. The levels are joined as a lookup table, which Spark
    broadcasts only if its files are small, so the columns may have any cardinality.
    """
    for category, (name, expr) in enumerate(category_exprs.items()):
        lookup_df = project(
            levels_df.filter(f"category = {category}"),
            _level="level",
            **{name: "position"},
        )
        df = df.join(lookup_df, F.expr(f"{expr} = _level"), "left").drop("_level")
    return df
