"""Test exact and approximate percentiles against NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tierwise.operators import quantiles
from tierwise.operators.frames import extend, literal_table
from tierwise.operators.quantiles import (
    Groups,
    Quantile,
    estimated_quantile_columns,
    exact_quantiles,
    with_quantiles,
)

LEVELS = [0, 0.25, 0.5, 0.8, 0.95, 0.99, 1]


def make_values_df(spark, values):
    return literal_table(spark, [(value,) for value in values], "x double").repartition(
        3
    )


def compute_percentiles(df, levels=LEVELS):
    return list(
        exact_quantiles(df, [Quantile("x", level) for level in levels]).values()
    )


def test_interpolates_between_adjacent_values(spark):
    assert compute_percentiles(
        make_values_df(spark, [1, 2, 3, 4, 10]), [0.95, 0.8]
    ) == pytest.approx([8.8, 5.2])


def test_integer_rank_returns_exact_value(spark):
    # In double precision, 0.7 * 90 is slightly less than 63.
    assert compute_percentiles(make_values_df(spark, range(91)), [0.7]) == [63]


def test_skips_nulls_and_nan(spark):
    assert compute_percentiles(
        make_values_df(spark, [None, float("nan"), 1, 3]), [0.5]
    ) == [2]
    assert compute_percentiles(make_values_df(spark, [None]), [0.5]) == [None]
    assert compute_percentiles(make_values_df(spark, []), [0.5]) == [None]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=60
    )
)
def test_equals_numpy_on_any_doubles(spark, values):
    expected = np.quantile(values, LEVELS)
    tolerance = 1e-12 * max(map(abs, values))
    assert compute_percentiles(make_values_df(spark, values)) == pytest.approx(
        expected, rel=1e-9, abs=tolerance
    )


@pytest.mark.parametrize(
    "shape",
    [
        "exp(randn(1) * 4) * sign(randn(2))",
        "IF(rand(1) < 0.8, 0, rand(2))",
        "IF(id = 0, 1.001D, 1 + rand(1) * 1e-12)",
    ],
    ids=["heavy tails", "one dominant value", "all but one within a trillionth"],
)
def test_equals_numpy_on_large_skewed_data(spark, shape):
    df = spark.range(200_001, numPartitions=5).selectExpr(f"{shape} AS x")
    expected = np.sort(df.toArrow()["x"])[[round(level * 200_000) for level in LEVELS]]
    assert compute_percentiles(df) == list(expected)


def test_converges_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SPLITS_PER_PASS", 4)
    values = 1000 + np.random.default_rng(1).random(500)
    expected = np.quantile(values, LEVELS)
    assert compute_percentiles(make_values_df(spark, values)) == pytest.approx(
        expected, rel=1e-14
    )


def test_computes_percentile_per_group(spark):
    rows = [("a", 1.0), ("a", 2.0), ("b", 10.0), ("unlisted", 5.0), (None, 7.0)]
    df = literal_table(spark, rows, "g string, x double")
    result_df = with_quantiles(
        df, {"middle": Quantile("x", 0.5)}, Groups("g", ["a", "b", "empty"])
    )
    assert {row.g: row.middle for row in result_df.collect()} == {
        "a": 1.5,
        "b": 10,
        "unlisted": None,
        None: None,
    }


def test_approximate_quantiles_are_within_rank_error(spark):
    df = spark.range(100_000, numPartitions=5).selectExpr(
        "double(id * 7919 % 100000) AS x"
    )
    columns = estimated_quantile_columns(
        df, {"high": Quantile("x", 0.95)}, rank_error=0.001
    )
    assert extend(df, **columns).first().high == pytest.approx(95_000, abs=101)
