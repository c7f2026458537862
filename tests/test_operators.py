"""Tests for running aggregates, sampling, top-N selection, ranking metrics and preprocessing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tierwise.operators import preprocessing
from tierwise.operators.frames import aggregate, literal_table
from tierwise.operators.metrics import compute_auc, classification_metrics
from tierwise.operators.quantiles import Groups
from tierwise.operators.running import (
    SortKey,
    descending,
    running_count,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tierwise.operators.selection import top_n_rows, with_stratified_sample_flag

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_running_aggregates_span_partitions_and_reset_per_group(spark):
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, None, "rare", ""]
    rows = [
        (rng.choice(groups), i, rng.choice([None, *range(-99, 99)])) for i in range(600)
    ]
    actual_df = with_running_aggregates(
        literal_table(spark, rows, "g string, i int, x int").repartition(3),
        {"place": running_count(), "total": running_sum("x"), "low": running_min("x")},
        order=[descending("i")],
        by=["g"],
    )

    seen, expected = defaultdict(list), set()
    for group, i, x in reversed(rows):
        seen[group].append(x)
        non_null = [value for value in seen[group] if value is not None]
        expected.add(
            (group, i, x, len(seen[group]), sum(non_null), min(non_null, default=None))
        )
    assert actual_df.count() == len(rows)
    assert set(map(tuple, actual_df.collect())) == expected


@pytest.mark.parametrize("falling", [False, True])
@pytest.mark.parametrize("nulls_last", [False, True])
def test_range_partitions_respect_sort_direction_and_null_ordering(
    spark, falling, nulls_last
):
    values = [None, float("nan"), float("-inf"), -0.0, 0.0, 1.5]
    df = literal_table(
        spark, [(values[i % 6], i) for i in range(300)], "x double, i int"
    )
    sort_key = SortKey("x", falling, nulls_last)
    actual_df = with_running_aggregates(df, {"place": running_count()}, [sort_key, "i"])
    expected_df = df.selectExpr(
        "i", f"row_number() OVER (ORDER BY {sort_key.sql()}, i)"
    )
    assert dict(actual_df.select("i", "place").collect()) == dict(expected_df.collect())


def test_single_group_is_distributed_across_partitions(spark):
    actual_df = with_running_aggregates(
        spark.range(70_000), {"place": running_count()}, order=["id"]
    )
    rows_per_partition = [
        spark.read.parquet(file).count() for file in actual_df.inputFiles()
    ]
    assert sum(rows_per_partition) == 70_000
    assert max(rows_per_partition) < 15_000


def test_running_sum_of_non_negative_values_is_monotonic(spark):
    df = spark.range(5000).selectExpr(
        "id", "IF(rand(1) < 0.7, 0, exp(randn(2) * 9)) AS x"
    )
    totals = (
        with_running_aggregates(df, {"total": running_sum("x")}, ["id"])
        .orderBy("id")
        .toArrow()
    )
    assert (np.diff(totals["total"]) >= 0).all()


def collect_sampled_ids(df, seed=42):
    flagged_df = with_stratified_sample_flag(
        df, "chosen", 0.25, "id", Groups("size", range(1, 12)), seed
    )
    return {(row.size, row.id) for row in flagged_df.filter("chosen").collect()}


def test_stratified_sample_is_exact_per_stratum_and_deterministic(spark):
    rows = [(size, size * 100 + i) for size in range(1, 12) for i in range(size)]
    df = literal_table(spark, rows[:-1] + [(11, None)], "size int, id bigint")
    sampled_ids = collect_sampled_ids(df)
    stratum_counts = Counter(size for size, _ in sampled_ids)
    assert all(abs(stratum_counts[size] - size / 4) < 1 for size in range(1, 12))
    assert (
        collect_sampled_ids(df.repartition(5).sortWithinPartitions(F.desc("id")))
        == sampled_ids
    )
    assert collect_sampled_ids(df, seed=43) != sampled_ids


@pytest.mark.parametrize("count", [1, 3, 6, 50])
def test_top_n_rows_breaks_ties_by_key(spark, count):
    ranked = [(9, 0.9), (1, 0.5), (2, 0.5), (3, 0.5), (None, 0.5), (0, 0.1)]
    df = literal_table(spark, [(7, None), *reversed(ranked)], "id bigint, score double")
    assert top_n_rows(df, "score", "id", count).collect() == ranked[:count]


def compute_auc_metrics(spark, scores, labels):
    df = literal_table(spark, zip(scores, labels), "score double, label int")
    return compute_auc(df, "score", "label").first()


def test_average_precision_is_stepwise_and_groups_tied_scores(spark):
    assert compute_auc_metrics(
        spark, [0.9, 0.8, 0.7, 0.7, 0.6], [1, 0, 1, 0, 0]
    ).auc_pr == pytest.approx(0.75)
    assert compute_auc_metrics(
        spark, [0.9, 0.8, 0.7, 0.6], [1, 0, 1, 0]
    ) == pytest.approx((2, 2, 0.75, 5 / 6))


def test_auc_is_null_when_required_class_is_missing(spark):
    assert compute_auc_metrics(spark, [0.1, 0.2], [0, 0]) == (0, 2, None, None)
    assert compute_auc_metrics(spark, [0.1, 0.2], [1, 1]) == (2, 0, None, 1)


def test_auc_matches_brute_force_reference(spark):
    rng = np.random.default_rng(2)
    scores = np.where(rng.random(900) < 1 / 3, 0.5, rng.random(900).round(2))
    labels = (rng.random(900) < scores).astype(int)
    actual = compute_auc_metrics(spark, scores, labels.tolist())
    expected = brute_force.compute_metrics(labels, scores)
    assert (actual.auc_roc, actual.auc_pr) == pytest.approx(
        (expected["auc_roc"], expected["auc_pr"])
    )


def test_classification_metrics_are_zero_without_predicted_positives(spark):
    df = literal_table(spark, [(0.2, 1), (0.3, 0)], "score double, label int")
    actual = aggregate(df, **classification_metrics("score >= 0.5", "label")).first()
    assert actual == (0, 0, 1, 1, 0, 0, 0)


def test_preprocessing_computes_medians_modes_and_stddevs(spark):
    df = literal_table(
        spark,
        [
            (x, 0.1, None, text)
            for x, text in zip([1, 2, 3, 10, None], ["b", "a", "b", "a", None])
        ],
        "x double, constant double, void double, text string",
    )
    numeric_columns = ["x", "constant", "void"]
    assert preprocessing.medians(df, numeric_columns) == {"x": 2.5, "constant": 0.1}
    counts = preprocessing.level_counts(df, ["text"])
    assert preprocessing.modes(counts, ["text"]) == {"text": "a"}
    expected_stddevs = {"x": np.std([1, 2, 3, 10]), "constant": 1, "void": 1}
    assert preprocessing.spreads(df, numeric_columns) == pytest.approx(
        expected_stddevs, rel=1e-11
    )
