"""Tests for the binned random forest used on large datasets, forced to run on small ones."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.banks import SMALL_BANK_TEST_RULES
from tierwise.models import classifiers, forest
from tierwise.models.classifiers import (
    AdoptionModel,
    fit_forest,
    prepare_scoring_rows,
    prepare_training_rows,
)
from tierwise.models.comparison import compare_models
from tierwise.models.features import FeatureSet
from tierwise.models.preparation import ModellingSet, proxy_modelling_set
from tierwise.rules import RULES, Rules, TrainingRules
from tierwise.sources.catalog import Sources


@pytest.fixture(autouse=True)
def every_bank_is_large(monkeypatch):
    monkeypatch.setattr(classifiers, "MLLIB_FOREST_ROWS", 0)


@pytest.fixture(scope="module")
def odd_set(spark, odd_bank):
    return proxy_modelling_set(Sources(spark, odd_bank), SMALL_BANK_TEST_RULES)


def probabilities(model, df):
    return dict(model.with_probability(df).select("numero_id", "probability").collect())


def test_auc_and_probabilities_match_reference_forest(spark, sample_bank):
    dataset = proxy_modelling_set(Sources(spark, sample_bank), RULES)
    model = fit_forest(dataset, RULES)
    assert len(model.fitted.trees) == 200
    assert max(tree["depth"].max() for tree in model.fitted.trees) == 10

    rows = model.with_probability(dataset.rows).orderBy("numero_id").collect()
    features = np.stack([row.features.toArray() for row in rows])
    columns = "target_proxy", "is_test", "probability"
    labels, is_test, actual = (
        np.array([row[name] for row in rows]) for name in columns
    )
    weights = np.array([row.sample_weight for row in rows if not row.is_test])
    train_data = features[~is_test], labels[~is_test], weights
    expected = brute_force.forest_probabilities(
        *train_data, features[is_test], RULES.training
    )
    auc = brute_force.roc_auc(labels[is_test], actual[is_test])
    assert auc == pytest.approx(
        brute_force.roc_auc(labels[is_test], expected), abs=0.01
    )
    assert np.abs(actual[is_test] - expected).mean() < 0.03


def test_predictions_are_independent_of_partitioning_and_row_order(
    odd_set, monkeypatch
):
    expected = probabilities(fit_forest(odd_set, SMALL_BANK_TEST_RULES), odd_set.rows)
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 16)
    rules = Rules(
        training=replace(SMALL_BANK_TEST_RULES.training, partitions=5, max_iterations=2)
    )
    scored_df = compare_models(odd_set, rules).customers
    assert dict(scored_df.select("numero_id", "prob_forest").collect()) == expected
    assert None in expected and len(set(expected.values())) > 10


def test_save_and_load_preserves_predictions_and_importances(spark, odd_set, tmp_path):
    model = fit_forest(odd_set, SMALL_BANK_TEST_RULES)
    model.save(spark, str(tmp_path))
    loaded_model = AdoptionModel.load(spark, str(tmp_path))
    expected = probabilities(model, odd_set.rows)
    assert probabilities(loaded_model, odd_set.rows.drop("features")) == expected
    assert list(loaded_model.importances()) == list(model.importances())


def test_finds_predictive_category_in_high_cardinality_feature(spark):
    df = spark.range(1000).selectExpr(
        "id AS numero_id",
        "int(id % 4 = 1) AS label",
        "1D AS constant",
        "CASE id % 4 WHEN 0 THEN 'a' WHEN 1 THEN 'b' WHEN 2 THEN 'c' ELSE string(id) END AS note",
        "false AS is_test",
    )
    dataset = ModellingSet.of(df, "label", FeatureSet(("constant",), ("note",), False))
    model = fit_forest(dataset, Rules(training=TrainingRules(max_depth=1)))
    assert model.fitted.binning.columns.max() == 1

    signal_idx = dataset.preparation.size - 2
    stumps = [tree for tree in model.fitted.trees if tree["place"][0] == signal_idx]
    assert stumps and all(list(tree["share"][1:]) == [1, 0] for tree in stumps)
    assert list(np.flatnonzero(model.importances())) == [
        signal_idx - 1,
        signal_idx,
        signal_idx + 1,
    ]
    assert model.importances().sum() == pytest.approx(1)
    scores = probabilities(model, dataset.rows)
    assert scores[1] > scores[3] > max(scores[0], scores[2])


def test_computed_and_materialized_features_give_same_predictions(odd_set):
    train_df = odd_set.rows.filter("NOT is_test").withColumnRenamed(
        "sample_weight", "weight"
    )
    expected = probabilities(
        fit_forest(odd_set, SMALL_BANK_TEST_RULES, train_df), odd_set.rows
    )
    assert (
        probabilities(
            fit_forest(odd_set, SMALL_BANK_TEST_RULES), prepare_scoring_rows(odd_set)
        )
        == expected
    )


def test_training_shuffles_one_byte_per_feature(odd_set, monkeypatch):
    def spy_repartition(df, *args):
        shuffled_dfs.append(df)
        return original_repartition(df, *args)

    shuffled_dfs = []
    original_repartition = type(odd_set.rows).repartition
    monkeypatch.setattr(type(odd_set.rows), "repartition", spy_repartition)
    fit_forest(
        odd_set, Rules(training=replace(SMALL_BANK_TEST_RULES.training, max_depth=1))
    )
    (df,) = shuffled_dfs
    assert df.dtypes == [("key", "bigint"), ("label", "tinyint"), ("codes", "binary")]
    assert [len(row.codes) for row in df.collect()] == [17] * sum(odd_set.class_sizes)


def test_logistic_regression_input_has_one_partition_per_task(odd_set):
    train_df = prepare_training_rows(
        odd_set, Rules(training=TrainingRules(partitions=24))
    )
    assert train_df.rdd.getNumPartitions() == 3
    assert train_df.count() == sum(odd_set.class_sizes)


@pytest.mark.parametrize(
    ("cells", "size"),
    [([0, 0], 0), ([0, 1, 254], 2), ([255, 0, 7, 256, 2**32 - 1], 16)],
)
def test_packed_counts_use_one_byte_when_small_and_sum_exactly(cells, size):
    nonzero_mask, packed = forest._pack_counts(np.array(cells, float))
    assert len(packed) == size
    totals = np.array(cells)
    forest._add_counts(totals, nonzero_mask, packed)
    assert list(totals) == [2 * count for count in cells]
