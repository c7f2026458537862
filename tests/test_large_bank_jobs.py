"""Tests that on large datasets every job trains the histogram-based forest, never MLlib's."""

from dataclasses import replace
from pkgutil import resolve_name

import pytest

from tests.banks import SMALL_BANK_TEST_RULES
from tierwise.models import classifiers
from tierwise.rules import Rules

JOBS = [
    "models.explanation:forest_calibration",
    "models.classifiers:forest_adoption_model",
    "jobs.adoption_model:model_comparison",
    "models.explanation:forest_feature_importance",
    "jobs.campaign_run:eligible_campaign_run",
    "jobs.monthly_run:monthly_run_with_restart",
    "jobs.monthly_run:monthly_run_at_cut",
    "jobs.adoption_model:adoption_model_job",
    "jobs.retraining:rescore_with_saved_model",
    "jobs.retraining:retrain_on_observed_adoption",
    "jobs.adoption_model:top_customers_by_model",
    "models.ranking:heuristic_ml_tier_agreement",
    "jobs.adoption_model:ml_tier_summary",
]


@pytest.mark.parametrize("job", JOBS)
def test_job_trains_binned_forest(spark, odd_bank, monkeypatch, job):
    def spy_fit(*args):
        fitted_forests.append(original_fit(*args))
        return fitted_forests[-1]

    fitted_forests = []
    original_fit = classifiers.BinnedForest.fit
    monkeypatch.setattr(classifiers, "MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(classifiers.BinnedForest, "fit", spy_fit)
    monkeypatch.delattr(classifiers, "RandomForestRegressor")
    rules = Rules(
        training=replace(SMALL_BANK_TEST_RULES.training, max_depth=2, max_iterations=3)
    )

    assert resolve_name(f"tierwise.{job}")(spark, odd_bank, rules=rules).collect()
    (forest,) = fitted_forests
    assert len(forest.trees) == rules.training.trees
    assert forest.importances().sum() == pytest.approx(1)
