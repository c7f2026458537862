"""Tests that on large datasets no job copies the customer table just to add feature vectors."""

from dataclasses import replace
from pkgutil import resolve_name

import pytest
from pyspark.sql import DataFrameWriter

from tests.banks import SMALL_BANK_TEST_RULES
from tierwise.models import classifiers
from tierwise.rules import Rules
from tierwise.sources.storage import stored_columns

PROXY_TRAINING = ["numero_id", "target_proxy", "features", "weight"]

# Expected columns of each feature vector table a job writes. Only logistic regression needs one.
VECTOR_TABLES = {
    "models.explanation:forest_calibration": [],
    "models.classifiers:forest_adoption_model": [],
    "jobs.adoption_model:model_comparison": [PROXY_TRAINING],
    "models.explanation:forest_feature_importance": [],
    "jobs.campaign_run:eligible_campaign_run": [PROXY_TRAINING],
    "jobs.monthly_run:monthly_run_with_restart": [PROXY_TRAINING],
    "jobs.monthly_run:monthly_run_at_cut": [PROXY_TRAINING],
    "jobs.adoption_model:adoption_model_job": [PROXY_TRAINING],
    "jobs.retraining:rescore_with_saved_model": [],
    "jobs.retraining:retrain_on_observed_adoption": [
        ["numero_id", "adopted", *PROXY_TRAINING[2:]]
    ],
    "jobs.adoption_model:top_customers_by_model": [PROXY_TRAINING],
    "models.ranking:heuristic_ml_tier_agreement": [PROXY_TRAINING],
    "jobs.adoption_model:ml_tier_summary": [PROXY_TRAINING],
}


@pytest.mark.parametrize("job", VECTOR_TABLES)
def test_only_logistic_regression_materializes_feature_vectors(
    spark, odd_bank, monkeypatch, job
):
    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        written_schemas.append(stored_columns(spark, path) or [])

    written_schemas = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(classifiers, "MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    rules = Rules(
        training=replace(SMALL_BANK_TEST_RULES.training, max_depth=1, max_iterations=1)
    )

    assert resolve_name(f"tierwise.{job}")(spark, odd_bank, rules=rules).collect()
    assert [
        columns for columns in written_schemas if "features" in columns
    ] == VECTOR_TABLES[job]
