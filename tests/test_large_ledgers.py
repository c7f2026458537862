"""Tests that large ledgers shuffle raw snapshots but pre-aggregate hot keys (pooled accounts)."""

import re
from pkgutil import resolve_name

import pytest

from tests.comparing import assert_same_table
from tierwise.plans import ledgers
from tierwise.plans.customers import integrated_customer_base
from tierwise.sources.schemas import LEDGERS

# Number of ledgers each job scans to build its initial customer table.
EXPECTED_LEDGER_SCANS = {
    "jobs.campaign_run:eligible_campaign_run": 5,
    "jobs.monthly_run:monthly_run_with_restart": 5,
    "jobs.monthly_run:monthly_run_at_cut": 5,
    "jobs.adoption_model:adoption_model_job": 5,
    "jobs.retraining:retrain_on_observed_adoption": 2,
    "jobs.adoption_model:top_customers_by_model": 5,
    "models.ranking:heuristic_ml_tier_agreement": 5,
    "jobs.adoption_model:ml_tier_summary": 5,
}


class FirstWriteInterrupt(Exception):
    """Raised to abort a job at its first DataFrame write."""


@pytest.mark.parametrize("job", EXPECTED_LEDGER_SCANS)
def test_job_repartitions_large_ledger_snapshots(
    spark, odd_bank, monkeypatch, capsys, job
):
    def explain_and_abort(df):
        df.explain()
        raise FirstWriteInterrupt

    monkeypatch.setattr(ledgers, "LARGE_LEDGER_BYTES", 0)
    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_abort))
    with pytest.raises(FirstWriteInterrupt):
        resolve_name(f"tierwise.{job}")(spark, odd_bank)
    shuffles = re.findall("Exchange .*REPARTITION_BY_COL", capsys.readouterr().out)
    assert len(shuffles) == EXPECTED_LEDGER_SCANS[job]


@pytest.mark.parametrize("spread", [False, True])
def test_customer_base_is_independent_of_aggregation_strategy(
    spark, odd_bank, monkeypatch, request, spread
):
    if spread:
        request.getfixturevalue("many_tasks")
    expected = integrated_customer_base(spark, odd_bank).toArrow()
    monkeypatch.setattr(ledgers, "LARGE_LEDGER_BYTES", 0)
    assert_same_table(integrated_customer_base(spark, odd_bank).toArrow(), expected)


@pytest.mark.parametrize("size", [0, 3_000])
def test_hot_key_is_aggregated_before_shuffle(spark, monkeypatch, size):
    def spy_tally_ledger(df, ledger):
        hot_key_counts.append(df.filter("numero_id = -7").count())
        return original_tally_ledger(df, ledger)

    hot_key_counts = []
    original_tally_ledger = ledgers.tally_ledger
    snapshots_df = spark.range(size, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, -7, id) AS numero_id",
        "'2024-06-30' AS fecha",
        "double(id) AS saldo",
        "'ahorro' AS producto",
    )
    monkeypatch.setattr(ledgers, "tally_ledger", spy_tally_ledger)
    actual_df = ledgers.tally_scattered_ledger(snapshots_df, LEDGERS[0])
    assert hot_key_counts == [0, size // 3]
    assert sorted(actual_df.collect()) == sorted(
        original_tally_ledger(snapshots_df, LEDGERS[0]).collect()
    )
