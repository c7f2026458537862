"""Check physical plans for the scans, shuffles and pushdowns that affect scalability."""

import re
from datetime import date

import pytest

from tierwise.operators import running
from tierwise.plans.customers import customer_capacity, integrated_customer_base
from tierwise.plans.ledgers import ledger_features
from tierwise.plans.portfolio import portfolio_profile, top_customers_per_segment
from tierwise.plans.scoring import potential_amount, build_scoring_features
from tierwise.sources.catalog import Sources
from tierwise.sources.storage import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


def test_customer_base_scans_and_shuffles_each_source_once(spark, sample_bank, plan_of):
    plan = plan_of(integrated_customer_base(spark, sample_bank))
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (7, 7)
    assert plan.count("PushedFilters: [IsNotNull(numero_id)]") == 6
    assert "Broadcast" not in plan


def test_ledgers_are_partially_aggregated_before_single_shuffle(
    spark, sample_bank, plan_of
):
    plan = plan_of(ledger_features(spark, sample_bank))
    assert count(plan, "Exchange") == 1
    assert "partial_collect_set" in plan and "Window" not in plan


def test_unused_columns_and_sources_are_pruned(spark, sample_bank, plan_of):
    assert "desc_segmento" not in plan_of(customer_capacity(spark, sample_bank))
    assert "aho_cte" not in plan_of(build_scoring_features(Sources(spark, sample_bank)))
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(portfolio_profile(spark, sample_bank))
    )
    assert set(read_schemas) == {"struct<numero_id:bigint>"}


def test_scoring_rules_require_no_shuffle(spark, sample_bank, plan_of):
    plan = plan_of(potential_amount(spark, sample_bank))
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (1, 0)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_bank, plan_of):
    assert (
        count(
            plan_of(top_customers_per_segment(spark, sample_bank)), "WindowGroupLimit"
        )
        == 2
    )


def test_cutoff_filter_is_pushed_down_to_every_ledger_scan(spark, sample_bank, plan_of):
    plan = plan_of(Sources(spark, sample_bank, date(2024, 9, 30)).snapshots())
    assert len(re.findall(r"PushedFilters: .*LessThan\(fecha,2024-10-01\)", plan)) == 5


def test_running_aggregates_shuffle_input_once(spark, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        running, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    ranked_df = running.with_running_aggregates(
        spark.range(1000), {"place": running.running_count()}, ["id"]
    )
    assert [count(plan, "Exchange") for plan in plans] == [1]
    # After materialization, only the last row of each partition is shuffled, for a broadcast join.
    final_plan = plan_of(ranked_df)
    assert (count(final_plan, "Exchange"), count(final_plan, "BroadcastHashJoin")) == (
        1,
        1,
    )
    assert "EqualTo(_closes,true)" in final_plan
