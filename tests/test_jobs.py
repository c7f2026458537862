"""Tests for the outputs, failure recovery and idempotency of jobs outside the monthly run."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.banks import (
    SMALL_BANK_TEST_RULES,
    make_edge_case_tables,
    write_bank,
    write_rows,
)
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    get_file_mtimes,
    read_report,
    run_sql,
)
from tierwise.definitions import load_sql_definitions
from tierwise.jobs.campaigns import (
    CampaignList,
    activation_waves,
    campaign_list_sync,
    pilot_assignment,
)
from tierwise.jobs.customer_scoring import read_scored_base, score_merged_deliveries
from tierwise.jobs.ledger_intake import ledger_validation
from tierwise.jobs.ledger_store import LedgerStore, merge_delivery
from tierwise.jobs.retraining import (
    rescore_with_saved_model,
    retrain_on_observed_adoption,
)
from tierwise.jobs.score_history import (
    backfill,
    list_completed_cutoffs,
    read_history,
    scores_as_of_cut,
)
from tierwise.plans.cuts import monthly_cutoffs
from tierwise.plans.ledgers import PRODUCT_SUMS
from tierwise.rules import MixedRulesError, Rules
from tierwise.sources.catalog import MissingSourceError, Sources, SourceSchemaError
from tierwise.sources.schemas import LEDGERS

DECEMBER = date(2024, 12, 31)
JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)


def test_monthly_cutoffs_are_month_ends_up_to_given_date():
    expected = [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 15),
    ]
    assert monthly_cutoffs(date(2024, 3, 15), 4) == expected


def test_backfill_recomputes_only_incomplete_partitions(spark, odd_bank, tmp_path):
    sources = Sources(spark, odd_bank)
    out_dir = str(tmp_path)
    cutoffs = [DECEMBER, JANUARY, FEBRUARY]
    assert backfill(sources, out_dir, cutoffs) == cutoffs
    expected = read_history(spark, out_dir, cutoffs).toArrow()
    december_partition = tmp_path / "historial_scores" / f"cut_day={DECEMBER}"
    mtimes_before = get_file_mtimes(december_partition)

    (tmp_path / "historial_scores" / f"cut_day={JANUARY}" / "_SUCCESS").unlink()
    assert list_completed_cutoffs(spark, out_dir) == [DECEMBER, FEBRUARY]
    assert backfill(sources, out_dir, cutoffs) == [JANUARY]
    assert backfill(sources, out_dir, cutoffs) == []
    assert backfill(sources, out_dir, cutoffs, redo=[FEBRUARY]) == [FEBRUARY]
    scores_as_of_cut(spark, odd_bank, out_dir, JANUARY)

    assert get_file_mtimes(december_partition) == mtimes_before
    assert_same_table(read_history(spark, out_dir, cutoffs).toArrow(), expected)


def test_backfill_rejects_mixed_rules(spark, odd_bank, tmp_path):
    sources = Sources(spark, odd_bank)
    out_dir = str(tmp_path)
    cutoffs = [DECEMBER, JANUARY]
    new_rules = Rules.from_settings({"scoring": {"alta_level": 0.85}})
    backfill(sources, out_dir, [DECEMBER])
    with pytest.raises(MixedRulesError, match=str(DECEMBER)):
        backfill(sources, out_dir, [JANUARY], rules=new_rules)
    with pytest.raises(MixedRulesError, match=str(DECEMBER)):
        scores_as_of_cut(spark, odd_bank, out_dir, JANUARY, new_rules)

    assert backfill(sources, out_dir, cutoffs, rules=new_rules) == cutoffs
    top_tier_df = read_history(spark, out_dir, cutoffs).where(
        "segmento_prioridad = 'Alta'"
    )
    assert dict(top_tier_df.groupBy("cut_day").count().collect()) == dict.fromkeys(
        cutoffs, 31
    )


def test_validation_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    valid = (1, "2024-01-31 10:00:00", -5.0)
    out_dir = tmp_path / "out"
    invalid = {"no_id": (None, None, 1.0), "bad_date": (1, "2024-02-30", None)}
    invalid |= {"no_date": (1, None, None), "no_balance": (1, "2024-01-31", None)}
    ledger_validation(
        spark,
        write_bank(tmp_path / "old", invesbot=[valid, invalid["no_id"]]),
        str(out_dir),
    )
    ledger_validation(
        spark,
        write_bank(tmp_path, bolsillos=[valid, valid, *invalid.values()]),
        str(out_dir),
    )

    valid_df = spark.read.parquet(
        f"{out_dir}/saldos_validos/bolsillos", f"{out_dir}/saldos_validos/invesbot"
    )
    assert valid_df.collect() == [(1, date(2024, 1, 31), -5.0)] * 2
    quarantined = spark.read.parquet(f"{out_dir}/saldos_cuarentena").collect()
    assert_same_rows(
        quarantined,
        [("bolsillos", *row, None, reason) for reason, row in invalid.items()],
    )


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    """Path to a store built from the edge-case ledgers in three deliveries, each submitted twice."""
    tables = make_edge_case_tables()
    store_dir = str(tmp_path_factory.mktemp("store"))
    for part in range(3):
        rows = {ledger.table: tables[ledger.table][part::3] for ledger in LEDGERS}
        delivery_dir = write_bank(tmp_path_factory.mktemp("delivery"), **rows)
        assert merge_delivery(spark, delivery_dir, store_dir, f"part-{part}")
        assert not merge_delivery(spark, delivery_dir, store_dir, f"part-{part}")
    return store_dir


def test_incremental_aggregates_match_full_recompute(spark, odd_bank, merged):
    stored_df = LedgerStore(spark, merged).figures().drop("merge_action")
    assert_same_table(
        stored_df.toArrow(),
        run_sql(odd_bank, load_sql_definitions()["ledger_features"]),
    )


def test_scoring_from_store_matches_full_recompute_without_raw_ledgers(
    spark, odd_bank, merged, tmp_path
):
    for table in ("clientes", "estimador_ing"):
        write_rows(tmp_path / f"{table}.parquet", table, make_edge_case_tables()[table])
    score_merged_deliveries(spark, str(tmp_path), merged)
    expected = run_sql(odd_bank, load_sql_definitions()["base_csv_handover"])
    assert_same_table(read_scored_base(spark, merged).toArrow(), expected)


def test_scoring_fails_when_store_is_empty_or_missing_columns(
    spark, odd_bank, tmp_path
):
    with pytest.raises(MissingSourceError, match="No delivery"):
        score_merged_deliveries(spark, odd_bank, str(tmp_path))

    merge_delivery(spark, odd_bank, str(tmp_path), "first")
    for file in tmp_path.rglob("*.parquet"):
        pq.write_table(pq.read_table(file).drop_columns(list(PRODUCT_SUMS)), file)
        file.with_name(f".{file.name}.crc").unlink()
    merge_delivery(spark, odd_bank, str(tmp_path), "second")
    with pytest.raises(SourceSchemaError, match="sums by product"):
        score_merged_deliveries(spark, odd_bank, str(tmp_path))
    assert not (tmp_path / "base_analitica_cliente").exists()


def test_failed_merge_leaves_store_unchanged_and_can_be_retried(spark, tmp_path):
    def make_snapshots(name, rows):
        return Sources(spark, write_bank(tmp_path / name, invesbot=rows)).snapshots()

    store = LedgerStore(spark, str(tmp_path))
    store.merge(
        "march",
        make_snapshots("march", [(1, "2024-03-31", 30.0), (2, "2024-03-31", 1.0)]),
    )
    rows_before = store.figures().collect()
    late_df = make_snapshots("late", [(1, "2024-03-15", 50.0), (3, None, 7.0)])
    with pytest.raises(Exception, match="stopped on purpose"):
        store.merge(
            "late",
            late_df.where("assert_true(saldo < 10, 'stopped on purpose') IS NULL"),
        )
    assert store.figures().collect() == rows_before

    store.merge("late", late_df)
    merged_df = store.figures().select(
        "numero_id", "n_reg", "n_meses", "saldo_last", "merge_action"
    )
    expected = [
        (1, 2, 1, 30.0, "update"),
        (2, 1, 1, 1.0, "keep"),
        (3, 1, 0, 7.0, "insert"),
    ]
    assert_same_rows(merged_df.collect(), expected)


def test_campaign_list_sync_applies_changes_idempotently(spark, odd_bank, tmp_path):
    out_dir = str(tmp_path)
    campaign = CampaignList(spark, str(tmp_path))
    initial_changes = campaign_list_sync(
        spark, odd_bank, out_dir, date(2024, 2, 29)
    ).collect()
    changes = campaign_list_sync(spark, odd_bank, out_dir, JANUARY).collect()
    assert {row.sync_action for row in changes} == {
        "insert",
        "update",
        "delete",
        "keep",
    }
    old_tiers = {row.numero_id: row.old_tier for row in changes if row.old_tier}
    assert old_tiers == {
        row.numero_id: row.new_tier for row in initial_changes if row.new_tier
    }

    mtimes_before = get_file_mtimes(tmp_path)
    assert not campaign.apply(JANUARY)
    assert_same_rows(
        campaign_list_sync(spark, odd_bank, out_dir, JANUARY).collect(), changes
    )
    with pytest.raises(ValueError, match="already at or past"):
        campaign.bring_to(DECEMBER, campaign.table.read())
    assert get_file_mtimes(tmp_path) == mtimes_before

    reference_rows = run_sql(
        odd_bank, load_sql_definitions()["campaign_list_sync"]
    ).to_pylist()
    expected = [
        (row["numero_id"], row["new_tier"]) for row in reference_rows if row["new_tier"]
    ]
    assert_same_rows(campaign.table.read().collect(), expected)


def test_activation_output_is_partitioned_by_wave(spark, odd_bank, tmp_path):
    activation_waves(spark, odd_bank, str(tmp_path))
    partitions = sorted(path.name for path in tmp_path.glob("olas_activacion/wave=*"))
    assert partitions == ["wave=1", "wave=2", "wave=3"]


@pytest.mark.parametrize("bank", ["odd_bank", "sample_bank"])
def test_pilot_assignment_is_balanced_and_deterministic(spark, request, tmp_path, bank):
    bank = request.getfixturevalue(bank)
    assignments = pilot_assignment(spark, bank, str(tmp_path)).toArrow()
    tiers = (
        run_sql(bank, load_sql_definitions()["priority_tiers"])
        .select([0, 1, 2])
        .drop_null()
    )
    assert_same_table(assignments.drop_columns("grupo"), tiers)
    for _, tier in assignments.to_pandas().groupby("segmento_prioridad"):
        # The standard error of a proportion is only reliable for sufficiently large tiers.
        for covariate in [tier.score_adopcion] + [tier.numero_id < 0] * (
            len(tier) >= 100
        ):
            stats = covariate.groupby(tier.grupo).agg(["size", "mean", "sem"])
            treatment = stats.loc["tratamiento"]
            control = stats.loc["control"]
            assert abs(treatment["size"] - control["size"]) <= 1
            assert (
                abs(treatment["mean"] - control["mean"])
                < 4 * (stats["sem"] ** 2).sum() ** 0.5
            )

    request.getfixturevalue("many_tasks")
    assert_same_table(
        pilot_assignment(spark, bank, str(tmp_path)).toArrow(), assignments
    )


def test_rescoring_with_saved_model_changes_only_customers_with_new_rows(
    spark, odd_bank, tmp_path
):
    rescored_df = rescore_with_saved_model(
        spark, odd_bank, str(tmp_path), rules=SMALL_BANK_TEST_RULES
    )
    rows = rescored_df.collect()
    snapshots = run_sql(odd_bank, load_sql_definitions()["snapshots"]).to_pylist()
    updated_ids = {
        row["numero_id"]
        for row in snapshots
        if not row["is_investment"] and row["day"] and DECEMBER < row["day"] <= JANUARY
    }
    customer_ids = {record[0] for record in make_edge_case_tables()["clientes"]}
    assert len(rows) == len(customer_ids)
    assert {
        row.numero_id for row in rows if row.has_new_rows
    } == updated_ids & customer_ids - {None}
    assert {
        row.has_new_rows for row in rows if row.prob_previous != row.prob_current
    } == {True}
    written_rows = spark.read.parquet(
        f"{tmp_path}/probabilidades/cut_day={JANUARY}"
    ).collect()
    assert_same_rows(written_rows, [(row.numero_id, row.prob_current) for row in rows])


def test_retraining_assigns_tiers_using_model_with_best_auc(spark, odd_bank, tmp_path):
    actual = retrain_on_observed_adoption(
        spark, odd_bank, str(tmp_path), SMALL_BANK_TEST_RULES
    ).toArrow()
    observed = run_sql(odd_bank, load_sql_definitions()["observed_customers"])
    assert_same_table(
        *(table.select(["numero_id", "adopted"]) for table in (actual, observed))
    )

    pdf = actual.to_pandas()
    prob_columns = {"logistic": "prob_logistic", "random_forest": "prob_forest"}
    test_pdf = pdf[pdf.is_test]
    report = read_report(tmp_path / "modelo_metricas_observado")
    for row in report:
        expected = brute_force.compute_metrics(
            test_pdf.adopted, test_pdf[prob_columns[row["modelo"]]]
        )
        assert {metric: float(row[metric]) for metric in expected} == pytest.approx(
            expected
        )
    best_model = max(report, key=lambda row: float(row["auc_roc"]))["modelo"]
    assert set(pdf.modelo) == {best_model}
    assert list(pdf.segmento_ml) == brute_force.assign_expected_tiers(
        pdf[prob_columns[best_model]]
    )
