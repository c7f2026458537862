"""Tests for the two monthly jobs, their six outputs and restart handling."""

import shutil

import pytest

from tests import brute_force
from tests.banks import SMALL_BANK_TEST_RULES, write_bank
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    get_file_mtimes,
    read_report,
    run_sql,
)
from tierwise.definitions import load_sql_definitions
from tierwise.jobs import monthly_run
from tierwise.jobs.adoption_model import (
    MODEL_OUTPUTS,
    adoption_model_job,
    ml_tier_summary,
    model_written_base,
    top_customers_by_model,
)
from tierwise.jobs.customer_scoring import (
    SCORED_BASE_SCHEMA,
    SCORING_OUTPUTS,
    customer_scoring_job,
)
from tierwise.jobs.monthly_run import (
    monthly_run_with_restart,
    read_final_base,
    run_month,
)
from tierwise.models.ranking import heuristic_ml_tier_agreement
from tierwise.rules import RULES
from tierwise.sources.catalog import MissingSourceError


@pytest.fixture(scope="module")
def month(spark, odd_bank, tmp_path_factory):
    """Output directory of a run that was interrupted after its first job and restarted."""
    out_dir = tmp_path_factory.mktemp("month")
    monthly_run_with_restart(spark, odd_bank, str(out_dir), SMALL_BANK_TEST_RULES)
    return out_dir


@pytest.fixture(scope="module")
def final(spark, month):
    return read_final_base(spark, str(month))


@pytest.fixture
def idle_jobs(monkeypatch):
    """Replace both jobs with no-ops, for tests that only check which steps are run."""
    for job in ("customer_scoring_job", "model_written_base"):
        monkeypatch.setattr(monthly_run, job, lambda *_: None)


def model_tier_summary(final_df):
    pdf = final_df.toPandas()
    summary = pdf.groupby("segmento_ml").agg(
        {"numero_id": "count", "prob_ml_adopcion": "mean", pdf.columns[-1]: "sum"}
    )
    return list(summary.itertuples(name=None))


def test_all_six_outputs_are_written(month):
    assert {path.name for path in month.glob("[!_]*")} == {
        *SCORING_OUTPUTS,
        *MODEL_OUTPUTS,
    }


def test_final_base_extends_scored_base(odd_bank, final):
    assert len(final.columns) == 61
    scored_base = run_sql(odd_bank, load_sql_definitions()["base_csv_handover"])
    assert_same_table(final.select(*SCORED_BASE_SCHEMA).toArrow(), scored_base)
    label_columns = ["numero_id", "target_proxy"]
    expected_labels = run_sql(odd_bank, load_sql_definitions()["proxy_label"]).select(
        label_columns
    )
    assert_same_table(final.select(*label_columns).toArrow(), expected_labels)


def test_ml_tiers_and_amounts_are_derived_from_probability(final):
    pdf = final.toPandas()
    assert pdf.prob_ml_adopcion.between(0, 1).all()
    assert list(pdf.segmento_ml) == brute_force.assign_expected_tiers(
        pdf.prob_ml_adopcion
    )
    amounts = pdf.monto_potencial_12m * (0.35 + 0.65 * pdf.prob_ml_adopcion)
    assert list(pdf.monto_potencial_12m_ml) == pytest.approx(list(amounts))
    assert list(pdf.monto_potencial_12m_ml_conservador) == pytest.approx(
        list(0.3 * amounts)
    )


def test_summary_reports_match_customer_base(odd_bank, month, final):
    heuristic_columns = (
        run_sql(odd_bank, load_sql_definitions()["tier_summary"]).to_pydict().values()
    )
    expected = {
        "resumen_segmentos": zip(*heuristic_columns),
        "resumen_segmentos_ml": model_tier_summary(final),
    }
    for name, expected_rows in expected.items():
        rows = [list(row.values()) for row in read_report(month / name)]
        assert [tier for tier, *_ in rows] == ["Alta", "Baja", "Media"]
        assert_same_rows(
            [(tier, int(n), *map(float, rest)) for tier, n, *rest in rows],
            expected_rows,
        )


def test_top_customers_are_ranked_by_probability(spark, odd_bank, month, final):
    def sort_key(row):
        return -row.prob_ml_adopcion, row.numero_id is None, row.numero_id

    expected = sorted(final.collect(), key=sort_key)[:25]
    written_ids = [row["numero_id"] for row in read_report(month / "top_clientes_ml")]
    assert written_ids == [
        "" if row.numero_id is None else str(row.numero_id) for row in expected
    ]
    standalone_df = top_customers_by_model(spark, odd_bank, rules=SMALL_BANK_TEST_RULES)
    assert_same_rows(standalone_df.collect(), expected)


def test_result_matches_run_without_restart_or_intermediate_csv(spark, odd_bank, final):
    direct_df = adoption_model_job(spark, odd_bank, rules=SMALL_BANK_TEST_RULES)
    assert_same_table(direct_df.toArrow(), final.toArrow())


def test_standalone_summary_matches_monthly_run(spark, odd_bank, final):
    standalone_df = ml_tier_summary(spark, odd_bank, rules=SMALL_BANK_TEST_RULES)
    assert_same_rows(standalone_df.collect(), model_tier_summary(final))


def test_tier_agreement_crosstab_covers_all_nine_pairs(spark, odd_bank, final):
    pdf = final.toPandas()
    cells = heuristic_ml_tier_agreement(
        spark, odd_bank, SMALL_BANK_TEST_RULES
    ).collect()
    assert len({cell[:2] for cell in cells}) == len(cells) == 9
    for heuristic_tier, ml_tier, *metrics in cells:
        tier_amounts = pdf.monto_potencial_12m[pdf.segmento_prioridad == heuristic_tier]
        cell_amounts = tier_amounts[pdf.segmento_ml == ml_tier]
        assert metrics == pytest.approx(
            [
                len(cell_amounts),
                cell_amounts.sum(),
                len(tier_amounts),
                tier_amounts.sum(),
            ]
        )


def test_rerun_after_completion_is_noop(spark, odd_bank, month):
    mtimes_before = get_file_mtimes(month)
    assert run_month(spark, odd_bank, str(month), SMALL_BANK_TEST_RULES) == []
    assert get_file_mtimes(month) == mtimes_before


@pytest.mark.parametrize(
    ("output", "damage", "redone"),
    [
        ("top_clientes_ml", "unlink", ["model"]),
        ("base_analitica_final", "unlink", ["model"]),
        ("base_analitica_cliente", "unlink", ["scoring", "model"]),
        ("resumen_segmentos", "touch", ["model"]),
        ("base_analitica_cliente", "touch", ["scoring", "model"]),
    ],
)
def test_incomplete_and_stale_outputs_are_recomputed(
    spark, odd_bank, month, tmp_path, idle_jobs, output, damage, redone
):
    out_dir = shutil.copytree(month, tmp_path / "copy")
    getattr(out_dir / output / "_SUCCESS", damage)()
    assert run_month(spark, odd_bank, str(out_dir), SMALL_BANK_TEST_RULES) == redone


@pytest.mark.parametrize(
    ("bank", "rules"), [("sample_bank", SMALL_BANK_TEST_RULES), ("odd_bank", RULES)]
)
def test_changed_inputs_or_rules_trigger_full_rerun(
    spark, request, month, tmp_path, idle_jobs, bank, rules
):
    out_dir = shutil.copytree(month, tmp_path / "copy")
    assert run_month(spark, request.getfixturevalue(bank), str(out_dir), rules) == [
        "scoring",
        "model",
    ]


def test_scoring_overwrites_outputs_and_logs_customer_count(
    spark, sample_bank, month, tmp_path, caplog
):
    out_dir = shutil.copytree(month, tmp_path / "copy")
    with caplog.at_level("INFO", "tierwise"):
        scored_df = customer_scoring_job(spark, sample_bank, str(out_dir))
    assert f"Scored {scored_df.count()} customers" in caplog.text
    rows = read_report(out_dir / "base_analitica_cliente")
    assert (len(rows), list(rows[0])) == (scored_df.count(), list(SCORED_BASE_SCHEMA))


def test_missing_source_fails_before_any_write(spark, tmp_path):
    bank = write_bank(tmp_path / "bank")
    (tmp_path / "bank" / "invesbot.parquet").unlink()
    with pytest.raises(MissingSourceError, match="'invesbot'"):
        run_month(spark, bank, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_model_job_requires_scored_base(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="base_analitica_cliente"):
        model_written_base(spark, str(tmp_path))
