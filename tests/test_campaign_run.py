"""Test that runs with a cutoff date or eligibility filter match runs on pre-filtered tables."""

from datetime import date

import pytest

from tests.banks import SMALL_BANK_TEST_RULES, make_edge_case_tables, write_bank
from tests.comparing import assert_same_rows, assert_same_table, get_file_mtimes
from tierwise.jobs.adoption_model import adoption_model_job
from tierwise.jobs.campaign_run import eligible_campaign_run
from tierwise.jobs.campaigns import activation_waves, pilot_assignment
from tierwise.jobs.monthly_run import monthly_run_at_cut, run_month
from tierwise.plans.scoring import priority_tiers
from tierwise.rules import RULES, MixedRulesError
from tierwise.sources.schemas import LEDGERS

OCTOBER = date(2024, 10, 31)
DECEMBER = date(2024, 12, 31)
JANUARY = date(2025, 1, 31)

# A synthetic high-net-worth investor who is blocked from mid-January onward.
NEWLY_BLOCKED_ID = 77
TABLES = make_edge_case_tables()
TABLES["clientes"].append(
    (NEWLY_BLOCKED_ID, "35-49", "F", "selecto", "propia", 9e9, 0.0, 9e9, 0.0)
)
TABLES["invesbot"].append((NEWLY_BLOCKED_ID, "2024-06-30", 9e9))
TABLES["restricciones"].append((NEWLY_BLOCKED_ID, "embargo", date(2025, 1, 15), None))


def is_on_or_before(date_str, cut_day):
    try:
        return date.fromisoformat(date_str[:10]) <= cut_day
    except (TypeError, ValueError):
        return False


def expected_exclusions(cut_day):
    ages = {}
    for numero_id, age, *_ in TABLES["clientes"]:
        ages[numero_id] = max(ages.get(numero_id, ""), age or "")
    restrictions = TABLES["restricciones"]
    blocked_ids = {
        key
        for key, _, start, end, *_ in restrictions
        if (start or cut_day) <= cut_day <= (end or cut_day)
    }
    return {
        numero_id: (
            "age"
            if age == "00-17"
            else "restriction" if numero_id in blocked_ids else None
        )
        for numero_id, age in ages.items()
        if numero_id is not None
    }


def write_filtered_bank(folder, cut_day, eligible_only):
    tables = dict(TABLES)
    for ledger in LEDGERS:
        tables[ledger.table] = [
            row for row in TABLES[ledger.table] if is_on_or_before(row[1], cut_day)
        ]
    if eligible_only:
        eligible_ids = {
            numero_id
            for numero_id, reason in expected_exclusions(cut_day).items()
            if reason is None
        }
        tables["clientes"] = [
            row for row in TABLES["clientes"] if row[0] in eligible_ids
        ]
    return write_bank(folder, **tables)


@pytest.fixture(scope="module")
def bank(tmp_path_factory):
    return write_bank(tmp_path_factory.mktemp("bank"), **TABLES)


@pytest.fixture(scope="module")
def eligible_bank(tmp_path_factory):
    return write_filtered_bank(
        tmp_path_factory.mktemp("eligible"), JANUARY, eligible_only=True
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("campaign")


@pytest.fixture(scope="module")
def campaign(spark, bank, folder):
    return eligible_campaign_run(
        spark, bank, str(folder), rules=SMALL_BANK_TEST_RULES
    ).collect()


def select_columns(rows, *columns):
    return [[row[column] for column in columns] for row in rows]


def test_monthly_run_ignores_rows_after_cutoff(spark, bank, folder, campaign, tmp_path):
    january_mtimes = get_file_mtimes(folder / f"cut_day={JANUARY}")
    monthly_df = monthly_run_at_cut(
        spark, bank, str(folder), rules=SMALL_BANK_TEST_RULES
    )
    assert monthly_df.select("cut_day").distinct().collect() == [(OCTOBER,)]
    assert len(list(folder.glob(f"cut_day={OCTOBER}/[!_]*/_SUCCESS"))) == 6
    assert get_file_mtimes(folder / f"cut_day={JANUARY}") == january_mtimes

    october_bank = write_filtered_bank(tmp_path, OCTOBER, eligible_only=False)
    expected_df = adoption_model_job(spark, october_bank, rules=SMALL_BANK_TEST_RULES)
    actual_df = monthly_df.drop("cut_day")
    assert_same_table(
        actual_df.toArrow(), expected_df.select(actual_df.columns).toArrow()
    )


def test_excluded_customers_have_reason_and_null_campaign_columns(campaign):
    assert_same_rows(
        select_columns(campaign, "numero_id", "exclusion"),
        expected_exclusions(JANUARY).items(),
    )
    assert {row[2:10] for row in campaign if row.exclusion} == {(None,) * 8}


def test_excluded_customers_do_not_affect_percentiles_model_or_lists(
    spark, eligible_bank, campaign
):
    eligible_rows = [row for row in campaign if row.exclusion is None]
    model_rows = adoption_model_job(
        spark, eligible_bank, rules=SMALL_BANK_TEST_RULES
    ).collect()
    for expected_rows, columns in [
        (
            model_rows,
            [
                "score_adopcion",
                "segmento_prioridad",
                "target_proxy",
                "prob_ml_adopcion",
            ],
        ),
        (activation_waves(spark, eligible_bank).collect(), ["wave", "launch_rank"]),
        (pilot_assignment(spark, eligible_bank).collect(), ["grupo"]),
    ]:
        assert_same_rows(
            *(
                select_columns(rows, "numero_id", *columns)
                for rows in (eligible_rows, expected_rows)
            )
        )
    eligible_rows.sort(key=lambda row: (-row.prob_ml_adopcion, row.numero_id))
    assert [row.list_rank for row in eligible_rows] == [
        *range(1, 26),
        *[None] * (len(eligible_rows) - 25),
    ]


def test_standalone_wave_and_pilot_jobs_exclude_ineligible_customers(
    spark, bank, eligible_bank
):
    for job in (activation_waves, pilot_assignment):
        actual_df = job(spark, bank, cut_day=JANUARY, eligible_only=True)
        assert_same_table(actual_df.toArrow(), job(spark, eligible_bank).toArrow())


def test_crm_sync_deletes_newly_blocked_customer(spark, campaign, tmp_path):
    december_df = priority_tiers(
        spark, write_filtered_bank(tmp_path, DECEMBER, eligible_only=True)
    )
    previous_tiers = {
        key: tier for key, _, tier, *_ in december_df.collect() if tier != "Baja"
    }
    assert {
        row.numero_id: row.old_tier for row in campaign if row.old_tier
    } == previous_tiers
    assert all(
        (row.new_tier or "Baja") == (row.segmento_prioridad or "Baja")
        for row in campaign
    )
    (blocked_row,) = (row for row in campaign if row.numero_id == NEWLY_BLOCKED_ID)
    assert (blocked_row.exclusion, blocked_row.sync_action) == ("restriction", "delete")


def test_restart_does_not_reuse_outputs_from_different_settings(
    spark, bank, folder, campaign
):
    def run_through_scoring(eligible_only):
        settings = {
            "stop_after": "scoring",
            "cut_day": JANUARY,
            "eligible_only": eligible_only,
        }
        return run_month(spark, bank, str(folder), SMALL_BANK_TEST_RULES, **settings)

    with pytest.raises(MixedRulesError, match=str(JANUARY)):
        eligible_campaign_run(spark, bank, str(folder), rules=RULES)
    assert [run_through_scoring(setting) for setting in (True, False, True)] == [
        [],
        ["scoring"],
        ["scoring"],
    ]


def test_eligible_only_requires_cut_day(spark, bank, tmp_path):
    with pytest.raises(ValueError, match="cut day"):
        run_month(spark, bank, str(tmp_path), eligible_only=True)
