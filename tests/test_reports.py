"""Test reports on small datasets with hand-calculated expected results.

A customer with the highest income and no other score components scores 0.28, so a monthly income
of 1,000 gives a potential amount of 1,800 * (0.4 + 0.6 * 0.28) = 1,022.40. A customer whose
components are all zero scores 0.
"""

import math
from datetime import date, datetime

from tests.banks import make_customer, write_bank
from tests.comparing import assert_same_rows
from tierwise.jobs.dashboard import dashboard_cube
from tierwise.plans.activity import activity_streaks, monthly_ledger_totals
from tierwise.plans.adoption import captured_by_cohort, pilot_uplift_by_tier
from tierwise.plans.audits import customer_record_conflicts
from tierwise.plans.cuts import score_stability_by_cut, tier_migration
from tierwise.plans.eligibility import eligible_customer_tiers
from tierwise.plans.score_review import weight_sensitivity

AMOUNT = 1022.4
TWO_EARNERS = [
    make_customer(1, 1000.0, segment="A"),
    make_customer(2, 1000.0, segment=None),
    make_customer(3),
]


def test_monthly_totals_report_entries_exits_and_closing_balances(spark, tmp_path):
    january = [
        (1, "2024-01-10", 99.0),
        (1, "2024-01-31", 5.0),
        (1, "2024-01-31 08:00", 7.0),
    ]
    other_rows = [
        (2, "2024-01-31", 1.0),
        (2, "2024-02-01", 50.0),
        (2, "2024-02-29", None),
    ]
    other_rows += [
        (3, "2024-02-29", 4.0),
        (1, "2024-04-30", 2.0),
        (None, "2024-04-30", 9.0),
    ]
    result_df = monthly_ledger_totals(
        spark, write_bank(tmp_path, invesbot=january + other_rows)
    )
    expected = [(1, 2, 2, 0, 8.0), (2, 2, 1, 1, 4.0), (4, 1, 1, 0, 2.0)]
    assert_same_rows(
        result_df.collect(),
        [("invesbot", date(2024, month, 1), *rest) for month, *rest in expected],
    )


def test_streaks_span_ledgers_and_year_boundaries(spark, tmp_path):
    bank = write_bank(
        tmp_path,
        fiducuenta=[
            (1, day) for day in ("2023-11-30", "2024-01-15", "2024-02-30", "2024-03-31")
        ],
        invesbot=[(1, "2023-12-31"), (1, "2024-01-31")],
    )
    assert activity_streaks(spark, bank).collect() == [
        (1, date(2023, 11, 1), date(2024, 3, 1), 4, 2, 3, 1)
    ]


def test_conflicts_distinguish_duplicates_nulls_and_mixed_records(spark, tmp_path):
    customers = [
        make_customer(1),
        make_customer(2),
        make_customer(2),
        make_customer(3),
        make_customer(3, income=None),
    ]
    customers += [
        make_customer(4, 1.0, segment="B"),
        make_customer(4, 2.0, segment="A"),
        make_customer(None),
    ] * 2
    result_df = customer_record_conflicts(
        spark, write_bank(tmp_path, clientes=customers)
    )
    conflict_row = (4, 4, 2, "desc_segmento,ingresos_mensuales", True)
    assert_same_rows(
        result_df.collect(), [(2, 2, 1, "", False), (3, 2, 2, "", False), conflict_row]
    )


def test_ineligible_customers_do_not_affect_score_normalization(spark, tmp_path):
    minor = (4, "00-17", "F", "A", "propia", 9e9)
    restrictions = [
        (5, "x", None, date(2025, 1, 31)),
        (4, "x"),
        (1, "x", date(2025, 2, 1)),
    ]
    customers = [*TWO_EARNERS, minor, make_customer(5, 9e9), make_customer(None, 9e9)]
    bank = write_bank(tmp_path, clientes=customers, restricciones=restrictions * 2)
    expected = [(1, None, 0.28, "Alta", AMOUNT), (2, None, 0.28, "Alta", AMOUNT)]
    expected += [(3, None, 0.0, "Baja", 0.0)]
    expected += [(4, "age", *[None] * 3), (5, "restriction", *[None] * 3)]
    assert_same_rows(eligible_customer_tiers(spark, bank).collect(), expected)


def test_uplift_deduplicates_customers_and_excludes_group_overlap(spark, tmp_path):
    treatment_ids = [1, 1, 2, 3, 4, 7, 99]
    control_ids = [5, 6, 7]
    contacts = [(key, "tratamiento") for key in treatment_ids] + [
        (key, "control") for key in control_ids
    ]
    bank = write_bank(
        tmp_path,
        clientes=[make_customer(key) for key in range(8)],
        piloto=[
            (contact_id, key, None, group)
            for contact_id, (key, group) in enumerate(contacts)
        ],
        app_eventos=[(key, key, None, "afiliacion") for key in (1, 2, 3, 5, 7)],
    )
    standard_error = math.sqrt(0.75 * 0.25 / 4 + 0.5 * 0.5 / 2)
    result_df = pilot_uplift_by_tier(spark, bank)
    assert_same_rows(result_df.collect(), [("Alta", 4, 3, 2, 1, 0.25, standard_error)])


def test_tiers_are_sensitive_only_to_weights_that_affect_ranking(spark, tmp_path):
    bank = write_bank(
        tmp_path,
        clientes=[make_customer(1, income=1000.0), make_customer(2, assets=1000.0)],
    )
    neutral_components = (
        "c_riqueza",
        "c_saldo",
        "c_meses",
        "c_estimador",
        "c_producto",
    )
    expected = [
        ("c_ingreso", 1, 1, 1, 0.0),
        *((name, 0, 0, 1, 1.0) for name in neutral_components),
    ]
    assert_same_rows(weight_sensitivity(spark, bank).collect(), expected)


def write_autumn_investor_bank(data_dir):
    """Write test data in which customer 2 invests in October and outscores customer 1.

    From October, customer 2 scores 0.18 + 0.08 + 0.12 * 3 / 13.
    """
    snapshot = [(2, "2024-10-31", 1000.0)]
    ledgers = dict.fromkeys(("fiducuenta", "inv_virtual_cdt", "invesbot"), snapshot)
    return write_bank(
        data_dir, clientes=[make_customer(1, 1000.0), make_customer(2)], **ledgers
    )


def test_new_investor_swaps_tiers_with_income_only_customer(spark, tmp_path):
    investor_amount = 0.06 * 3000 * (0.4 + 0.6 * (0.26 + 0.12 * 3 / 13))
    new_cap = investor_amount + 0.99 * (AMOUNT - investor_amount)
    downgrade = ("Alta", "Baja", 1, 1.0, 0.99 * AMOUNT, new_cap)
    upgrade = ("Baja", "Alta", 1, 1.0, 0.0, investor_amount)
    assert_same_rows(
        tier_migration(spark, write_autumn_investor_bank(tmp_path)).collect(),
        [downgrade, upgrade],
    )


def test_stability_index_increases_when_customer_changes_score_bin(spark, tmp_path):
    # The lowest bin's share goes from 3/14 to 1/14 and the third bin's from 3/14 to 5/14.
    psi = 2 / 14 * (math.log(3) + math.log(5 / 3))
    mean_before = 0.28 / 2
    mean_after = (0.28 + 0.26 + 0.12 * 3 / 13) / 2
    expected = [(mean_before, None, 0.0), *[(mean_before, 0.0, 0.0)] * 8]
    expected += [(mean_after, psi, psi), *[(mean_after, 0.0, psi)] * 3]
    actual = sorted(
        score_stability_by_cut(spark, write_autumn_investor_bank(tmp_path)).collect()
    )
    assert_same_rows(
        [(month, *row[1:]) for month, row in enumerate(actual)],
        [(month, 2, *row) for month, row in enumerate(expected)],
    )


def test_cohort_sums_net_deposits_since_sign_up(spark, tmp_path):
    events = [(1, 2, "aporte", 999.0), (1, 3, "afiliacion"), (2, 3, "afiliacion")]
    events += [(1, 3, "aporte", 100.0), (1, 5, "retiro", 30.0), (2, 5, "aporte", 50.0)]
    events += [(1, 5, "afiliacion"), (99, 3, "afiliacion")]
    rows = [
        (event_id, key, datetime(2025, month, 9), *rest)
        for event_id, (key, month, *rest) in enumerate(events)
    ]
    bank = write_bank(tmp_path, clientes=TWO_EARNERS, app_eventos=rows * 2)
    march = date(2025, 3, 1)
    estimate = 2 * 0.3 * AMOUNT
    assert_same_rows(
        captured_by_cohort(spark, bank).collect(),
        [
            (march, 0, 2, estimate, 1, 100.0, 100.0, 100 / estimate),
            (march, 2, 2, estimate, 2, 20.0, 120.0, 120 / estimate),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(spark, tmp_path):
    cube = dashboard_cube(spark, write_bank(tmp_path, clientes=TWO_EARNERS)).collect()
    assert (
        len({row.grouped_by for row in cube}) == 16 and len(cube) == 8 * 3 + 4 * 2 + 4
    )
    expected = [
        ("total", None, None, 3, 0.56 / 3, 2 * AMOUNT),
        ("segmento_prioridad", "Alta", None, 2, 0.28, 2 * AMOUNT),
        ("segmento_prioridad", "Baja", None, 1, 0.0, 0.0),
        ("desc_segmento", None, "A", 1, 0.28, AMOUNT),
        ("desc_segmento", None, None, 1, 0.28, AMOUNT),
        ("desc_segmento", None, "clásico", 1, 0.0, 0.0),
    ]
    grouping_sets = {row[0] for row in expected}
    assert_same_rows(
        [row[:3] + row[5:8] for row in cube if row.grouped_by in grouping_sets],
        expected,
    )
