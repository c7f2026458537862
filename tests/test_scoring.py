"""Test business rules on small datasets with hand-calculated expected results."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.banks import make_customer, write_bank
from tierwise.jobs.customer_scoring import build_scored_base
from tierwise.plans.customers import customer_dedup
from tierwise.plans.ledgers import ledger_features
from tierwise.plans.proxy import proxy_label
from tierwise.plans.scoring import priority_tiers
from tierwise.rules import RULES, SCORE_WEIGHTS, Rules
from tierwise.sources.catalog import Sources


def collect_by_id(df):
    return {row.numero_id: row for row in df.collect()}


def test_dedup_merges_duplicate_records_per_column(spark, tmp_path):
    customers = [
        make_customer(7, income=100.0, segment="A"),
        make_customer(7, 50.0, assets=3.0, segment="B"),
    ]
    merged = customer_dedup(spark, write_bank(tmp_path, clientes=customers)).collect()
    assert merged == [make_customer(7, income=100.0, assets=3.0, segment="B")]


def test_latest_balance_does_not_fall_back_to_older_snapshots(spark, tmp_path):
    snapshots = [
        *[(1, "2024-01-31", 10.0), (1, "2024-02-29", None)],
        *[(2, "2024-01-31", 20.0), (2, "2024-01-31", 10.0), (2, "2024-01-01", 99.0)],
        (3, None, 5.0),
    ]
    rows_by_id = collect_by_id(
        ledger_features(spark, write_bank(tmp_path, bolsillos=snapshots))
    )
    features = {
        key: (row.n_reg, row.n_meses, row.saldo_last) for key, row in rows_by_id.items()
    }
    assert features == {1: (2, 2, 0), 2: (3, 1, 20), 3: (1, 0, 5)}


def test_score_tier_and_amount_of_two_customers(spark, tmp_path):
    bank = write_bank(
        tmp_path,
        clientes=[
            make_customer(1, income=1000.0, assets=20_000.0),
            make_customer(2, income=100.0),
        ],
        fiducuenta=[
            (1, "2024-01-31", 900.0),
            (1, "2024-02-29", 400.0),
            (9, "2024-01-31", 1e9),
        ],
        invesbot=[(1, "2024-02-29", 100.0)],
    )
    rows_by_id = collect_by_id(build_scored_base(Sources(spark, bank), RULES))

    high_score = 0.28 + 0.24 + 0.18 + 0.12 * 3 / 13 + 0.08
    low_score = 0.28 * math.log(101) / math.log(1 + 955)
    high_amount = (1800 + 300 + 30) * (0.4 + 0.6 * high_score)
    low_amount = 180 * (0.4 + 0.6 * low_score)
    cap = low_amount + 0.99 * (high_amount - low_amount)
    assert [rows_by_id[key].segmento_prioridad for key in sorted(rows_by_id)] == [
        "Alta",
        "Baja",
    ]
    assert [rows_by_id[key].score_adopcion for key in (1, 2)] == pytest.approx(
        [high_score, low_score]
    )
    assert [rows_by_id[key].monto_potencial_12m for key in (1, 2)] == pytest.approx(
        [cap, low_amount]
    )
    assert rows_by_id[1].monto_potencial_12m_conservador == pytest.approx(0.3 * cap)


def count_by_tier(spark, bank, rules=RULES):
    return Counter(
        row.segmento_prioridad for row in priority_tiers(spark, bank, rules).collect()
    )


def test_tied_scores_get_higher_tier(spark, tmp_path):
    bank = write_bank(
        tmp_path, clientes=[make_customer(key, income=5.0) for key in range(20)]
    )
    assert count_by_tier(spark, bank) == {"Alta": 20}


def test_tier_sizes_match_configured_percentiles(spark, tmp_path):
    bank = write_bank(
        tmp_path, clientes=[make_customer(key, float(key)) for key in range(100)]
    )
    assert count_by_tier(spark, bank) == {"Alta": 5, "Media": 15, "Baja": 80}
    custom_rules = Rules.from_settings(
        {"scoring": {"alta_level": 0.9, "media_level": 0.5}}
    )
    assert count_by_tier(spark, bank, custom_rules) == {
        "Alta": 10,
        "Media": 40,
        "Baja": 50,
    }


@pytest.mark.parametrize(("investors", "active"), [(4, 4), (20, 6)])
def test_balance_threshold_filters_only_when_investor_share_is_high(
    spark, tmp_path, investors, active
):
    bank = write_bank(
        tmp_path,
        clientes=[make_customer(key, income=1.0) for key in range(20)],
        fiducuenta=[(key, "2024-01-31", 1.0 + key) for key in range(investors)],
    )
    assert np.sum(proxy_label(spark, bank).toArrow()["inversionista"]) == active


@pytest.mark.parametrize(
    "settings",
    [
        {"scoring": {"weights": {"c_ingreso": 1}}},
        {"scoring": {"weights": SCORE_WEIGHTS | {"c_ingreso": 0.5}}},
        {"scoring": {"rates": {"ingreso": 0.1}}},
        {"scoring": {"media_level": 0.99}},
        {"proxy": {"balance_level": 70}},
        {"tiers": {}},
    ],
)
def test_invalid_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        Rules.from_settings(settings)
