"""Tests that approximate reports stay within their documented error bounds."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.comparing import run_sql
from tierwise.definitions import load_sql_definitions
from tierwise.plans.activity import approx_active_customers, approx_balance_quantiles
from tierwise.plans.scoring import LOG_SCALED, approx_priority_tiers
from tierwise.rules import SCORE_WEIGHTS


@pytest.fixture(params=["odd_bank", "sample_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def read_valid_snapshots(bank):
    rows = run_sql(bank, load_sql_definitions()["snapshots"]).to_pylist()
    return [row for row in rows if row["day"] and row["saldo"] is not None]


def assert_within_rank_error(estimate, values, quantile):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_balance_quantiles_are_within_rank_error(spark, bank):
    balances = defaultdict(list)
    for row in read_valid_snapshots(bank):
        balances[row["ledger"], row["day"].replace(day=1)].append(row["saldo"])
    actual = approx_balance_quantiles(spark, bank).collect()
    assert len(actual) == 7 * len(balances)
    for ledger, month, percentile, row_count, estimate in actual:
        assert row_count == len(balances[ledger, month])
        assert_within_rank_error(estimate, balances[ledger, month], percentile / 100)


def test_approx_active_customers_is_within_tolerance(spark, bank):
    customer_ids = defaultdict(list)
    for row in read_valid_snapshots(bank):
        if row["saldo"] > 0 and row["numero_id"] is not None:
            for group in product([row["ledger"], "all"], [row["fecha"][:7], "all"]):
                customer_ids[group].append(row["numero_id"])
    actual = approx_active_customers(spark, bank).collect()
    assert len(actual) == len(customer_ids)
    for ledger, period, row_count, estimate in actual:
        assert row_count == len(customer_ids[ledger, period])
        assert estimate == pytest.approx(
            len(set(customer_ids[ledger, period])), rel=0.03, abs=2
        )


def test_tiers_are_exact_given_approx_quantiles(spark, bank):
    actual = approx_priority_tiers(spark, bank).toArrow().sort_by("numero_id")
    exact = run_sql(bank, load_sql_definitions()["scored_customers"]).sort_by(
        "numero_id"
    )
    assert actual["numero_id"] == exact["numero_id"]
    actual = actual.to_pandas()
    exact = exact.to_pandas()

    for name, column in LOG_SCALED.items():
        amounts, (scale,) = exact[column].clip(lower=0), actual[f"q_{name}"].unique()
        assert_within_rank_error(scale, amounts, 0.95)
        exact[f"c_{name}"] = np.minimum(1, np.log1p(amounts) / np.log1p(scale))
    scores = actual.score_adopcion.to_numpy()
    assert scores == pytest.approx(
        exact[list(SCORE_WEIGHTS)] @ list(SCORE_WEIGHTS.values())
    )

    assert_within_rank_error(actual.cut_alta[0], scores, 0.95)
    assert_within_rank_error(actual.cut_media[0], scores, 0.80)
    conditions = [scores >= actual.cut_alta, scores >= actual.cut_media]
    assert list(actual.segmento_prioridad) == list(
        np.select(conditions, ["Alta", "Media"], "Baja")
    )
