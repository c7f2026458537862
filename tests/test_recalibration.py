"""Check that recalibrated weights and rates are optimal under non-negativity constraints."""

from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests.banks import make_customer, write_bank
from tests.comparing import run_sql
from tierwise.definitions import load_sql_definitions
from tierwise.models.classifiers import MissingClassError
from tierwise.models.recalibration import (
    fit_non_negative_least_squares,
    recalibrate_amount_rates,
    recalibrate_score_weights,
)
from tierwise.operators.frames import literal_table


@pytest.fixture(params=["odd_bank", "sample_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def observed_customers(bank):
    return run_sql(bank, load_sql_definitions()["observed_customers"]).to_pandas()


def test_score_weights_minimize_constrained_objective(spark, bank):
    result = recalibrate_score_weights(spark, bank).toPandas()
    customers = observed_customers(bank)
    components = customers[result.component].to_numpy()
    labels = customers.adopted.to_numpy()
    feasible_objectives = []
    for free_mask in product([False, True], repeat=6):
        problem = components[:, free_mask], labels, 1
        coefficients, intercept = brute_force.fit_logistic_newton(*problem)
        if (coefficients >= 0).all():
            feasible_objectives.append(
                brute_force.logistic_objective(*problem, coefficients, intercept)
            )

    fitted = result.coefficient.to_numpy()
    objective = brute_force.logistic_objective(
        components, labels, 1, fitted, result.intercept[0]
    )
    assert list(result.objective.unique()) == pytest.approx([objective], rel=1e-9)
    assert objective == pytest.approx(min(feasible_objectives), rel=1e-5)
    assert (fitted >= 0).all()
    assert result.new_weight.to_numpy() == pytest.approx(fitted / fitted.sum())


def test_amount_rates_satisfy_kkt_conditions(spark, bank):
    result = recalibrate_amount_rates(spark, bank).toPandas()
    adopters = observed_customers(bank).query("adopted == 1 and monto_sin_tope <= tope")
    amounts = adopters[
        ["ingreso_disponible_mensual", "riqueza_neta", "inversion_saldo_last"]
    ]
    factors = 0.4 + 0.6 * adopters[["score_adopcion"]].to_numpy()
    features = amounts.clip(lower=0).to_numpy() * [12, 1, 1] * factors

    assert list(result.adopters.unique()) == [len(adopters)]
    for version in ("old", "new"):
        residuals = (
            features @ result[f"{version}_rate"].to_numpy()
            - adopters.captured.to_numpy()
        )
        assert list(result[f"{version}_rmse"].unique()) == pytest.approx(
            [np.mean(residuals**2) ** 0.5]
        )
    gradient = (
        residuals
        @ features
        / np.linalg.norm(features, axis=0)
        / np.linalg.norm(residuals)
    )
    assert (result.new_rate >= 0).all() and (gradient > -1e-9).all()
    assert gradient[result.new_rate > 0] == pytest.approx(0, abs=1e-9)


def test_negatively_correlated_and_all_zero_features_get_zero_coefficients(spark):
    rows = [(1, 1, 0, 1), (2, 0, 0, 4), (0, 1, 0, -1)]
    df = literal_table(
        spark, rows, "useful double, harmful double, void double, y double"
    )
    coefficients = fit_non_negative_least_squares(
        df, ["useful", "harmful", "void"], "y"
    )
    assert coefficients == pytest.approx({"useful": 1.8, "harmful": 0, "void": 0})


def test_no_adopters_gives_null_rates_and_fails_weight_fit(spark, tmp_path):
    bank = write_bank(
        tmp_path, clientes=[make_customer(key, income=5.0) for key in range(4)]
    )
    rates = recalibrate_amount_rates(spark, bank).collect()
    assert [row[2:] for row in rates] == [(None, 0, None, None)] * 3
    with pytest.raises(MissingClassError, match="adopted = 1"):
        recalibrate_score_weights(spark, bank)
