"""Recalibrate the provisional business rules against observed adoption."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import double, literal
from tierwise.functions.numeric import propensity_factor, weighted_sum
from tierwise.models.classifiers import (
    repartition_for_training,
    build_logistic_regression,
    require_both_classes,
)
from tierwise.models.preparation import class_sizes
from tierwise.operators.frames import project, summary_rows, literal_table
from tierwise.plans.adoption import (
    scores_with_adoption,
    with_adoption,
    with_net_deposits,
)
from tierwise.plans.scoring import (
    CAPACITY_TERMS,
    build_scoring_features,
    tier_customers,
)
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources


def recalibrate_score_weights(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Fit score weights to observed adoption. The weights are non-negative and sum to 1.

    They are the normalised coefficients of a logistic regression on the six score components,
    with a lower bound of 0. If all coefficients are zero, the current weights are retained.
    """
    components, old_weights = map(list, zip(*rules.scoring.weights.items()))
    scored_df = scores_with_adoption(Sources(spark, data_dir), rules)
    class_counts = class_sizes(scored_df, "adopted")
    require_both_classes(class_counts, "adopted")

    assembled_df = VectorAssembler(
        inputCols=components, outputCol="features"
    ).transform(scored_df)
    labelled_df = project(assembled_df, "numero_id", "adopted", "features")
    lower_bounds = Matrices.dense(1, len(components), [0.0] * len(components))
    estimator = build_logistic_regression("adopted", sum(class_counts), rules)
    train_df = repartition_for_training(
        labelled_df, rules.training.logistic_tasks_for(sum(class_counts))
    )
    model = estimator.setLowerBoundsOnCoefficients(lower_bounds).fit(train_df)

    coefficients = model.coefficients.toArray().clip(min=0)
    new_weights = (
        coefficients / coefficients.sum() if coefficients.any() else old_weights
    )
    model_stats = model.intercept, model.summary.objectiveHistory[-1] * sum(
        class_counts
    )
    return literal_table(
        spark,
        [
            (*row, *model_stats)
            for row in zip(components, old_weights, coefficients, new_weights)
        ],
        "component string, old_weight double, coefficient double, new_weight double,"
        " intercept double, objective double",
    )


def fit_non_negative_least_squares(
    df: DataFrame, terms: Sequence[str], target_col: str
) -> dict[str, float | None]:
    """Return the non-negative least squares (NNLS) coefficient of each term.

    A single aggregation builds the normal equations. The optimum is the unconstrained solution on
    some subset of the terms, so exhaustive search is feasible when there are few terms. All
    coefficients are None for empty input.
    """
    columns = [*terms, target_col]
    pairs = combinations_with_replacement(columns, 2)
    sums = project(df, *(f"sum({left} * {right})" for left, right in pairs)).first()
    if sums[0] is None:
        return dict.fromkeys(terms)
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = sums
    products = upper + np.triu(upper, 1).T

    # Terms differ by orders of magnitude, so scale each by its L2 norm before solving.
    norms = np.sqrt(products.diagonal()[:-1])
    norms[norms == 0] = 1
    gram = products[:-1, :-1] / np.outer(norms, norms)
    moments = products[:-1, -1] / norms

    candidates = [np.zeros(len(terms))]
    for subset_size in range(1, len(terms) + 1):
        for subset in map(list, combinations(range(len(terms)), subset_size)):
            coefs = np.zeros(len(terms))
            coefs[subset] = np.linalg.lstsq(
                gram[np.ix_(subset, subset)], moments[subset], rcond=None
            )[0]
            if (coefs >= 0).all():
                candidates.append(coefs)
    best_coefs = min(
        candidates, key=lambda coefs: coefs @ gram @ coefs - 2 * coefs @ moments
    )
    return dict(zip(terms, (best_coefs / norms).tolist()))


def recalibrate_amount_rates(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Fit capacity rates to adopters' actual investments and report RMSE before and after.

    Adopters with a capped estimate are excluded because the cap, not the rates, set their amount.
    """
    sources = Sources(spark, data_dir)
    features_df = with_net_deposits(
        with_adoption(build_scoring_features(sources), sources), sources
    )
    tiered_df = tier_customers(features_df, rules, "adopted", "captured")
    factor = propensity_factor("score_adopcion", rules.scoring.score_floor)
    old_rates = rules.scoring.rates
    adopters_df = project(
        tiered_df.filter("adopted = 1 AND monto_sin_tope <= tope"),
        "captured",
        **{term: f"{CAPACITY_TERMS[term]} * {factor}" for term in old_rates},
    )
    new_rates = fit_non_negative_least_squares(adopters_df, list(old_rates), "captured")
    old_rmse, new_rmse = (
        f"sqrt(avg(pow(captured - {weighted_sum(rates)}, 2)))"
        for rates in (old_rates, new_rates)
    )
    return summary_rows(
        adopters_df,
        (
            {
                "term": literal(term),
                "old_rate": double(old_rates[term]),
                "new_rate": double(new_rates[term]),
                "adopters": "count(*)",
                "old_rmse": old_rmse,
                "new_rmse": new_rmse,
            }
            for term in old_rates
        ),
    )
