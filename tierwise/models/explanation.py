"""Explainability reports for business review: coefficients, importance, leakage and calibration."""

from collections import Counter
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tierwise.concurrency import run_concurrently
from tierwise.functions.literals import double, literal
from tierwise.models.classifiers import (
    AdoptionModel,
    fit_forest,
    fit_logistic,
    prepare_scoring_rows,
)
from tierwise.models.features import (
    ALL_FEATURES,
    MODEL_FEATURES,
    FeatureSet,
    model_feature_table,
    build_proxy_table,
    with_train_test_split,
)
from tierwise.models.preparation import ModellingSet, proxy_modelling_set
from tierwise.operators.frames import (
    aggregate,
    extend,
    project,
    union_with_label,
    literal_table,
)
from tierwise.operators.metrics import compute_auc
from tierwise.plans.customers import build_customer_features
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.storage import materialize

FEATURE_SETS = {"guarded": MODEL_FEATURES, "leaky": ALL_FEATURES}


def logistic_coefficients(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Fit the logistic model on all customers and return its coefficients and final objective.

    A numeric coefficient is the change in log odds per ``divisor`` units of its feature.
    """
    customers_df = extend(model_feature_table(spark, data_dir, rules), is_test="false")
    data = ModellingSet.of(customers_df, "target_proxy")
    fitted = fit_logistic(data, rules).fitted
    terms_df = data.preparation.by_term("coefficient", fitted.coefficients.toArray())
    intercept_df = literal_table(
        spark, [("intercept", "", fitted.intercept)], terms_df.schema.toDDL()
    )
    divisor_cases = (
        f"WHEN {literal(c)} THEN {double(scale)}"
        for c, scale in data.preparation.spreads.items()
    )
    return project(
        terms_df.union(intercept_df),
        "feature",
        "category_level",
        f"CASE feature {' '.join(divisor_cases)} ELSE 1 END AS divisor",
        "coefficient",
        objective=double(fitted.summary.objectiveHistory[-1] * sum(data.class_sizes)),
    )


def feature_importances(forest: AdoptionModel) -> dict[str, float]:
    """Return the forest's impurity-based feature importances in descending order.

    Importances of one-hot indicators are summed per categorical feature.
    """
    importances = Counter(dict.fromkeys(MODEL_FEATURES.columns, 0.0))
    terms_df = forest.preparation.by_term("share", forest.importances())
    importances.update(
        dict(aggregate(terms_df, "feature", share="sum(share)").collect())
    )
    return dict(importances.most_common())


def forest_feature_importance(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Fit the random forest and rank the 17 features by importance."""
    data = proxy_modelling_set(Sources(spark, data_dir), rules)
    importances = feature_importances(fit_forest(data, rules))
    running_totals = zip(importances, accumulate(importances.values()))
    return literal_table(
        spark,
        [
            (
                feature,
                rank,
                importances[feature],
                cumulative,
                feature in MODEL_FEATURES.categorical,
            )
            for rank, (feature, cumulative) in enumerate(running_totals, start=1)
        ],
        "feature string, importance_rank int, importance double, cumulative_importance double,"
        " is_category boolean",
    )


def leakage_model_comparison(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compare the forest's ROC AUC with and without the columns used to derive the proxy label."""
    features_df = build_customer_features(Sources(spark, data_dir))
    split_df = with_train_test_split(
        build_proxy_table(features_df, rules, ALL_FEATURES), "target_proxy", rules
    )

    def fit_and_score(features: FeatureSet) -> DataFrame:
        data = ModellingSet.of(split_df, "target_proxy", features)
        scored_df = fit_forest(data, rules).with_probability(
            prepare_scoring_rows(data).filter("is_test")
        )
        return project(
            scored_df,
            "target_proxy",
            "probability",
            feature_count=literal(len(features.columns)),
        )

    scored_dfs = run_concurrently(
        spark, [partial(fit_and_score, f) for f in FEATURE_SETS.values()]
    )
    predictions_df = materialize(
        union_with_label("feature_set", dict(zip(FEATURE_SETS, scored_dfs)))
    )
    group_keys = ["feature_set", "feature_count"]
    return project(
        compute_auc(predictions_df, "probability", "target_proxy", group_keys),
        *group_keys,
        "auc_roc",
    )


def calibration_bands(
    scored_df: DataFrame, label: str, class_sizes: tuple[int, int]
) -> DataFrame:
    """Compare predicted and observed positive rates in ten equal-width ``probability`` bins.

    Class balancing inflates the minority class's odds by the ratio of the class sizes.
    ``expected_rate`` corrects for this and is the value to compare with ``observed_rate``.
    """
    negatives, positives = class_sizes
    positive_weight = f"probability * {positives}"
    negative_weight = f"(1 - probability) * {negatives}"
    return aggregate(
        scored_df,
        "int(least(floor(probability * 10), 9)) + 1 AS band",
        customers="count(*)",
        mean_probability="avg(probability)",
        expected_rate=f"avg({positive_weight} / ({positive_weight} + {negative_weight}))",
        observed_rate=f"avg({label})",
    )


def forest_calibration(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Report test set calibration of the forest's probabilities, which scale the model amount."""
    data = proxy_modelling_set(Sources(spark, data_dir), rules)
    scored_df = fit_forest(data, rules).with_probability(
        prepare_scoring_rows(data).filter("is_test")
    )
    return calibration_bands(scored_df, data.label, data.class_sizes)
