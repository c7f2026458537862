"""Rank customers by the best classifier's probability and compare with the heuristic score."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import literal
from tierwise.functions.numeric import propensity_factor, sum_or_zero
from tierwise.models.comparison import PROBABILITY_COLUMNS, Comparison, compare_models
from tierwise.models.features import (
    MODEL_FEATURES,
    with_clean_categories,
    with_train_test_split,
)
from tierwise.models.preparation import ModellingSet
from tierwise.operators.frames import aggregate, extend, project, summary_rows
from tierwise.operators.quantiles import quantile_columns
from tierwise.plans.customers import build_customer_features
from tierwise.plans.proxy import PROXY_INPUTS, with_proxy_label
from tierwise.plans.scoring import (
    conservative_amount,
    tier_customers,
    tier_thresholds,
    assign_tier,
)
from tierwise.rules import RULES, TIERS, Rules
from tierwise.sources.catalog import Sources


def compare_on_proxy(
    customers_df: DataFrame, rules: Rules, *extra_cols: str
) -> Comparison:
    """Add the proxy label to materialized customers and compare both classifiers on it."""
    columns = dict.fromkeys(
        ["numero_id", *extra_cols, *MODEL_FEATURES.columns, "target_proxy"]
    )
    labelled_df = with_clean_categories(
        project(with_proxy_label(customers_df, rules), *columns)
    )
    split_df = with_train_test_split(labelled_df, "target_proxy", rules)
    return compare_models(ModellingSet.of(split_df, "target_proxy"), rules)


def with_model_tier(comparison: Comparison, rules: Rules) -> DataFrame:
    """Append the best model's probability ``prob_ml_adopcion`` and tier ``segmento_ml``."""
    probability_col = PROBABILITY_COLUMNS[comparison.winner]
    return extend(
        comparison.customers,
        **quantile_columns(
            comparison.customers, tier_thresholds(probability_col, rules, "ml_cut")
        ),
        prob_ml_adopcion=probability_col,
        segmento_ml=assign_tier(probability_col, "ml_cut"),
    )


def with_model_amount(ranked_df: DataFrame, rules: Rules) -> DataFrame:
    """Append the capped 12-month amount scaled by propensity, and its conservative estimate."""
    factor = propensity_factor("prob_ml_adopcion", rules.scoring.probability_floor)
    return extend(
        ranked_df,
        monto_potencial_12m_ml=f"monto_potencial_12m * {factor}",
        monto_potencial_12m_ml_conservador=conservative_amount(
            "monto_potencial_12m_ml", rules
        ),
    )


def build_combined_rankings(sources: Sources, rules: Rules) -> DataFrame:
    """Return heuristic and model tiers and amounts per customer, omitting unused base columns."""
    features_df = build_customer_features(sources)
    tiered_df = tier_customers(
        features_df, rules, *MODEL_FEATURES.columns, *PROXY_INPUTS
    )
    comparison = compare_on_proxy(
        tiered_df, rules, "segmento_prioridad", "monto_potencial_12m"
    )
    return with_model_amount(with_model_tier(comparison, rules), rules)


def summarise_model_tiers(ranked_df: DataFrame) -> DataFrame:
    """Summarise each model tier. The null-ID customer counts in all aggregates but ``clientes``."""
    return aggregate(
        ranked_df,
        "segmento_ml",
        clientes="count(numero_id)",
        prob_promedio="avg(prob_ml_adopcion)",
        monto_conservador_total="sum(monto_potencial_12m_ml_conservador)",
    )


def crosstab_tiers(ranked_df: DataFrame) -> DataFrame:
    """Return customer counts and amounts for all nine heuristic/model tier pairs, even if empty."""
    tier_pairs_df = aggregate(
        ranked_df,
        "segmento_prioridad AS heuristic",
        "segmento_ml AS model",
        members="count(*)",
        amount="sum(monto_potencial_12m)",
    )

    def build_cell(heuristic: str, model: str) -> dict[str, str]:
        in_tier = f"heuristic = {literal(heuristic)}"
        in_pair = f"{in_tier} AND model = {literal(model)}"
        return {
            "segmento_prioridad": literal(heuristic),
            "segmento_ml": literal(model),
            "customers": sum_or_zero("members", where=in_pair),
            "monto_total": sum_or_zero("amount", where=in_pair),
            "tier_customers": sum_or_zero("members", where=in_tier),
            "tier_monto_total": sum_or_zero("amount", where=in_tier),
        }

    return summary_rows(
        tier_pairs_df,
        (build_cell(heuristic, model) for heuristic in TIERS for model in TIERS),
    )


def heuristic_ml_tier_agreement(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Report agreement between heuristic and model tiers by customer count and potential amount."""
    return crosstab_tiers(build_combined_rankings(Sources(spark, data_dir), rules))
