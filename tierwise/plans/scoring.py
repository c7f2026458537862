"""Adoption scores, priority tiers and 12-month potential amounts.

Every rule compares a customer with population percentiles. The few input columns are materialized
to a scratch table once. One percentile computation then finds the scaling bounds, and a second the
tier thresholds and the cap. The rules themselves are row-wise arithmetic and need no shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import double
from tierwise.functions.numeric import (
    clip_upper,
    log_scale,
    propensity_factor,
    positive_part,
    clip_to_unit_interval,
    weighted_sum,
)
from tierwise.operators.frames import aggregate, extend, project
from tierwise.operators.quantiles import (
    Quantile,
    estimated_quantile_columns,
    quantile_columns,
)
from tierwise.plans.customers import build_customer_features
from tierwise.rules import RULES, SCORE_WEIGHTS, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import INVESTMENT_LEDGERS
from tierwise.sources.storage import materialize

# Computes a DataFrame's percentiles as column expressions: exact, approximate, or exact per group.
Percentiles = Callable[[DataFrame, Mapping[str, Quantile]], dict[str, str]]

SCORE_INPUTS = (
    "ingreso_disponible_mensual",
    "riqueza_neta",
    "estimador_ingreso",
    "inversion_saldo_last",
    "inversion_meses",
    "tiene_productos_inversion",
)

# Log-scaled score inputs: component c_<name> saturates at 1 when the amount reaches q_<name>.
LOG_SCALED = {
    "ingreso": "ingreso_disponible_mensual",
    "riqueza": "riqueza_neta",
    "saldo": "inversion_saldo_last",
    "estimador": "estimador_ingreso",
}

# Terms of a customer's investment capacity, each weighted by its amount rate.
CAPACITY_TERMS = {
    "ingreso": "ingreso_disponible_mensual * 12",
    "riqueza": "riqueza_neta",
    "saldo": positive_part("inversion_saldo_last"),
}


def build_scoring_features(sources: Sources) -> DataFrame:
    """Build the customer features needed for scoring, without reading the savings ledgers."""
    return build_customer_features(sources, INVESTMENT_LEDGERS)


def materialize_score_inputs(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the customer ID, score inputs and ``extra_cols`` to a scratch table."""
    return materialize(
        project(features, *dict.fromkeys(["numero_id", *extra_cols, *SCORE_INPUTS]))
    )


def score_columns(
    inputs: DataFrame, rules: Rules, percentile_fn: Percentiles = quantile_columns
) -> dict[str, str]:
    """Return expressions for the fitted bounds ``q_*``, components ``c_*`` and adoption score."""
    scale_quantiles = {
        f"q_{name}": Quantile(positive_part(amount), rules.scoring.scale_level)
        for name, amount in LOG_SCALED.items()
    }
    return {
        **percentile_fn(inputs, scale_quantiles),
        **{
            f"c_{name}": log_scale(amount, f"q_{name}")
            for name, amount in LOG_SCALED.items()
        },
        "c_meses": clip_to_unit_interval(
            f"inversion_meses / {double(rules.scoring.full_months)}"
        ),
        "c_producto": "double(tiene_productos_inversion)",
        "score_adopcion": clip_to_unit_interval(weighted_sum(rules.scoring.weights)),
    }


def tier_thresholds(
    score_col: str, rules: Rules, name: str = "cut"
) -> dict[str, Quantile]:
    """Return the quantiles ``<name>_alta`` and ``<name>_media`` at which the upper tiers start."""
    return {
        f"{name}_alta": Quantile(score_col, rules.scoring.alta_level),
        f"{name}_media": Quantile(score_col, rules.scoring.media_level),
    }


def assign_tier(score_col: str, name: str = "cut") -> str:
    """Return a tier expression using :func:`tier_thresholds` columns as inclusive lower bounds."""
    return f"""CASE WHEN {score_col} >= {name}_alta THEN 'Alta'
                    WHEN {score_col} >= {name}_media THEN 'Media' ELSE 'Baja' END"""


def uncapped_amount_columns(rules: Rules) -> dict[str, str]:
    """Return capacity expressions: ``monto_base`` and propensity-adjusted ``monto_sin_tope``."""
    term_rates = {
        CAPACITY_TERMS[term]: rate for term, rate in rules.scoring.rates.items()
    }
    return {
        "monto_base": weighted_sum(term_rates),
        "monto_sin_tope": f"monto_base * {propensity_factor('score_adopcion', rules.scoring.score_floor)}",
    }


def conservative_amount(amount: str, rules: Rules) -> str:
    """Return an expression that scales an amount to its conservative planning estimate."""
    return f"{amount} * {double(rules.scoring.conservative_share)}"


def fit_scorecard(
    inputs: DataFrame, rules: Rules, percentile_fn: Percentiles = quantile_columns
) -> dict[str, str]:
    """Fit percentiles on ``inputs`` and return all score, tier and 12-month amount expressions."""
    exprs = score_columns(inputs, rules, percentile_fn) | uncapped_amount_columns(rules)
    cap = {"tope": Quantile("monto_sin_tope", rules.scoring.cap_level)}
    return {
        **exprs,
        **percentile_fn(
            extend(inputs, **exprs), tier_thresholds("score_adopcion", rules) | cap
        ),
        "segmento_prioridad": assign_tier("score_adopcion"),
        "monto_potencial_12m": clip_upper("monto_sin_tope", "tope"),
        "monto_potencial_12m_conservador": conservative_amount(
            "monto_potencial_12m", rules
        ),
    }


def score_customers(features: DataFrame, rules: Rules, *extra_cols: str) -> DataFrame:
    """Compute each customer's score and its components, passing through ``extra_cols``."""
    inputs = materialize_score_inputs(features, *extra_cols)
    return extend(inputs, **score_columns(inputs, rules))


def tier_customers(features: DataFrame, rules: Rules, *extra_cols: str) -> DataFrame:
    """Compute each customer's score, tier and amount, passing through ``extra_cols``."""
    inputs = materialize_score_inputs(features, *extra_cols)
    return extend(inputs, **fit_scorecard(inputs, rules))


def summarise_tiers(tiered: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate by priority tier. The null-ID customer counts in every metric but ``clientes``."""
    return aggregate(
        tiered,
        *group_cols,
        "segmento_prioridad",
        clientes="count(numero_id)",
        score_promedio="avg(score_adopcion)",
        monto_total="sum(monto_potencial_12m)",
        monto_conservador_total="sum(monto_potencial_12m_conservador)",
    )


def adoption_score(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each customer's 0-1 adoption score and its six components."""
    scored = score_customers(build_scoring_features(Sources(spark, data_dir)), rules)
    return project(scored, "numero_id", *SCORE_WEIGHTS, "score_adopcion")


def priority_tiers(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each customer's priority tier and the two exact score thresholds."""
    tiered = tier_customers(build_scoring_features(Sources(spark, data_dir)), rules)
    return project(
        tiered,
        "numero_id",
        "score_adopcion",
        "segmento_prioridad",
        "cut_alta",
        "cut_media",
    )


def potential_amount(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each customer's base, uncapped, capped and conservative 12-month potential amounts."""
    return project(
        tier_customers(build_scoring_features(Sources(spark, data_dir)), rules),
        "numero_id",
        "monto_base",
        "monto_sin_tope",
        "monto_potencial_12m",
        "monto_potencial_12m_conservador",
    )


def approx_priority_tiers(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute scores and tiers from approximate percentiles, in two passes at any data size."""
    inputs = materialize_score_inputs(build_scoring_features(Sources(spark, data_dir)))
    scored = extend(inputs, **score_columns(inputs, rules, estimated_quantile_columns))
    return project(
        extend(
            scored,
            **estimated_quantile_columns(
                scored, tier_thresholds("score_adopcion", rules)
            ),
        ),
        "numero_id",
        "score_adopcion",
        f"{assign_tier('score_adopcion')} AS segmento_prioridad",
        *(f"q_{name}" for name in LOG_SCALED),
        "cut_alta",
        "cut_media",
    )
