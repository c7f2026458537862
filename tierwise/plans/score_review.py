"""Score diagnostics: thresholds, top drivers and sensitivity analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import array, double, literal, literal_at
from tierwise.functions.numeric import weighted_sum
from tierwise.operators.frames import (
    aggregate,
    extend,
    project,
    summary_rows,
    literal_table,
)
from tierwise.operators.quantiles import Quantile, exact_quantiles, with_quantiles
from tierwise.plans.scoring import (
    score_customers,
    build_scoring_features,
    tier_customers,
    tier_thresholds,
    uncapped_amount_columns,
)
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources

THRESHOLD_PERCENTILES = (70, 75, 80, 90, 95, 99)
THRESHOLD_COLUMNS = (
    "ingreso_disponible_mensual",
    "riqueza_neta",
    "estimador_ingreso",
    "inversion_saldo_last",
    "inversion_saldo_hist",
    "score_adopcion",
    "monto_sin_tope",
)
REASONS_PER_CUSTOMER = 3


def exact_quantile_thresholds(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the exact population percentiles used for scaling, tiering, capping and labelling."""
    features = build_scoring_features(Sources(spark, data_dir))
    scored = score_customers(features, rules, "inversion_saldo_hist")
    quantiles = {
        (column, percentile): Quantile(column, percentile / 100)
        for column in THRESHOLD_COLUMNS
        for percentile in THRESHOLD_PERCENTILES
    }
    values = exact_quantiles(
        extend(scored, **uncapped_amount_columns(rules)), quantiles.values()
    )
    return literal_table(
        spark,
        [
            (column, percentile, values[spec])
            for (column, percentile), spec in quantiles.items()
        ],
        "figure string, pct int, threshold double",
    )


def score_drivers(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return up to three top-contributing score components per customer, ranked within each row."""
    weights = rules.scoring.weights
    contributions = array(
        f"struct({component} * {double(weight)} AS contribution, {-position} AS precedence)"
        for position, (component, weight) in enumerate(weights.items())
    )
    top_contributions = (
        f"slice(sort_array({contributions}, false), 1, {REASONS_PER_CUSTOMER})"
    )
    ranked = project(
        score_customers(build_scoring_features(Sources(spark, data_dir)), rules),
        "numero_id",
        "score_adopcion",
        f"posexplode({top_contributions}) AS (place, part)",
    )
    return project(
        ranked.filter("part.contribution > 0"),
        "numero_id",
        driver_rank="place + 1",
        component=literal_at(weights, "-part.precedence"),
        contribution="part.contribution",
        share_of_score="part.contribution / score_adopcion",
    )


def without_component(weights: Mapping[str, float], dropped: str) -> dict[str, float]:
    """Drop one component and renormalize the remaining weights to sum to 1, unless all are 0."""
    remaining = {name: weight for name, weight in weights.items() if name != dropped}
    return {
        name: weight / (sum(remaining.values()) or 1)
        for name, weight in remaining.items()
    }


def weight_sensitivity(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count the customers who change tier when each score component is dropped in turn.

    Each scenario is a column of the same DataFrame, so all share one percentile computation.
    """
    weights = rules.scoring.weights
    scores = project(
        score_customers(build_scoring_features(Sources(spark, data_dir)), rules),
        present="score_adopcion",
        **{
            f"no_{name}": weighted_sum(without_component(weights, name))
            for name in weights
        },
    )
    thresholds = {}
    for score_col in scores.columns:
        thresholds |= tier_thresholds(score_col, rules, name=score_col)
    # Encode each tier as the number of thresholds the score meets: 0 is Baja, 2 is Alta.
    tier_ordinals = project(
        with_quantiles(scores, thresholds),
        **{c: f"int({c} >= {c}_media) + int({c} >= {c}_alta)" for c in scores.columns},
    )
    return summary_rows(
        tier_ordinals,
        (
            {
                "dropped_component": literal(dropped),
                "moved_up": f"count_if(no_{dropped} > present)",
                "moved_down": f"count_if(no_{dropped} < present)",
                "alta_customers": f"count_if(no_{dropped} = 2)",
                "alta_retained": f"avg(int(no_{dropped} = 2)) FILTER (WHERE present = 2)",
            }
            for dropped in weights
        ),
    )


def amount_cap_impact(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compare each tier's capped and uncapped total amounts to measure the impact of outliers."""
    tier_totals = aggregate(
        tier_customers(build_scoring_features(Sources(spark, data_dir)), rules),
        "segmento_prioridad",
        customers="count(*)",
        capped_customers="count_if(monto_sin_tope > tope)",
        total_uncapped="sum(monto_sin_tope)",
        total_capped="sum(monto_potencial_12m)",
        largest_uncapped="max(monto_sin_tope)",
    )
    return extend(tier_totals, share_kept="try_divide(total_capped, total_uncapped)")
