"""Scoring restricted to customers who are eligible for the app."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.frames import extend, project
from tierwise.plans.customers import with_exclusion
from tierwise.plans.cuts import LATEST_CUTOFF
from tierwise.plans.ledgers import drop_null_ids
from tierwise.plans.scoring import (
    fit_scorecard,
    materialize_score_inputs,
    build_scoring_features,
)
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources


def eligible_customer_tiers(
    spark: SparkSession,
    data_dir: str,
    cut_day: date = LATEST_CUTOFF,
    rules: Rules = RULES,
) -> DataFrame:
    """Return score, tier and amount for eligible customers, and the exclusion reason for others.

    ``cut_day`` only determines which restrictions are active; ledgers are not filtered by date.
    """
    sources = Sources(spark, data_dir)
    customers = drop_null_ids(build_scoring_features(sources))
    flagged_df = with_exclusion(customers, sources.table("restricciones"), cut_day)
    inputs = materialize_score_inputs(flagged_df, "exclusion")
    scorecard = fit_scorecard(inputs.filter("exclusion IS NULL"), rules)
    output_columns = ("score_adopcion", "segmento_prioridad", "monto_potencial_12m")
    return project(
        extend(inputs, **scorecard),
        "numero_id",
        "exclusion",
        **{
            column: f"IF(exclusion IS NULL, {column}, NULL)"
            for column in output_columns
        },
    )
