"""Second monthly job: compute model probabilities, tiers and top customers from the scored base."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.jobs.customer_scoring import (
    SCORED_BASE_SCHEMA,
    read_scored_base,
    build_scored_base,
)
from tierwise.models.comparison import Comparison, compare_models
from tierwise.models.preparation import proxy_modelling_set
from tierwise.models.ranking import (
    build_combined_rankings,
    compare_on_proxy,
    summarise_model_tiers,
    with_model_amount,
    with_model_tier,
)
from tierwise.operators.frames import extend, project
from tierwise.operators.selection import top_n_rows
from tierwise.plans.customers import INVESTMENT_TOTALS
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.sinks import publish_report, write_csv
from tierwise.sources.storage import materialize, resolve_output_dir, releases_scratch

log = logging.getLogger(__name__)

FINAL_BASE = "base_analitica_final"
MODEL_METRICS = "modelo_metricas"
MODEL_TIER_SUMMARY = "resumen_segmentos_ml"
TOP_CUSTOMERS = "top_clientes_ml"

# Job outputs, in write order.
MODEL_OUTPUTS = (FINAL_BASE, MODEL_METRICS, MODEL_TIER_SUMMARY, TOP_CUSTOMERS)

# The 61-column schema shared by the final base and the top customers report.
FINAL_BASE_SCHEMA = {
    **SCORED_BASE_SCHEMA,
    "target_proxy": "int",
    "prob_ml_adopcion": "double",
    "segmento_ml": "string",
    "monto_potencial_12m_ml": "double",
    "monto_potencial_12m_ml_conservador": "double",
}


def _build_final_base(base_df: DataFrame, rules: Rules) -> tuple[DataFrame, Comparison]:
    comparison = compare_on_proxy(
        extend(base_df, **INVESTMENT_TOTALS), rules, *base_df.columns
    )
    ranked_df = with_model_amount(with_model_tier(comparison, rules), rules)
    return project(ranked_df, *FINAL_BASE_SCHEMA), comparison


def publish_metrics(comparison: Comparison, path: str) -> DataFrame:
    """Write and return both models' test metrics, sorted by descending ROC AUC."""
    log.info(
        "Best model: %s, %s", comparison.winner, comparison.metrics[comparison.winner]
    )
    return publish_report(comparison.metrics_table(), path, F.desc("auc_roc"), "modelo")


def _publish_summary(ranked_df: DataFrame, output_dir: str) -> DataFrame:
    summary_df = summarise_model_tiers(ranked_df)
    return publish_report(
        summary_df, f"{output_dir}/{MODEL_TIER_SUMMARY}", "segmento_ml"
    )


def _publish_top_customers(
    final_df: DataFrame, output_dir: str, rules: Rules
) -> DataFrame:
    top_df = top_n_rows(
        final_df, "prob_ml_adopcion", "numero_id", rules.training.top_customers
    )
    sort_order = F.desc("prob_ml_adopcion"), F.asc_nulls_last("numero_id")
    return publish_report(top_df, f"{output_dir}/{TOP_CUSTOMERS}", *sort_order)


def _train_and_publish(base_df: DataFrame, output_dir: str, rules: Rules) -> DataFrame:
    final_df, comparison = _build_final_base(base_df, rules)
    write_csv(final_df, f"{output_dir}/{FINAL_BASE}")
    publish_metrics(comparison, f"{output_dir}/{MODEL_METRICS}")
    _publish_summary(final_df, output_dir)
    _publish_top_customers(final_df, output_dir, rules)
    return final_df


def model_written_base(
    spark: SparkSession, output_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Run the model job on the scored base in ``output_dir`` and return the final base.

    The CSV is parsed only once. The job fails if it is missing or incomplete.
    """
    return _train_and_publish(
        materialize(read_scored_base(spark, output_dir)), output_dir, rules
    )


def adoption_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Run the model job directly on the sources, write its outputs and return the final base."""
    base_df = build_scored_base(Sources(spark, data_dir), rules)
    return _train_and_publish(base_df, resolve_output_dir(spark, output_dir), rules)


@releases_scratch
def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Write and return the five test metrics for the logistic regression and random forest."""
    dataset = proxy_modelling_set(Sources(spark, data_dir), rules)
    comparison = compare_models(dataset, rules, score_everyone=False)
    return publish_metrics(
        comparison, f"{resolve_output_dir(spark, output_dir)}/{MODEL_METRICS}"
    )


@releases_scratch
def ml_tier_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Write and return customer count, mean probability and conservative amount per model tier."""
    ranked_df = build_combined_rankings(Sources(spark, data_dir), rules)
    return _publish_summary(ranked_df, resolve_output_dir(spark, output_dir))


@releases_scratch
def top_customers_by_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
    cut_day: date | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Write and return the campaign's top customers by adoption probability."""
    sources = Sources(spark, data_dir, cut_day, eligible_only)
    final_df, _ = _build_final_base(build_scored_base(sources, rules), rules)
    return _publish_top_customers(
        final_df, resolve_output_dir(spark, output_dir), rules
    )
