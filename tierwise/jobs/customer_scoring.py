"""First monthly job: build the scored customer base and its summary from the seven sources."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs.ledger_store import LedgerStore
from tierwise.models.features import with_clean_categories
from tierwise.operators.frames import project
from tierwise.plans.customers import BASE_SCHEMA, build_customer_features
from tierwise.plans.scoring import (
    build_scoring_features,
    summarise_tiers,
    tier_customers,
)
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.sinks import publish_report, read_csv, write_csv
from tierwise.sources.storage import resolve_output_dir, releases_scratch

log = logging.getLogger(__name__)

SCORED_BASE = "base_analitica_cliente"
TIER_SUMMARY = "resumen_segmentos"

# Job outputs, in write order.
SCORING_OUTPUTS = (SCORED_BASE, TIER_SUMMARY)

_USAGE_FLAGS = ("usa_invesbot", "usa_cdt_o_virtual", "usa_fiducuenta")

# The 56-column schema of the scored base.
SCORED_BASE_SCHEMA = {
    **BASE_SCHEMA,
    "score_adopcion": "double",
    "segmento_prioridad": "string",
    "monto_potencial_12m": "double",
    "monto_potencial_12m_conservador": "double",
    **dict.fromkeys(_USAGE_FLAGS, "int"),
}


def build_scored_base(
    sources: Sources, rules: Rules, aggregates_df: DataFrame | None = None
) -> DataFrame:
    """Build the customer base with scores, tiers, amounts and product usage flags."""
    features_df = build_customer_features(sources, tallies=aggregates_df)
    tiered_df = tier_customers(features_df, rules, *BASE_SCHEMA, *_USAGE_FLAGS)
    return project(tiered_df, *SCORED_BASE_SCHEMA)


def read_scored_base(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scored base CSV, converting category placeholders such as 'N/A' to null."""
    return with_clean_categories(
        read_csv(spark, f"{output_dir}/{SCORED_BASE}", SCORED_BASE_SCHEMA)
    )


def _publish_summary(tiered_df: DataFrame, output_dir: str) -> DataFrame:
    summary_df = summarise_tiers(tiered_df)
    return publish_report(
        summary_df, f"{output_dir}/{TIER_SUMMARY}", "segmento_prioridad"
    )


def _publish_base(base_df: DataFrame, output_dir: str) -> DataFrame:
    write_csv(base_df, f"{output_dir}/{SCORED_BASE}")
    _publish_summary(base_df, output_dir)
    log.info("Scored %d customers into %s", base_df.count(), output_dir)
    return base_df


def customer_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
    cut_day: date | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Score every customer, write the base and its tier summary as CSV, and return the base.

    The job fails before writing if a source or column is missing. ``cut_day`` excludes later
    balances, and ``eligible_only`` excludes minors and customers who are blocked on that date.
    """
    base_df = build_scored_base(Sources(spark, data_dir, cut_day, eligible_only), rules)
    return _publish_base(base_df, resolve_output_dir(spark, output_dir))


def score_merged_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Score every customer from the ledger aggregates that merge-delivery stores in ``output_dir``.

    The outputs match running the scoring job on all merged snapshots, but no snapshots are read,
    so the cost scales with the number of customers rather than the length of their history.
    ``data_dir`` only needs the customer master and the income estimate.
    """
    aggregates_df = LedgerStore(spark, output_dir).tallies()
    return _publish_base(
        build_scored_base(Sources(spark, data_dir), rules, aggregates_df), output_dir
    )


@releases_scratch
def base_csv_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Write the scored base as CSV and read it back as the downstream job would."""
    base_df = build_scored_base(Sources(spark, data_dir), rules)
    output_dir = resolve_output_dir(spark, output_dir)
    write_csv(base_df, f"{output_dir}/{SCORED_BASE}")
    return read_scored_base(spark, output_dir)


@releases_scratch
def tier_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Write and return the customer count, mean score and amounts per priority tier."""
    tiered_df = tier_customers(build_scoring_features(Sources(spark, data_dir)), rules)
    return _publish_summary(tiered_df, resolve_output_dir(spark, output_dir))
