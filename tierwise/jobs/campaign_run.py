"""Monthly campaign pipeline: scores, model, top customers, waves, pilot groups and CRM changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs.adoption_model import FINAL_BASE_SCHEMA, TOP_CUSTOMERS
from tierwise.jobs.campaigns import (
    FIRST_PILOT,
    CampaignList,
    campaign_list_sync,
    publish_pilot_groups,
    publish_waves,
)
from tierwise.jobs.monthly_run import read_final_base, run_folder, run_month
from tierwise.operators.frames import project
from tierwise.operators.running import (
    SortKey,
    descending,
    running_count,
    with_running_aggregates,
)
from tierwise.plans.customers import merge_duplicate_customers, with_exclusion
from tierwise.plans.cuts import LATEST_CUTOFF
from tierwise.plans.ledgers import drop_null_ids
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.sinks import read_csv
from tierwise.sources.storage import materialize, resolve_output_dir

_RANKING_COLUMNS = (
    "score_adopcion",
    "segmento_prioridad",
    "target_proxy",
    "prob_ml_adopcion",
)


def run_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cut_day: date,
    rules: Rules = RULES,
    eligible_only: bool = False,
    pilot: str = FIRST_PILOT,
) -> DataFrame:
    """Write the monthly outputs, launch waves, pilot groups and CRM changes for a cutoff date.

    Returns one row per customer in any of these outputs, with their ranks and assignments. A
    completed monthly run with the same settings is reused.
    """
    CampaignList(spark, output_dir, eligible_only).require_rules(cut_day, rules)
    run_month(
        spark, data_dir, output_dir, rules, cut_day=cut_day, eligible_only=eligible_only
    )
    run_dir = run_folder(output_dir, cut_day)
    final_df = drop_null_ids(read_final_base(spark, run_dir))
    ranked_df = materialize(
        final_df.select(
            "numero_id", *_RANKING_COLUMNS, "monto_potencial_12m_conservador"
        )
    )

    top_df = read_csv(spark, f"{run_dir}/{TOP_CUSTOMERS}", FINAL_BASE_SCHEMA)
    top_ranks_df = with_running_aggregates(
        top_df.select("numero_id", "prob_ml_adopcion"),
        {"place": running_count()},
        order=[descending("prob_ml_adopcion"), SortKey("numero_id", nulls_last=True)],
    )
    customers_df = ranked_df.select("numero_id", *_RANKING_COLUMNS)
    for assignments_df in (
        project(top_ranks_df, "numero_id", list_rank="int(place)"),
        publish_waves(ranked_df, run_dir).select("numero_id", "wave", "launch_rank"),
        publish_pilot_groups(ranked_df, run_dir, pilot).select("numero_id", "grupo"),
    ):
        customers_df = customers_df.join(assignments_df, "numero_id", "left")
    changes_df = campaign_list_sync(
        spark, data_dir, output_dir, cut_day, rules, eligible_only
    )
    return customers_df.join(changes_df, "numero_id", "full")


def eligible_campaign_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_day: date = LATEST_CUTOFF,
    rules: Rules = RULES,
) -> DataFrame:
    """Run the campaign without minors and blocked customers, and report their exclusion reasons."""
    output_dir = resolve_output_dir(spark, output_dir)
    campaign_df = run_campaign(
        spark, data_dir, output_dir, cut_day, rules, eligible_only=True
    )
    sources = Sources(spark, data_dir)
    customers_df = drop_null_ids(merge_duplicate_customers(sources.table("clientes")))
    eligibility_df = with_exclusion(
        customers_df, sources.table("restricciones"), cut_day
    )
    return eligibility_df.select("numero_id", "exclusion").join(
        campaign_df, "numero_id", "left"
    )
