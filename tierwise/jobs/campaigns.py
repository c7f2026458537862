"""Lists for the commercial teams: launch waves, pilot groups and the CRM campaign list.

Each can be built as of a ``cut_day``. Setting ``eligible_only`` excludes minors and customers
who are blocked on that date.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.frames import extend, project
from tierwise.operators.quantiles import Groups
from tierwise.operators.running import (
    descending,
    running_count,
    running_sum,
    with_running_aggregates,
)
from tierwise.operators.selection import with_stratified_sample_flag
from tierwise.plans.cuts import LATEST_CUTOFF, CutScores, monthly_cutoffs
from tierwise.plans.ledgers import drop_null_ids
from tierwise.plans.scoring import build_scoring_features, tier_customers
from tierwise.rules import RULES, TIERS, MixedRulesError, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.schemas import CONTROL, TREATED
from tierwise.sources.sinks import (
    publish_table,
    read_document,
    read_table,
    write_document,
)
from tierwise.sources.storage import resolve_output_dir, releases_scratch

LAUNCH_WAVES = "olas_activacion"
PILOT_GROUPS = "asignacion_piloto"
CAMPAIGN_LIST = "lista_campana"
CRM_CHANGES = "cambios_crm"
ELIGIBLE_CAMPAIGN = "campana_elegibles"

FIRST_PILOT = "launch"

_LIST_SCHEMA = {"numero_id": "bigint", "segmento_prioridad": "string"}
_CHANGES_SCHEMA = {
    "numero_id": "bigint",
    "old_tier": "string",
    "new_tier": "string",
    "sync_action": "string",
}


def _score_contactable_customers(sources: Sources, rules: Rules) -> DataFrame:
    """Score all customers, then drop those with a null ID, who cannot be contacted."""
    return drop_null_ids(tier_customers(build_scoring_features(sources), rules))


def publish_waves(tiered_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one launch list per tier and return each customer's ranks and the cumulative amount.

    Tiers are ordered by score, so each wave is a contiguous range of the launch order. The rank
    within a wave is therefore the overall rank minus the number of customers in earlier waves.
    """
    customers_df = project(
        tiered_df,
        "numero_id",
        "score_adopcion",
        wave="CASE segmento_prioridad WHEN 'Alta' THEN 1 WHEN 'Media' THEN 2 ELSE 3 END",
        amount="monto_potencial_12m_conservador",
    )
    aggregates = {
        "launch_rank": running_count(),
        "first_wave": running_sum("int(wave = 1)"),
        "first_two_waves": running_sum("int(wave <= 2)"),
        "cumulative_conservative": running_sum("amount"),
    }
    wave_offset = (
        "CASE wave WHEN 1 THEN 0 WHEN 2 THEN first_wave ELSE first_two_waves END"
    )
    waves_df = project(
        with_running_aggregates(
            customers_df, aggregates, order=[descending("score_adopcion"), "numero_id"]
        ),
        "numero_id",
        "wave",
        "launch_rank",
        f"launch_rank - {wave_offset} AS wave_rank",
        "cumulative_conservative",
    )
    return publish_table(waves_df, f"{output_dir}/{LAUNCH_WAVES}", partition_by="wave")


def publish_pilot_groups(
    tiered_df: DataFrame, output_dir: str, pilot: str
) -> DataFrame:
    """Write and return a random 50/50 treatment and control split, stratified by tier.

    The pilot name is the seed, so the split is reproducible and independent of other pilots.
    """
    strata = Groups("segmento_prioridad", TIERS)
    assignments_df = project(
        with_stratified_sample_flag(
            tiered_df, "is_treated", 0.5, "numero_id", strata, seed=pilot
        ),
        "numero_id",
        "score_adopcion",
        "segmento_prioridad",
        grupo=f"IF(is_treated, '{TREATED}', '{CONTROL}')",
    )
    return publish_table(assignments_df, f"{output_dir}/{PILOT_GROUPS}")


@releases_scratch
def activation_waves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
    cut_day: date | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Order the customers for the phased launch: Alta, then Media, then Baja."""
    customers_df = _score_contactable_customers(
        Sources(spark, data_dir, cut_day, eligible_only), rules
    )
    return publish_waves(customers_df, resolve_output_dir(spark, output_dir))


@releases_scratch
def pilot_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
    pilot: str = FIRST_PILOT,
    cut_day: date | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Assign the customers to the two groups of an A/B pilot, stratified by tier."""
    customers_df = _score_contactable_customers(
        Sources(spark, data_dir, cut_day, eligible_only), rules
    )
    return publish_pilot_groups(
        customers_df, resolve_output_dir(spark, output_dir), pilot
    )


class CampaignList:
    """The Alta and Media customers synced to the CRM, with a change set for each cutoff."""

    def __init__(
        self, spark: SparkSession, output_dir: str, eligible_only: bool = False
    ) -> None:
        output_dir = (
            f"{output_dir}/{ELIGIBLE_CAMPAIGN}" if eligible_only else output_dir
        )
        self.table = KeyedTable(
            spark, f"{output_dir}/{CAMPAIGN_LIST}", _LIST_SCHEMA, ["numero_id"]
        )
        self._changes_dir = f"{output_dir}/{CRM_CHANGES}"

    def cuts(self) -> list[date]:
        """Return the cutoff dates already applied to the list, in order."""
        return [date.fromisoformat(label) for label in self.table.labels()]

    def changes(self, cut_day: date) -> DataFrame:
        """Read a cutoff's change set: the sync action for each customer on the old or new list."""
        return read_table(
            self.table.spark, f"{self._changes_dir}/{cut_day}", _CHANGES_SCHEMA
        )

    def require_rules(self, cut_day: date, rules: Rules) -> None:
        """Raise if the cutoff was already synced with different rules; a sync is irreversible."""
        saved_rules = read_document(
            self.table.spark, f"{self._changes_dir}/{cut_day}/_reglas"
        )
        if self.table.has(cut_day.isoformat()) and saved_rules != asdict(rules):
            raise MixedRulesError(
                f"The CRM already has the cut of {cut_day} under other rules"
            )

    def bring_to(
        self, cut_day: date, scored_df: DataFrame, rules: Rules = RULES
    ) -> None:
        """Write the CRM change set for a later cutoff, partitioned by action, then apply it."""
        if any(cutoff >= cut_day for cutoff in self.cuts()):
            raise ValueError(
                f"The campaign list is already at or past the cut of {cut_day}"
            )
        campaign_df = drop_null_ids(scored_df).filter(
            "segmento_prioridad IN ('Alta', 'Media')"
        )
        old_df = project(self.table.read(), "numero_id", old_tier="segmento_prioridad")
        new_df = project(campaign_df, "numero_id", new_tier="segmento_prioridad")
        changes_df = extend(
            old_df.join(new_df, "numero_id", "full"),
            sync_action="""CASE WHEN old_tier IS NULL THEN 'insert'
                                WHEN new_tier IS NULL THEN 'delete'
                                WHEN old_tier != new_tier THEN 'update' ELSE 'keep' END""",
        )
        publish_table(
            changes_df, f"{self._changes_dir}/{cut_day}", partition_by="sync_action"
        )
        write_document(
            self.table.spark, asdict(rules), f"{self._changes_dir}/{cut_day}/_reglas"
        )
        self.apply(cut_day)

    def apply(self, cut_day: date) -> bool:
        """Apply a cutoff's saved change set to the list. This operation is idempotent."""
        changes_df = self.changes(cut_day).filter("sync_action != 'keep'")
        updates_df = extend(changes_df, segmento_prioridad="new_tier")
        return self.table.upsert(
            cut_day.isoformat(), updates_df, delete_where="sync_action = 'delete'"
        )


@releases_scratch
def campaign_list_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_day: date = LATEST_CUTOFF,
    rules: Rules = RULES,
    eligible_only: bool = False,
) -> DataFrame:
    """Sync the stored campaign list to a cutoff date and return the change set.

    If no list exists yet, it is first initialised from the previous month. ``eligible_only`` uses
    a separate list, from which customers are deleted when they become blocked.
    """
    campaign = CampaignList(spark, resolve_output_dir(spark, output_dir), eligible_only)
    campaign.require_rules(cut_day, rules)
    applied_cutoffs = campaign.cuts()
    if cut_day not in applied_cutoffs:
        pending_cutoffs = [cut_day] if applied_cutoffs else monthly_cutoffs(cut_day, 2)
        if eligible_only:
            cutoff_sources = (
                Sources(spark, data_dir, cutoff, eligible_only)
                for cutoff in pending_cutoffs
            )
            scored_dfs = (
                _score_contactable_customers(sources, rules)
                for sources in cutoff_sources
            )
        else:
            scored_dfs = map(
                CutScores.of(Sources(spark, data_dir), pending_cutoffs, rules).at,
                pending_cutoffs,
            )
        for cutoff, scored_df in zip(pending_cutoffs, scored_dfs):
            campaign.bring_to(cutoff, scored_df, rules)
    return campaign.changes(cut_day)
