"""Score history table, partitioned by balance cutoff date.

Each partition is committed independently, so writing one never affects another, and an interrupted
backfill keeps its completed partitions. Each partition records the rules used to score it, which
prevents the history from mixing cutoffs that are not comparable.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierwise.concurrency import run_concurrently
from tierwise.operators.frames import project
from tierwise.plans.cuts import (
    HISTORY_CUTOFFS,
    LATEST_CUTOFF,
    CutScores,
    monthly_cutoffs,
)
from tierwise.plans.scoring import (
    build_scoring_features,
    summarise_tiers,
    tier_customers,
)
from tierwise.rules import RULES, MixedRulesError, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import to_ddl
from tierwise.sources.sinks import publish_table, read_document, write_document
from tierwise.sources.storage import (
    finished_children,
    resolve_output_dir,
    releases_scratch,
    scratch_scope,
)

log = logging.getLogger(__name__)

SCORE_HISTORY = "historial_scores"
RULES_METADATA = "_reglas"
HISTORY_SCHEMA = {
    "numero_id": "bigint",
    "inversion_saldo_last": "double",
    "inversion_meses": "bigint",
    "score_adopcion": "double",
    "segmento_prioridad": "string",
    "monto_potencial_12m": "double",
    "monto_potencial_12m_conservador": "double",
}

# Default cutoff to rebuild: the end of the third quarter.
QUARTER_CUTOFF = date(2024, 9, 30)


def _cutoff_partition_path(output_dir: str, cut_day: date) -> str:
    return f"{output_dir}/{SCORE_HISTORY}/cut_day={cut_day}"


def _publish_cutoff(
    scored_df: DataFrame, output_dir: str, cut_day: date, rules: Rules
) -> DataFrame:
    partition_path = _cutoff_partition_path(output_dir, cut_day)
    published_df = publish_table(project(scored_df, *HISTORY_SCHEMA), partition_path)
    write_document(
        scored_df.sparkSession, asdict(rules), f"{partition_path}/{RULES_METADATA}"
    )
    return published_df


def list_completed_cutoffs(spark: SparkSession, output_dir: str) -> list[date]:
    """Return the cutoff dates whose partitions are fully written."""
    partitions = finished_children(spark, f"{output_dir}/{SCORE_HISTORY}")
    return [
        date.fromisoformat(partition.removeprefix("cut_day="))
        for partition in partitions
    ]


def _find_reusable_cutoffs(
    spark: SparkSession, output_dir: str, rules: Rules, replaceable: Collection[date]
) -> set[date]:
    """Return the completed cutoffs scored with ``rules``.

    Raises ``MixedRulesError`` if a cutoff scored with different rules is not in ``replaceable``.
    """
    rules_by_day = {
        day: read_document(
            spark, f"{_cutoff_partition_path(output_dir, day)}/{RULES_METADATA}"
        )
        for day in list_completed_cutoffs(spark, output_dir)
    }
    mismatched = [
        day for day, saved in rules_by_day.items() if saved not in (None, asdict(rules))
    ]
    if conflicts := [str(day) for day in mismatched if day not in replaceable]:
        raise MixedRulesError(
            f"The cuts of {', '.join(conflicts)} were scored under other rules;"
            " backfill them too, or choose another output folder"
        )
    return {day for day, saved in rules_by_day.items() if saved == asdict(rules)}


def read_history(
    spark: SparkSession, output_dir: str, cut_days: Sequence[date]
) -> DataFrame:
    """Read the partitions for the given cutoffs, including the ``cut_day`` partition column."""
    reader = spark.read.schema(to_ddl(HISTORY_SCHEMA | {"cut_day": "date"}))
    reader = reader.option("basePath", f"{output_dir}/{SCORE_HISTORY}")
    return reader.parquet(
        *(_cutoff_partition_path(output_dir, day) for day in cut_days)
    )


def backfill(
    sources: Sources,
    output_dir: str,
    cut_days: Sequence[date],
    redo: Collection[date] = (),
    rules: Rules = RULES,
) -> list[date]:
    """Write cutoffs that are missing, scored with other rules or in ``redo``; return the dates."""
    reusable_days = _find_reusable_cutoffs(
        sources.spark, output_dir, rules, cut_days
    ) - set(redo)
    pending_days = sorted(set(cut_days) - reusable_days)
    log.info(
        "Scoring %d of %d cuts into %s", len(pending_days), len(cut_days), output_dir
    )
    if not pending_days:
        return []

    def write_partition(scores: CutScores, day: date) -> None:
        _publish_cutoff(scores.at(day), output_dir, day, rules)

    with scratch_scope(sources.spark):
        scores = CutScores.of(sources, pending_days, rules)
        run_concurrently(
            sources.spark,
            [partial(write_partition, scores, day) for day in pending_days],
        )
    return pending_days


@releases_scratch
def scores_as_of_cut(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_day: date = QUARTER_CUTOFF,
    rules: Rules = RULES,
) -> DataFrame:
    """Write and return scores, tiers and amounts as of a cutoff, overwriting only its partition."""
    output_dir = resolve_output_dir(spark, output_dir)
    _find_reusable_cutoffs(spark, output_dir, rules, replaceable=[cut_day])
    tiered_df = tier_customers(
        build_scoring_features(Sources(spark, data_dir, cut_day)), rules
    )
    published_df = _publish_cutoff(tiered_df, output_dir, cut_day, rules)
    return published_df.drop("monto_potencial_12m_conservador")


def monthly_tier_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_day: date = LATEST_CUTOFF,
    rules: Rules = RULES,
) -> DataFrame:
    """Backfill the year of history ending at the cutoff, and summarise the tiers per cutoff."""
    output_dir = resolve_output_dir(spark, output_dir)
    cut_days = monthly_cutoffs(cut_day, HISTORY_CUTOFFS)
    backfill(Sources(spark, data_dir), output_dir, cut_days, rules=rules)
    history_df = read_history(spark, output_dir, cut_days)
    return summarise_tiers(history_df, "cut_day").drop("monto_conservador_total")
