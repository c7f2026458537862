"""Resumable monthly pipeline that runs the scoring job and then the model job.

Progress is tracked through the outputs: a job is complete once Spark has committed all of its
outputs after those of the previous job. The run settings (data directory, cutoff date, eligibility
and rules) are written first, so changing them makes every output stale and triggers a full
rerun.
"""

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import literal
from tierwise.jobs.adoption_model import (
    FINAL_BASE,
    FINAL_BASE_SCHEMA,
    MODEL_OUTPUTS,
    model_written_base,
)
from tierwise.jobs.customer_scoring import SCORING_OUTPUTS, customer_scoring_job
from tierwise.operators.frames import project
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import LEDGERS
from tierwise.sources.sinks import read_csv, read_document, write_document
from tierwise.sources.storage import is_committed, resolve_output_dir, scratch_scope

log = logging.getLogger(__name__)

SCORING_STEP, MODEL_STEP = "scoring", "model"
RUN_SETTINGS = "_parametros"

# Default cutoff date for the month-end close.
CLOSING_CUTOFF = date(2024, 10, 31)

# Cumulative outputs required for each step to be complete, in write order.
STEPS = {
    SCORING_STEP: (RUN_SETTINGS, *SCORING_OUTPUTS),
    MODEL_STEP: (RUN_SETTINGS, *SCORING_OUTPUTS, *MODEL_OUTPUTS),
}


def _save_run_settings(sources: Sources, output_dir: str, rules: Rules) -> None:
    settings = {
        "data_dir": sources.data_dir,
        "cut_day": sources.cut_day and sources.cut_day.isoformat(),
        "eligible_only": sources.eligible_only,
        "rules": asdict(rules),
    }
    path = f"{output_dir}/{RUN_SETTINGS}"
    if read_document(sources.spark, path) != settings:
        write_document(sources.spark, settings, path)


def run_folder(output_dir: str, cut_day: date | None) -> str:
    """Return the run's output directory, partitioned by cutoff date if one is given."""
    return f"{output_dir}/cut_day={cut_day}" if cut_day else output_dir


def run_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    rules: Rules = RULES,
    stop_after: str = MODEL_STEP,
    cut_day: date | None = None,
    eligible_only: bool = False,
) -> list[str]:
    """Run the scoring and model steps in order, skipping completed ones; return those executed.

    ``cut_day`` excludes later balances and writes the outputs under ``cut_day=<day>``.
    ``eligible_only`` excludes minors and blocked customers from percentiles, models and outputs.
    """
    if stop_after not in STEPS:
        raise ValueError(f"No step '{stop_after}'; the steps are {', '.join(STEPS)}")
    sources = Sources(spark, data_dir, cut_day, eligible_only).checked()
    output_dir = run_folder(output_dir, cut_day)
    _save_run_settings(sources, output_dir, rules)
    jobs = {
        SCORING_STEP: lambda: customer_scoring_job(
            spark, data_dir, output_dir, rules, cut_day, eligible_only
        ),
        MODEL_STEP: lambda: model_written_base(spark, output_dir, rules),
    }

    executed_steps = []
    for step, outputs in STEPS.items():
        if not executed_steps and is_committed(
            spark, *(f"{output_dir}/{output}" for output in outputs)
        ):
            log.info("Step '%s' is already finished in %s", step, output_dir)
        else:
            with scratch_scope(spark):
                jobs[step]()
            executed_steps.append(step)
        if step == stop_after:
            break
    return executed_steps


def read_final_base(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the 61-column final base written by a completed run."""
    return read_csv(spark, f"{output_dir}/{FINAL_BASE}", FINAL_BASE_SCHEMA)


def monthly_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Run the monthly pipeline, stopping after scoring and resuming, and return both rankings."""
    output_dir = resolve_output_dir(spark, output_dir)
    run_month(spark, data_dir, output_dir, rules, stop_after=SCORING_STEP)
    run_month(spark, data_dir, output_dir, rules)
    return project(
        read_final_base(spark, output_dir),
        "numero_id",
        "score_adopcion",
        "segmento_prioridad",
        "monto_potencial_12m",
        "target_proxy",
        "prob_ml_adopcion",
        "segmento_ml",
    )


def monthly_run_at_cut(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_day: date = CLOSING_CUTOFF,
    rules: Rules = RULES,
) -> DataFrame:
    """Write all six month-end outputs as of a balance cutoff date and return both rankings."""
    output_dir = resolve_output_dir(spark, output_dir)
    run_month(spark, data_dir, output_dir, rules, cut_day=cut_day)
    return project(
        read_final_base(spark, run_folder(output_dir, cut_day)),
        "numero_id",
        f"{literal(cut_day)} AS cut_day",
        *(
            f"{ledger.prefix}_{feature}"
            for ledger in LEDGERS
            for feature in ("n_reg", "saldo_last")
        ),
        "score_adopcion",
        "segmento_prioridad",
        "monto_potencial_12m",
        "monto_potencial_12m_conservador",
        "target_proxy",
        "prob_ml_adopcion",
        "segmento_ml",
        "monto_potencial_12m_ml",
        "monto_potencial_12m_ml_conservador",
    )
