"""Rank a retail bank's customers for a new investment app.

Each command is a library function, and its options are that function's parameters.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tierwise.jobs import (
    adoption_model,
    campaign_run,
    campaigns,
    customer_scoring,
    dashboard,
    ledger_intake,
    ledger_store,
    live_tables,
    monthly_run,
    retraining,
    score_history,
    sqlite_import,
)
from tierwise.models import (
    classifiers,
    explanation,
    features,
    pilot_cohort,
    preparation,
    ranking,
    recalibration,
)
from tierwise.plans import (
    activity,
    adoption,
    audits,
    customers,
    cuts,
    eligibility,
    ledgers,
    portfolio,
    proxy,
    score_review,
    scoring,
)
from tierwise.rules import MixedRulesError, Rules
from tierwise.session import start_session
from tierwise.sources.catalog import (
    MissingSourceError,
    SourceSchemaError,
    find_data_dir,
)
from tierwise.sources.sinks import publish_table
from tierwise.sources.storage import scratch_scope

# Commands that write their own outputs.
JOBS = (
    monthly_run.run_month,
    campaign_run.run_campaign,
    customer_scoring.customer_scoring_job,
    customer_scoring.score_merged_deliveries,
    customer_scoring.tier_summary,
    adoption_model.model_written_base,
    adoption_model.adoption_model_job,
    adoption_model.model_comparison,
    adoption_model.ml_tier_summary,
    adoption_model.top_customers_by_model,
    retraining.rescore_with_saved_model,
    retraining.train_and_store_model,
    retraining.score_with_stored_model,
    retraining.retrain_on_observed_adoption,
    score_history.scores_as_of_cut,
    score_history.monthly_tier_backfill,
    campaigns.activation_waves,
    campaigns.pilot_assignment,
    campaigns.campaign_list_sync,
    dashboard.dashboard_cube,
    ledger_intake.ledger_validation,
    ledger_store.merge_delivery,
    live_tables.follow_feeds,
    sqlite_import.import_sqlite,
)

# Commands whose result is written as the Parquet table <output>/<function name>.
REPORTS = (
    audits.register_sources,
    audits.source_quality_profile,
    audits.source_reconciliation,
    audits.customer_record_conflicts,
    ledgers.ledger_features,
    ledgers.product_balance_sums,
    ledgers.latest_balance,
    activity.monthly_ledger_totals,
    activity.activity_streaks,
    activity.approx_balance_quantiles,
    activity.approx_active_customers,
    customers.customer_dedup,
    customers.customer_capacity,
    customers.investment_position,
    customers.integrated_customer_base,
    scoring.adoption_score,
    scoring.priority_tiers,
    scoring.approx_priority_tiers,
    scoring.potential_amount,
    eligibility.eligible_customer_tiers,
    score_review.exact_quantile_thresholds,
    score_review.score_drivers,
    score_review.weight_sensitivity,
    score_review.amount_cap_impact,
    cuts.tier_migration,
    cuts.score_stability_by_cut,
    portfolio.portfolio_profile,
    portfolio.tier_profile,
    portfolio.segment_tier_concentration,
    portfolio.top_customers_per_segment,
    proxy.proxy_label,
    proxy.proxy_class_balance,
    features.model_feature_table,
    features.stratified_split,
    features.feature_leakage_screen,
    pilot_cohort.impute_missing_values,
    pilot_cohort.scale_numeric_features,
    pilot_cohort.one_hot_categories,
    preparation.prepared_feature_vectors,
    classifiers.logistic_adoption_model,
    classifiers.forest_adoption_model,
    explanation.logistic_coefficients,
    explanation.forest_feature_importance,
    explanation.leakage_model_comparison,
    explanation.forest_calibration,
    ranking.heuristic_ml_tier_agreement,
    adoption.score_auc_roc,
    adoption.score_average_precision,
    adoption.score_cut_metrics,
    adoption.score_gains_by_decile,
    adoption.proxy_vs_observed_adoption,
    adoption.product_holding_mix,
    adoption.adoption_kpis_by_tier,
    adoption.captured_by_cohort,
    adoption.pilot_uplift_by_tier,
    recalibration.recalibrate_score_weights,
    recalibration.recalibrate_amount_rates,
)

_INPUT_ERRORS = (
    MissingSourceError,
    SourceSchemaError,
    MixedRulesError,
    classifiers.MissingClassError,
)


def _rules_file(path: str) -> Rules:
    try:
        return Rules.from_settings(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Maps each function parameter to its CLI flag and argparse settings, for commands that accept it.
_OPTIONS = {
    "data_dir": (
        "--data",
        {"nargs": "+", "help": "input folders; the first that exists is used"},
    ),
    "output_dir": ("--output", {"help": "folder to write to"}),
    "rules": (
        "--rules",
        {"type": _rules_file, "help": "JSON file of changed business rules"},
    ),
    "cut_day": (
        "--cut-day",
        {"type": date.fromisoformat, "help": "balance cut, as yyyy-MM-dd"},
    ),
    "eligible_only": (
        "--eligible-only",
        {
            "action": "store_true",
            "help": "leave out minors and those blocked on the cut day",
        },
    ),
    "stop_after": (
        "--stop-after",
        {"choices": list(monthly_run.STEPS), "help": "last step"},
    ),
    "model_dir": ("--model", {"help": "folder of a stored model"}),
    "pilot": ("--pilot", {"help": "name of the pilot, which seeds the draw"}),
    "delivery": (
        "--delivery",
        {"help": "name by which a repeated delivery is recognised"},
    ),
    "table": (
        "--table",
        {"choices": list(live_tables.LIVE_TABLES), "help": "table to keep"},
    ),
    "every": (
        "--every",
        {"help": "keep running at this interval, such as '5 minutes'"},
    ),
}


def _add_command(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    for name, (flag, settings) in _OPTIONS.items():
        if name == "output_dir" or name in parameters:
            required = (
                name == "output_dir"
                or parameters[name].default is inspect.Parameter.empty
            )
            parser.add_argument(flag, dest=name, required=required, **settings)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.set_defaults(function=function, local=None)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job and report."""
    parser = argparse.ArgumentParser(prog="tierwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*JOBS, *REPORTS):
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        _add_command(subparser, function)
    return parser


def _run(spark: SparkSession, function: Callable, **kwargs) -> None:
    if "data_dir" in kwargs:
        kwargs["data_dir"] = find_data_dir(spark, kwargs["data_dir"])
    with scratch_scope(spark):
        if function in JOBS:
            function(spark, **kwargs)
        else:
            path = f"{kwargs.pop('output_dir')}/{function.__name__}"
            publish_table(function(spark, **kwargs), path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with an error message and non-zero status on invalid input."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    if "eligible_only" in args and "cut_day" not in args:
        parser.error(
            "--eligible-only needs the --cut-day on which eligibility is judged"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierwise").setLevel(logging.INFO)
    spark = start_session(args.pop("local"))
    try:
        _run(spark, **args)
    except _INPUT_ERRORS as error:
        raise SystemExit(f"tierwise: {error}") from error
