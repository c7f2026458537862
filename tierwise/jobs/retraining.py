"""Score new cutoffs with a saved model, and retrain on observed adoption."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.concurrency import run_concurrently
from tierwise.functions.literals import literal
from tierwise.functions.text import parse_snapshot_date
from tierwise.jobs.adoption_model import publish_metrics
from tierwise.models.classifiers import AdoptionModel, fit_forest, prepare_scoring_rows
from tierwise.models.comparison import PROBABILITY_COLUMNS, compare_models
from tierwise.models.features import (
    MODEL_FEATURES,
    with_clean_categories,
    with_train_test_split,
)
from tierwise.models.preparation import ModellingSet, proxy_modelling_set
from tierwise.models.ranking import with_model_tier
from tierwise.operators.frames import project
from tierwise.plans.adoption import with_adoption
from tierwise.plans.customers import (
    build_customer_features,
    join_customers_null_safe,
    with_listed_flag,
)
from tierwise.plans.cuts import LATEST_CUTOFF, month_end
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import SAVINGS_LEDGERS
from tierwise.sources.sinks import publish_table
from tierwise.sources.storage import materialize, resolve_output_dir, releases_scratch

STORED_MODELS = "modelos"
CUTOFF_PROBABILITIES = "probabilidades"
OBSERVED_METRICS = "modelo_metricas_observado"
OBSERVED_RANKING = "clientes_modelo_observado"


def _model_folder(output_dir: str, cut_day: date) -> str:
    return f"{output_dir}/{STORED_MODELS}/{cut_day}"


def _build_features(sources: Sources) -> DataFrame:
    """Return the customer ID and 17 model features, skipping the unused investment ledgers."""
    features_df = build_customer_features(sources, SAVINGS_LEDGERS)
    return with_clean_categories(
        project(features_df, "numero_id", *MODEL_FEATURES.columns)
    )


def train_and_store_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cut_day: date,
    rules: Rules = RULES,
) -> DataFrame:
    """Train the random forest and save it with its preprocessing under ``modelos/<cut_day>``.

    Returns the customers as of that cutoff with their label, split and predicted probability.
    """
    dataset = proxy_modelling_set(Sources(spark, data_dir, cut_day), rules)
    model = fit_forest(dataset, rules)
    model.save(spark, _model_folder(output_dir, cut_day))
    scored_df = model.with_probability(prepare_scoring_rows(dataset))
    return project(scored_df, "numero_id", "target_proxy", "is_test", "probability")


def score_with_stored_model(
    spark: SparkSession, data_dir: str, output_dir: str, model_dir: str, cut_day: date
) -> DataFrame:
    """Write and return a saved model's probability per customer at a cutoff, without refitting."""
    model = AdoptionModel.load(spark, model_dir)
    scored_df = model.with_probability(
        _build_features(Sources(spark, data_dir, cut_day))
    )
    path = f"{output_dir}/{CUTOFF_PROBABILITIES}/cut_day={cut_day}"
    return publish_table(project(scored_df, "numero_id", "probability"), path)


def rescore_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_day: date = LATEST_CUTOFF,
    rules: Rules = RULES,
) -> DataFrame:
    """Train and save the random forest on the previous month, then reload it to score ``cut_day``.

    Returns both months' probabilities. They can differ only where ``has_new_rows`` is true, that
    is, where a savings snapshot is dated between the two cutoffs.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    training_cutoff = month_end(cut_day, -1)
    training_scores_df = train_and_store_model(
        spark, data_dir, output_dir, training_cutoff, rules
    )
    model_dir = _model_folder(output_dir, training_cutoff)
    current_df = score_with_stored_model(
        spark, data_dir, output_dir, model_dir, cut_day
    )

    previous_df = training_scores_df.withColumnRenamed("probability", "prob_previous")
    savings_df = Sources(spark, data_dir, cut_day).snapshots(SAVINGS_LEDGERS)
    new_rows_df = savings_df.filter(
        f"{parse_snapshot_date('fecha')} > {literal(training_cutoff)}"
    )
    return project(
        with_listed_flag(
            join_customers_null_safe(previous_df, current_df),
            "has_new_rows",
            new_rows_df,
        ),
        "numero_id",
        "target_proxy",
        "is_test",
        "has_new_rows = 1 AS has_new_rows",
        "prob_previous",
        prob_current="probability",
    )


@releases_scratch
def retrain_on_observed_adoption(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Retrain both models on observed app adoption and tier all customers with the best model.

    Writes the test metrics and the rescored customers, and returns the latter. App events are used
    only for the label, so post-launch outcomes do not leak into the features.
    """
    sources = Sources(spark, data_dir)
    labelled_df = materialize(with_adoption(_build_features(sources), sources))
    split_df = with_train_test_split(labelled_df, "adopted", rules)
    comparison = compare_models(ModellingSet.of(split_df, "adopted"), rules)
    rescored_df = project(
        with_model_tier(comparison, rules),
        "numero_id",
        "adopted",
        "is_test",
        *PROBABILITY_COLUMNS.values(),
        f"{literal(comparison.winner)} AS modelo",
        "segmento_ml",
    )
    output_dir = resolve_output_dir(spark, output_dir)
    _, published_df = run_concurrently(
        spark,
        [
            lambda: publish_metrics(comparison, f"{output_dir}/{OBSERVED_METRICS}"),
            lambda: publish_table(rescored_df, f"{output_dir}/{OBSERVED_RANKING}"),
        ],
    )
    return published_df
