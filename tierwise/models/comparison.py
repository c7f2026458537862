"""Train both classifiers on the same split and select the better one on the test set."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tierwise.concurrency import run_concurrently
from tierwise.functions.literals import double, literal
from tierwise.models.classifiers import (
    FOREST,
    LOGISTIC,
    AdoptionModel,
    fit_forest,
    fit_logistic,
    prepare_scoring_rows,
    prepare_training_rows,
)
from tierwise.models.preparation import ModellingSet
from tierwise.operators.frames import aggregate, literal_table, explode_records
from tierwise.operators.metrics import (
    DECISION_THRESHOLD,
    TOP_DECILE_LEVEL,
    compute_auc,
    classification_metrics,
)
from tierwise.operators.quantiles import Groups, Quantile, with_quantiles
from tierwise.rules import Rules
from tierwise.sources.storage import materialize

PROBABILITY_COLUMNS = {LOGISTIC: "prob_logistic", FOREST: "prob_forest"}
METRICS = ("auc_roc", "auc_pr", "precision_top10", "recall_top10", "f1")

# Metric values by model name. An AUC is None if the test set lacks a class that it requires.
Metrics = dict[str, dict[str, float | None]]


@dataclass(frozen=True)
class Comparison:
    """Both fitted classifiers and their evaluation results.

    Attributes:
        models: the fitted models by name.
        customers: the scored rows of the modelling set, with ``prob_logistic`` and ``prob_forest``.
        metrics: each model's test set metrics.
    """

    models: Mapping[str, AdoptionModel]
    customers: DataFrame
    metrics: Metrics

    @property
    def winner(self) -> str:
        """Name of the model with the highest ROC AUC, or the simpler one if tied or undefined."""
        return max(self.metrics, key=lambda name: self.metrics[name]["auc_roc"] or 0)

    def metrics_table(self) -> DataFrame:
        """Return one row per model with ``modelo`` and its five metrics."""
        rows = [
            (name, *model_metrics.values())
            for name, model_metrics in self.metrics.items()
        ]
        schema = ", ".join(
            ["modelo string", *(f"{metric} double" for metric in METRICS)]
        )
        return literal_table(self.customers.sparkSession, rows, schema)


def compare_models(
    data: ModellingSet, rules: Rules, score_everyone: bool = True
) -> Comparison:
    """Fit both classifiers concurrently, score all rows or only the test set once, and evaluate."""
    train_df = prepare_training_rows(data, rules)
    fit_jobs = [
        partial(fit, data, rules, train_df) for fit in (fit_logistic, fit_forest)
    ]
    models = {
        model.name: model for model in run_concurrently(train_df.sparkSession, fit_jobs)
    }
    features_df = prepare_scoring_rows(data)
    scored_df = features_df if score_everyone else features_df.filter("is_test")
    for name, model in models.items():
        scored_df = model.with_probability(scored_df, PROBABILITY_COLUMNS[name])
    customers_df = materialize(scored_df.drop("features", "sample_weight"))
    metrics = measure_models(
        customers_df.filter("is_test"), PROBABILITY_COLUMNS, data.label
    )
    return Comparison(models, customers_df, metrics)


def measure_models(
    test_df: DataFrame, score_cols: Mapping[str, str], label: str
) -> Metrics:
    """Compute each model's metrics. ``score_cols`` maps model names to probability columns."""
    predictions_df = explode_records(
        test_df,
        (
            {"modelo": literal(name), "probability": column}
            for name, column in score_cols.items()
        ),
        keep=[label],
    )

    def collect_auc_metrics() -> dict[str, dict]:
        auc_df = compute_auc(predictions_df, "probability", label, by=["modelo"])
        return {row.modelo: row.asDict() for row in auc_df.collect()}

    def collect_threshold_metrics() -> dict[str, dict]:
        quantiles = {"top_bar": Quantile("probability", TOP_DECILE_LEVEL)}
        top_decile = classification_metrics("probability >= top_bar", label)
        metrics_df = aggregate(
            with_quantiles(
                predictions_df, quantiles, within=Groups("modelo", list(score_cols))
            ),
            "modelo",
            precision_top10=top_decile["cut_precision"],
            recall_top10=top_decile["cut_recall"],
            f1=classification_metrics(
                f"probability >= {double(DECISION_THRESHOLD)}", label
            )["f1"],
        )
        return {row.modelo: row.asDict() for row in metrics_df.collect()}

    auc_metrics, threshold_metrics = run_concurrently(
        test_df.sparkSession, [collect_auc_metrics, collect_threshold_metrics]
    )
    merged = {
        name: auc_metrics.get(name, {}) | threshold_metrics.get(name, {})
        for name in score_cols
    }
    return {
        name: {metric: merged[name].get(metric) for metric in METRICS}
        for name in score_cols
    }
