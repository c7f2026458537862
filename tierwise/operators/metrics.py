"""Exact evaluation metrics for binary classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierwise.functions.numeric import ratio_or_zero, sum_or_zero
from tierwise.operators.frames import aggregate
from tierwise.operators.running import descending, running_sum, with_running_aggregates

# Scores are converted to predictions using either a fixed threshold or the top decile.
DECISION_THRESHOLD = 0.5
TOP_DECILE_LEVEL = 0.90


def compute_auc(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``auc_roc`` and ``auc_pr`` per group, without binning.

    Tied scores share a threshold and get half credit in ``auc_roc``. ``auc_pr`` is average
    precision: the sum of each recall increment times the precision at that threshold. A metric
    is null if a class it requires is absent.
    """
    score_counts_df = aggregate(
        df,
        *by,
        score_col,
        hits=f"count_if({label_col} = 1)",
        misses=f"count_if({label_col} = 0)",
    )
    cumulative_df = with_running_aggregates(
        score_counts_df,
        {
            "hits_so_far": running_sum("hits"),
            "rows_so_far": running_sum("hits + misses"),
        },
        order=[descending(score_col)],
        by=by,
        keys_from=df,
    )
    concordant_pairs = "sum(misses * (hits_so_far - hits / 2))"
    return aggregate(
        cumulative_df,
        *by,
        positives=sum_or_zero("hits"),
        negatives=sum_or_zero("misses"),
        auc_roc=f"try_divide({concordant_pairs}, double(sum(hits)) * sum(misses))",
        auc_pr="try_divide(sum(hits * (hits_so_far / rows_so_far)), sum(hits))",
    )


def classification_metrics(prediction: str, label_col: str) -> dict[str, str]:
    """Build aggregates for a boolean prediction's confusion matrix, precision, recall and F1."""
    tp = f"count_if(({prediction}) AND {label_col} = 1)"
    fp = f"count_if(({prediction}) AND {label_col} = 0)"
    fn = f"count_if(NOT ({prediction}) AND {label_col} = 1)"
    tn = f"count_if(NOT ({prediction}) AND {label_col} = 0)"
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "cut_precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "cut_recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
