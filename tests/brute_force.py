"""NumPy reference implementations used to validate the Spark metrics and models."""

import numpy as np


def roc_auc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean(np.sign(score_diffs) + 1) / 2)


def compute_metrics(labels, scores) -> dict[str, float]:
    labels, scores = np.asarray(labels), np.asarray(scores)
    top_decile = scores >= np.quantile(scores, 0.9)
    predicted_positive = scores >= 0.5
    return {
        "auc_roc": roc_auc(labels, scores),
        "auc_pr": np.mean(
            [labels[scores >= cutoff].mean() for cutoff in scores[labels == 1]]
        ),
        "precision_top10": labels[top_decile].mean(),
        "recall_top10": labels[top_decile].sum() / labels.sum(),
        "f1": 2
        * labels[predicted_positive].sum()
        / (predicted_positive.sum() + labels.sum()),
    }


def assign_expected_tiers(scores) -> list[str]:
    media, alta = np.quantile(scores, [0.80, 0.95])
    return [
        "Alta" if score >= alta else "Media" if score >= media else "Baja"
        for score in scores
    ]


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_objective(features, labels, weights, coefficients, intercept) -> float:
    log_odds = features @ coefficients + intercept
    losses = np.logaddexp(0, log_odds) - labels * log_odds
    return float(np.sum(weights * losses) + coefficients @ coefficients / 2)


def fit_logistic_newton(features, labels, weights):
    """Minimise the logistic objective with Newton's method; return coefficients and intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty_mask = np.append(np.ones(features.shape[1]), 0)
    params = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ params)
        gradient = design.T @ (weights * (probs - labels)) + penalty_mask * params
        hessian = (design.T * weights * probs * (1 - probs)) @ design + np.diag(
            penalty_mask
        )
        params -= np.linalg.solve(hessian, gradient)
    return params[:-1], params[-1]


def forest_probabilities(x_train, labels, weights, x_test, rules):
    """Train a random forest with exact Gini splits and predict probabilities for ``x_test``."""
    rng = np.random.default_rng(0)
    max_features = round(x_train.shape[1] ** 0.5)
    min_leaf_rows = rules.min_leaf_rows

    def iter_candidate_splits(rows):
        for feature in rng.choice(x_train.shape[1], max_features, replace=False):
            sorted_rows = rows[np.argsort(x_train[rows, feature])]
            values = x_train[sorted_rows, feature]
            cum_weight = np.cumsum(weights[sorted_rows])
            cum_positive = np.cumsum((weights * labels)[sorted_rows])
            splits = np.flatnonzero(np.diff(values))
            splits = splits[
                (splits + 1 >= min_leaf_rows)
                & (len(rows) - splits - 1 >= min_leaf_rows)
            ]
            if len(splits):
                purity = cum_positive[splits] ** 2 / cum_weight[splits]
                purity += (cum_positive[-1] - cum_positive[splits]) ** 2 / (
                    cum_weight[-1] - cum_weight[splits]
                )
                best_index = splits[purity.argmax()]
                yield purity.max(), feature, values[best_index : best_index + 2].mean()

    def predict(rows, depth):
        if depth == rules.max_depth or not (
            best_split := max(iter_candidate_splits(rows), default=None)
        ):
            return np.full(len(x_test), np.average(labels[rows], weights=weights[rows]))
        _, feature, threshold = best_split
        is_left = x_train[rows, feature] <= threshold
        left_probs = predict(rows[is_left], depth + 1)
        right_probs = predict(rows[~is_left], depth + 1)
        return np.where(x_test[:, feature] <= threshold, left_probs, right_probs)

    bootstrap_samples = rng.integers(len(x_train), size=(rules.trees, len(x_train)))
    return np.mean([predict(sample, 0) for sample in bootstrap_samples], axis=0)
