"""A second-order factorization machine (Rendle, 2010) on sparse binary term features.

Each term has a linear weight and a latent vector. A row's logit is the sum of its terms' weights
and the pairwise dot products of their vectors, computed in time linear in the number of terms.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MINI_BATCH_SIZE = 128


class ParameterScales(NamedTuple):
    """Per-term scales for weights and factors. A smaller scale means stronger regularization."""

    weights: np.ndarray
    factors: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with AdaGrad on the summed log loss.

    Attributes:
        weight_l1: L1 penalty on the linear weights.
        factor_l2: candidate L2 penalties on the factors. If there are several, the best is selected
            on a 20% validation split and the model is then refitted on all examples.
    """

    factors: int = 8
    steps: int = 600
    weight_rate: float = 2.0
    factor_rate: float = 0.5
    weight_l1: float = 0.1
    factor_l2: tuple[float, ...] = (10.0, 0.3)
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, plus a linear weight and a latent factor vector per term."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, terms: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict a probability for each row, given distinct (row, term) index pairs."""
        return self.evaluated(rows, terms, num_rows)[0]

    def evaluated(
        self, rows: np.ndarray, terms: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and the sum of its factor vectors."""
        factor_sums = _sum_by_group(rows, self.factors.take(terms, axis=0), num_rows)
        # The square of the sum counts each pair twice, and each term once with itself.
        adjusted_weights = self.weights - np.square(self.factors).sum(axis=1) / 2
        log_odds = self.bias + np.bincount(rows, adjusted_weights[terms], num_rows)
        log_odds = log_odds + np.square(factor_sums).sum(axis=1) / 2
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums


def fit_factorization_machine(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    scales: ParameterScales,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model to binary labels. Each example is an array of distinct term indices."""
    shuffled_idx = np.random.default_rng(config.seed).permutation(len(examples))
    val_idx, train_idx = np.split(shuffled_idx, [len(shuffled_idx) // 5])

    def compute_validation_loss(l2_penalty: float) -> float:
        model = _run_adagrad(
            [examples[i] for i in train_idx],
            labels[train_idx],
            scales,
            config,
            l2_penalty,
        )
        predicted = model.probabilities(
            *_to_coo_indices(examples, val_idx), len(val_idx)
        )
        return -np.log(np.where(labels[val_idx], predicted, 1 - predicted) + 1e-9).sum()

    l2_penalty = (
        min(config.factor_l2, key=compute_validation_loss)
        if len(val_idx)
        else config.factor_l2[0]
    )
    return _run_adagrad(examples, labels, scales, config, l2_penalty)


def _to_coo_indices(
    examples: Sequence[np.ndarray], indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows = [examples[i] for i in indices]
    return np.repeat(np.arange(len(rows)), list(map(len, rows))), np.concatenate(rows)


def _run_adagrad(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    scales: ParameterScales,
    config: TrainingConfig,
    l2_penalty: float,
) -> FactorizationMachine:
    rng = np.random.default_rng(config.seed)
    num_terms = len(scales.weights)
    factor_scales = scales.factors[:, None]
    bias = np.array(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
    weights, factors = np.zeros(num_terms), rng.normal(
        0, 0.01, (num_terms, config.factors)
    )
    parameters = bias, weights, factors
    learning_rates = config.weight_rate, config.weight_rate, config.factor_rate
    grad_sq_sums = [np.full_like(parameter, 1e-6) for parameter in parameters]

    def build_model() -> FactorizationMachine:
        return FactorizationMachine(
            float(bias), weights * scales.weights, factors * factor_scales
        )

    for _ in range(config.steps if num_terms else 0):
        batch_idx = rng.integers(len(examples), size=MINI_BATCH_SIZE)
        model, (rows, terms) = build_model(), _to_coo_indices(examples, batch_idx)
        predicted, factor_sums = model.evaluated(rows, terms, len(batch_idx))
        errors = (predicted - labels[batch_idx]) / len(batch_idx)

        term_errors = np.bincount(terms, errors[rows], num_terms)
        factor_grad = _sum_by_group(
            terms, (errors[:, None] * factor_sums).take(rows, axis=0), num_terms
        )
        factor_grad = (
            factor_grad - term_errors[:, None] * model.factors
        ) * factor_scales
        gradients = (errors.sum(), term_errors * scales.weights, factor_grad)
        for parameter, gradient, grad_sq_sum, lr in zip(
            parameters, gradients, grad_sq_sums, learning_rates
        ):
            grad_sq_sum += np.square(gradient)
            parameter -= lr * gradient / np.sqrt(grad_sq_sum)

        shrinkage = (
            config.weight_rate
            * config.weight_l1
            / len(examples)
            / np.sqrt(grad_sq_sums[1])
        )
        weights -= np.clip(weights, -shrinkage, shrinkage)
        factors /= 1 + config.factor_rate * l2_penalty / len(examples) / np.sqrt(
            grad_sq_sums[2]
        )
    return build_model()


def _sum_by_group(
    group_ids: np.ndarray, vectors: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros((num_groups, vectors.shape[1]))
    for dim, column in enumerate(vectors.T):
        sums[:, dim] = np.bincount(group_ids, column, num_groups)
    return sums
