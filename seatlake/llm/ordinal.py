"""Cumulative-link model for ordinal regression: P(grade above level k) = sigmoid(score - threshold k)."""

from __future__ import annotations

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to increasing thresholds: the first is used as is, the rest as softplus increments."""
    return np.cumsum(np.append(raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])))


def _loss_and_gradients(
    scores: np.ndarray, raw_thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and unconstrained thresholds."""
    cutpoints = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
    )
    logit_below = cutpoints[levels] - scores
    logit_above = scores - cutpoints[levels + 1]
    # The likelihood is sigmoid(-logit_below) * sigmoid(-logit_above) * gap_factor,
    # a form that is numerically stable far from the thresholds.
    gap_factor = -np.expm1(logit_below + logit_above)
    loss = (
        np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above) - np.log(gap_factor)
    ).sum()
    grad_lower = sigmoid(logit_below) + 1 / gap_factor - 1
    grad_upper = 1 - 1 / gap_factor - sigmoid(logit_above)
    grad_cutpoints = (
        np.bincount(levels, grad_lower, len(cutpoints))
        + np.bincount(levels + 1, grad_upper, len(cutpoints))
    )[1:-1]
    return (
        loss,
        -grad_lower - grad_upper,
        np.cumsum(grad_cutpoints[::-1])[::-1]
        * np.append(1, sigmoid(raw_thresholds[1:])),
    )


def fit_cumulative_link(
    features: np.ndarray,
    levels: np.ndarray,
    l1_penalty: float = 0.1,
    l2_penalty: float = 0.01,
    num_steps: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights shared by all levels and the increasing thresholds between levels 0, 1, ...

    Maximises the likelihood under an elastic-net penalty using accelerated proximal gradient descent.
    Requires at least two levels, and every level up to the maximum must be present.
    """
    means = features.mean(axis=0)
    num_features = features.shape[1]
    centred = features - means

    def smooth_loss(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, grad_scores, grad_raw_thresholds = _loss_and_gradients(
            centred @ params[:num_features].astype(centred.dtype),
            params[num_features:],
            levels,
        )
        return (
            loss + l2_penalty / 2 * params[:num_features] @ params[:num_features],
            grad_scores,
            grad_raw_thresholds,
        )

    params = lookahead = np.zeros(num_features + levels.max())
    penalty_mask = np.arange(len(params)) < num_features
    step_size = 1 / len(levels)
    for step in range(num_steps):
        loss, grad_scores, grad_raw_thresholds = smooth_loss(lookahead)
        gradient = np.append(
            grad_scores.astype(centred.dtype) @ centred
            + l2_penalty * lookahead[:num_features],
            grad_raw_thresholds,
        )
        while True:
            candidate = lookahead - step_size * gradient
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_size * l1_penalty * penalty_mask, 0
            )
            delta = candidate - lookahead
            if smooth_loss(candidate)[0] <= loss * (
                1 + 1e-6
            ) + gradient @ delta + delta @ delta / (2 * step_size):
                break
            step_size /= 2
        params, lookahead, step_size = (
            candidate,
            candidate + step / (step + 3) * (candidate - params),
            step_size * 1.1,
        )
    return (
        params[:num_features],
        _to_ordered_thresholds(params[num_features:]) + means @ params[:num_features],
    )
