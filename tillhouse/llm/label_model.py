"""A generative label model that combines noisy labelling functions into label probabilities.

Given the label, each labelling function depends on at most one other, in a tree learned with the
model (Chow and Liu, 1968). Redundant functions therefore count as one piece of evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EM_ITERATIONS = 100
_MIN_UNLABELLED_WEIGHT = 1000
# Pseudo-count that shrinks sparse estimates towards a labelling function's overall firing rate.
_SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. `firing[function, label, parent vote]` is the probability a function fires.

    `accuracy` is the probability of label 1 given that each labelling function fires, and
    `correlation` is their pairwise within-class correlation. The first function is the root of the
    dependency tree and has parent -1.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracy: np.ndarray
    correlation: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes (1 if fired, otherwise 0)."""
        firing_prob = self.firing[
            np.arange(len(self.parents)), :, _parent_votes(votes, self.parents)
        ]
        log_likelihood = np.log(
            np.where(votes[..., None], firing_prob, 1 - firing_prob)
        ).sum(axis=1)
        return sigmoid(
            log_likelihood[:, 1]
            - log_likelihood[:, 0]
            + np.log(self.prior / (1 - self.prior))
        )


def fit_label_model(
    votes: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by expectation-maximisation to vote patterns weighted by their row counts.

    `labels` is NaN for unlabelled rows and may be all NaN. On unlabelled data alone, the two classes
    can drift to any split that explains the votes, such as language. To limit this, the unlabelled
    weight is capped at the larger of the labelled weight and `_MIN_UNLABELLED_WEIGHT`, and the
    latest iteration with the lowest error on the labelled rows is returned.
    """
    is_labelled = ~np.isnan(labels)
    weight_cap = max(weights[is_labelled].sum(), _MIN_UNLABELLED_WEIGHT)
    weights = weights * np.where(
        is_labelled, 1, weight_cap / max(weights[~is_labelled].sum(), weight_cap)
    )
    # Initialise from vote counts, down-weighting correlated functions so that they share one vote.
    squared_correlation = (
        _maximisation_step(votes, np.column_stack([weights, weights]) / 2).correlation
        ** 2
    )
    posterior = 1 - 0.98 * 0.3 ** (
        votes @ (1 / np.maximum(squared_correlation.sum(axis=1), 1))
    )

    best_error = np.inf
    for _ in range(_EM_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        model = _maximisation_step(
            votes, weights[:, None] * np.column_stack([1 - posterior, posterior])
        )
        posterior = model.posterior(votes)
        if (
            error := weights[is_labelled] @ (posterior - labels)[is_labelled] ** 2
        ) <= best_error:
            best_model, best_error = model, error
    return best_model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximisation_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the most likely model from the expected row counts `weights[pattern, label]`."""
    one_hot = np.stack([1 - votes, votes], axis=-1)
    joint = (
        np.einsum("py,pia,pjb->yijab", weights, one_hot, one_hot, optimize=True) + 1e-9
    )
    class_counts = weights.sum(axis=0)
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=3, keepdims=True)
    expected = marginal_i * marginal_j / marginal_i.sum(axis=3, keepdims=True)
    parents = _spanning_tree((joint * np.log(joint / expected)).sum(axis=(0, 3, 4)))

    firing_counts = votes.T @ weights
    overall_rate = (firing_counts.sum(axis=1, keepdims=True) + 1e-3) / (
        class_counts.sum() + 2e-3
    )
    rate_by_label = (firing_counts + _SMOOTHING * overall_rate) / (
        class_counts + _SMOOTHING
    )
    parent_one_hot = _parent_votes(votes, parents)[..., None] == [0, 1]
    parent_counts = np.einsum("py,pjc->jyc", weights, parent_one_hot)
    fired_by_parent = np.einsum(
        "py,pjc->jyc", weights, parent_one_hot * votes[..., None]
    )
    firing = (fired_by_parent + _SMOOTHING * rate_by_label[..., None]) / (
        parent_counts + _SMOOTHING
    )

    prior = (class_counts[1] + 0.1) / (class_counts.sum() + 1)
    covariance = (joint - expected)[..., 1, 1].sum(axis=0)
    stddev = np.sqrt(np.abs(covariance.diagonal()) + 1e-6)
    accuracy = (firing_counts[:, 1] + prior) / (firing_counts.sum(axis=1) + 1)
    firing = firing.clip(1e-12, 1 - 1e-12)
    return LabelModel(
        prior, parents, firing, accuracy, covariance / np.outer(stddev, stddev)
    )


def _spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum mutual information spanning tree (Prim's algorithm)."""
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)
