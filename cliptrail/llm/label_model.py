"""Generative model of a latent binary label and labelling functions (LFs) that fire or abstain.

Given the label, each LF depends on at most one other LF. Expectation maximisation (EM) estimates
each LF's firing rate per class and selects the dependencies as the maximum spanning forest over
conditional mutual information (Chow and Liu, 1968), so redundant LFs count roughly once.
Fitting needs only the document count for each combination of votes.
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-5
# Prior firing rates for class 0 and class 1, which assume that an LF is better than chance.
_PRIOR_RATES = np.array([0.01, 0.3])[:, None, None]


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters, where `rates[label, lf, parent vote]` is the probability that an LF fires.

    An LF with no dependency is its own parent. `precisions` holds the probability of label 1 given
    that each LF fires, and `correlations` holds the pairwise within-class correlations of the LFs.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `votes[row, lf]`."""
        log_negative, log_positive = self.log_chances(votes)
        return sigmoid(log_positive - log_negative)

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and row of votes, indexed `[label, row]`."""
        log_probs = np.log([[1 - self.prior], [self.prior]])
        for lf, parent in enumerate(self.parents):
            rates = self.rates[:, lf, votes[:, parent].astype(np.intp)]
            log_probs = log_probs + np.log(np.where(votes[:, lf], rates, 1 - rates))
        return log_probs


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit(votes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> LabelModel:
    """Fit to distinct rows of votes, each seen `counts` times, with a label of 0, 1 or `UNKNOWN`.

    Labels are optional; known labels stay fixed and anchor the estimates. The initial guess can
    introduce self-reinforcing dependencies, so a second EM run starts from a model without any.
    The Bayesian information criterion (BIC) selects between the two.
    """
    edge_cost = np.log1p(counts.sum())

    def run_em(posterior: np.ndarray, cost: float) -> LabelModel:
        for _ in range(_MAX_ITERATIONS):
            soft_labels = np.where(labels == UNKNOWN, posterior, labels)
            model = _m_step(
                votes, np.array([1 - soft_labels, soft_labels]) * counts, cost
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < _CONVERGENCE_TOLERANCE:
                break
        return model

    def score_model(model: LabelModel) -> float:
        log_probs = np.where(
            [labels != 1, labels != 0], model.log_chances(votes), -np.inf
        )
        num_edges = np.count_nonzero(model.parents != np.arange(len(model.parents)))
        return counts @ np.logaddexp(*log_probs) - num_edges * edge_cost

    initial_guess = 1 - 0.99 * 0.6 ** votes.sum(axis=1)
    initial_posteriors = initial_guess, run_em(initial_guess, np.inf).posterior(votes)
    return max(
        (run_em(initial, edge_cost) for initial in initial_posteriors), key=score_model
    )


def _m_step(votes: np.ndarray, weights: np.ndarray, edge_cost: float) -> LabelModel:
    """Estimate the model's structure and parameters from the class weights `weights[label, row]`."""
    class_sizes = weights.sum(axis=1)
    fire_counts = weights @ votes
    both = np.array([(votes.T * class_weights) @ votes for class_weights in weights])
    first_only = fire_counts[:, :, None] - both
    second_only = fire_counts[:, None, :] - both
    neither = class_sizes[:, None, None] - both - first_only - second_only
    # Weighted contingency tables for each LF pair (i, j): [vote of i, vote of j, label, i, j].
    joint = np.array([[neither, second_only], [first_only, both]]).clip(1e-12)
    expected = joint.sum(axis=0, keepdims=True) * joint.sum(axis=1, keepdims=True)
    expected /= joint.sum(axis=(0, 1))
    mutual_info = (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))
    parents = _maximum_spanning_forest(mutual_info - edge_cost)
    lfs = np.arange(votes.shape[1])

    abstained, fired = joint[:, :, :, lfs, parents].transpose(0, 2, 3, 1)
    base_rates = (fire_counts[:, :, None] + _PRIOR_RATES) / (
        class_sizes[:, None, None] + 1
    )
    rates = np.where(
        (parents == lfs)[:, None],
        base_rates,
        (fired + base_rates) / (fired + abstained + 1),
    )
    covariance = (joint - expected)[1, 1].sum(axis=0)
    std = np.sqrt(covariance.diagonal().clip(1e-6))
    return LabelModel(
        prior=(class_sizes[1] + 0.1) / (class_sizes.sum() + 1),
        parents=parents,
        rates=rates.clip(1e-12, 1 - 1e-12),
        precisions=(fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(std, std),
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest, using Prim's algorithm."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
