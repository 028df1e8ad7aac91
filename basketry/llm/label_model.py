"""A generative model of noisy labeling functions (LFs), following Ratner et al., "Data Programming" (2016).

Given the latent label, each LF fires at its own rate, which may depend on the vote of one parent LF.
Expectation maximisation learns both the rates and the dependency structure, a Chow-Liu forest, so that correlated
LFs are not double-counted. Fitting needs only the document count for each vote pattern.
"""

from typing import NamedTuple

import numpy as np

_ITERATIONS = 60
# Prior firing rates of an LF on negative and positive documents.
_PRIOR_RATES = np.array([0.001, 0.2])[:, None, None]
# Cap how much agreement dependencies can explain. Otherwise they could explain it all, leaving no signal for the label.
_REDUNDANCY_THRESHOLD = 0.9


class LabelModel(NamedTuple):
    """The positive class prior, and the dependencies and firing rates of the labeling functions."""

    prior: float
    # Index of each LF's parent, or -1 for a root.
    parents: np.ndarray
    # Firing probability, indexed by label, LF and parent vote.
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive label for each row of votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_likelihood_neg, log_likelihood_pos = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        log_odds = (
            np.log(self.prior / (1 - self.prior))
            + log_likelihood_pos
            - log_likelihood_neg
        )
        return (1 + np.tanh(log_odds / 2)) / 2

    def accuracies(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Estimate each LF's precision: the fraction of positive documents among those it fires on."""
        return (counts * self.posterior(votes)) @ votes / np.maximum(counts @ votes, 1)


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(np.int64)


def _pairwise_mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood gain from adding a dependency between each pair of LFs."""
    gain = np.zeros((votes.shape[1],) * 2)
    for weight in weights:
        for left in (votes, ~votes):
            for right in (votes, ~votes):
                observed = (left.T * weight) @ right
                expected = np.outer(weight @ left, weight @ right) / max(
                    weight.sum(), 1e-9
                )
                gain += observed * np.log((observed + 1e-9) / (expected + 1e-9))
    return gain


def _spanning_forest(gain: np.ndarray, min_gain: float) -> np.ndarray:
    """Build a maximum spanning forest with Prim's algorithm, starting a new tree when no edge exceeds `min_gain`."""
    parents = np.full(len(gain), -1)
    best_gain = np.full(len(gain), min_gain)
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gain, -np.inf))
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node][improved]
    return parents


def _maximization_step(
    votes: np.ndarray, counts: np.ndarray, positive_probs: np.ndarray
) -> LabelModel:
    weights = np.stack([counts * (1 - positive_probs), counts * positive_probs])
    parents = _spanning_forest(
        _pairwise_mutual_information(votes, weights), min_gain=np.log(counts.sum() + 2)
    )
    parent_masks = _parent_votes(votes, parents)[:, :, None] == np.arange(2)
    n_total = np.tensordot(weights, parent_masks, 1)
    n_fired = np.tensordot(weights, parent_masks & votes[:, :, None], 1)
    rates = (n_fired + _PRIOR_RATES) / (n_total + 1)
    # Constrain LFs to be no worse than chance. Otherwise the latent label drifts to whatever clusters the votes best.
    pooled_rates = (n_fired.sum(axis=0) + _PRIOR_RATES[0]) / (n_total.sum(axis=0) + 1)
    rates = np.where(rates[1] < rates[0], pooled_rates, rates)
    rates[0, :, 1] *= _REDUNDANCY_THRESHOLD
    return LabelModel((weights[1].sum() + 1) / (counts.sum() + 10), parents, rates)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> LabelModel:
    """Fit the model to boolean rows of `votes`, weighted by `counts`, with `known_labels` of 0, 1 or NaN (unlabeled).

    Known labels are optional. When present, they anchor the latent label to the target class.
    """
    positive_probs = 1 - 0.6 ** votes.sum(axis=1)
    for _ in range(_ITERATIONS):
        model = _maximization_step(
            votes,
            counts,
            np.where(np.isnan(known_labels), positive_probs, known_labels),
        )
        positive_probs = model.posterior(votes)
    return model
