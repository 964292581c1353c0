"""A generalised additive model with pairwise interactions (GA2M), following Lou, Caruana, Gehrke and Hooker (2013).

The log-odds are a sum of terms, each a lookup table over the bins of one or two features. Cyclic gradient boosting
fits a shallow tree to the residuals for each term and adds it to the table, scaled by the learning rate.
Main effects are fitted first, followed by the pairwise interactions that best explain the remaining residuals.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_MAIN_EFFECT_BINS = 64
_INTERACTION_BINS = 16
_TREE_DEPTH = 2
# Added to each leaf's Hessian sum to shrink leaves with few samples towards zero.
_L2_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass
class Term:
    """A log-odds lookup table over binned features. A value equal to one of the `edges` falls in the upper bin."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature], "right")
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        baseline = np.full(len(samples), self.intercept)
        return sigmoid(
            sum(
                (term.table.ravel()[term.cells(samples)] for term in self.terms),
                baseline,
            )
        )


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    pairs: int = 8,
    rounds: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If either class is missing, it predicts the Laplace-smoothed positive rate."""
    positives = labels.sum()
    model = AdditiveModel(
        float(np.log((positives + 1) / (len(labels) - positives + 1))), []
    )
    if 0 < positives < len(labels):
        log_odds = np.full(len(labels), model.intercept)
        main_effects = [
            _init_term({feature: _quantile_bin_edges(values, _MAIN_EFFECT_BINS)})
            for feature, values in enumerate(samples.T)
        ]
        _boost(main_effects, samples, labels, log_odds, rounds, learning_rate)
        interactions = _select_top_interactions(samples, labels, log_odds, pairs)
        _boost(interactions, samples, labels, log_odds, rounds, learning_rate)
        model.terms += main_effects + interactions
    return model


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each midway between two observed values."""
    distinct = np.unique(values)
    lower_idx = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    lower_idx = (
        np.unique(np.minimum(lower_idx, len(distinct) - 2))
        if len(distinct) > 1
        else lower_idx[:0]
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(edges: dict[int, np.ndarray]) -> Term:
    return Term(
        tuple(edges),
        tuple(edges.values()),
        np.zeros([len(axis) + 1 for axis in edges.values()]),
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic gradient boosting, updating the term tables and `log_odds` in place."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for _ in range(rounds):
        for term, cells in term_cells:
            histograms = _gradient_histograms(
                cells, term.table.shape, *_derivatives(labels, log_odds)
            )
            step = learning_rate * (
                _fit_main_effect_tree(histograms, _TREE_DEPTH)
                if term.table.ndim == 1
                else _fit_interaction_tree(histograms)[1]
            )
            term.table += step
            log_odds += step.ravel()[cells]


def _select_top_interactions(
    samples: np.ndarray, labels: np.ndarray, log_odds: np.ndarray, count: int
) -> list[Term]:
    """Return zero-initialised terms for the `count` feature pairs with the highest single-tree gain."""
    edges = [_quantile_bin_edges(values, _INTERACTION_BINS) for values in samples.T]
    bins = [
        np.searchsorted(axis, values, "right") for axis, values in zip(edges, samples.T)
    ]
    derivatives = _derivatives(labels, log_odds)

    def compute_gain(pair: tuple[int, int]) -> float:
        first, second = pair
        shape = len(edges[first]) + 1, len(edges[second]) + 1
        return _fit_interaction_tree(
            _gradient_histograms(
                bins[first] * shape[1] + bins[second], shape, *derivatives
            )
        )[0]

    non_constant_features = [feature for feature, axis in enumerate(edges) if len(axis)]
    top_pairs = sorted(
        combinations(non_constant_features, 2), key=compute_gain, reverse=True
    )[:count]
    return [
        _init_term({feature: edges[feature] for feature in pair}) for pair in top_pairs
    ]


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    predicted = sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _gradient_histograms(
    cells: np.ndarray, shape: tuple[int, ...], *derivatives: np.ndarray
) -> np.ndarray:
    """Return per-cell sums of the log-likelihood's gradient and negative Hessian, stacked along axis 0."""
    return np.stack(
        [
            np.bincount(cells, values, int(np.prod(shape))).reshape(shape)
            for values in derivatives
        ]
    )


def _split_gains(histograms: np.ndarray) -> np.ndarray:
    """Return the gain of each candidate split along the last axis."""
    cumulative = histograms.cumsum(axis=-1)
    left = cumulative[..., :-1]
    right = cumulative[..., -1:] - cumulative[..., :-1]
    return left[0] ** 2 / (left[1] + _L2_PENALTY) + right[0] ** 2 / (
        right[1] + _L2_PENALTY
    )


def _fit_main_effect_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree over one feature's bins and return the Newton step of each bin's leaf."""
    if depth == 0 or histograms.shape[1] == 1:
        gradient, hessian = histograms.sum(axis=1)
        return np.full(histograms.shape[1], gradient / (hessian + _L2_PENALTY))
    children = np.hsplit(histograms, [_split_gains(histograms).argmax() + 1])
    return np.concatenate(
        [_fit_main_effect_tree(child, depth - 1) for child in children]
    )


def _fit_interaction_tree(histograms: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and Newton steps of the best tree that splits on one feature, then each child on the other."""

    def split_rows_first(histograms: np.ndarray) -> tuple[float, np.ndarray]:
        cumulative = histograms.cumsum(axis=1)
        children = cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]
        gains = sum(_split_gains(child).max(axis=1) for child in children)
        best_split = gains.argmax()
        steps = [_fit_main_effect_tree(child[:, best_split], 1) for child in children]
        return gains[best_split], np.repeat(
            steps, [best_split + 1, histograms.shape[1] - best_split - 1], axis=0
        )

    (gain, steps), (transposed_gain, transposed_steps) = split_rows_first(
        histograms
    ), split_rows_first(histograms.transpose(0, 2, 1))
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )
