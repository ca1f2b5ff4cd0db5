"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker 2013).

The log-odds are a sum of lookup table entries: one table per feature, indexed by bin, plus a few for
feature pairs. The tables are fitted by cyclic boosting of shallow trees, one term per tree, with a low
learning rate so that effects are spread across correlated features. Each table can be inspected or plotted.
"""

import json
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

_BINS, _PAIR_BINS = 256, 16
_L2_REGULARIZATION = 5.0


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters: ``rounds`` passes over the main effects, then as many over the top ``pairs``."""

    rounds: int = 40
    learning_rate: float = 0.1
    leaves: int = 3
    pairs: int = 6


@dataclass
class Term:
    """The log-odds contribution of one or two ``features``, each with its own ascending bin ``edges``."""

    features: list[int]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, matrix[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass
class AdditiveModel:
    feature_names: list[str]
    intercept: float
    terms: list[Term]

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        logits = np.full(len(matrix), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(matrix)]
        return _sigmoid(logits)

    def to_json(self) -> str:
        return json.dumps(
            self,
            default=lambda obj: (
                obj.tolist() if isinstance(obj, np.ndarray) else vars(obj)
            ),
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        payload = json.loads(text)
        terms = [
            Term(
                term["features"],
                list(map(np.array, term["edges"])),
                np.array(term["table"]),
            )
            for term in payload["terms"]
        ]
        return cls(payload["feature_names"], payload["intercept"], terms)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def _quantile_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next larger value."""
    distinct = np.unique(values)
    indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(num_bins) / num_bins, method="lower"),
        )
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return the loss reduction from a Newton step, given each leaf's gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _leaf_value(sums: np.ndarray) -> float:
    return sums[0].sum() / (sums[1].sum() + _L2_REGULARIZATION)


def _fit_main_effect_tree(sums: np.ndarray, max_leaves: int) -> np.ndarray:
    """Grow a single-feature tree best-first up to ``max_leaves`` and return the update for each bin."""
    prefix_sums, splits = np.cumulative_sum(sums, axis=1, include_initial=True), [
        0,
        sums.shape[1],
    ]
    for _ in range(max_leaves - 1):
        gains = np.zeros(prefix_sums.shape[1])
        for start, stop in pairwise(splits):
            total = prefix_sums[:, [stop]] - prefix_sums[:, [start]]
            left = prefix_sums[:, start:stop] - prefix_sums[:, [start]]
            gains[start:stop] = (
                _leaf_gain(left) + _leaf_gain(total - left) - _leaf_gain(total)
            )
        splits = sorted({*splits, int(gains.argmax())})
    return np.repeat(
        [_leaf_value(sums[:, start:stop]) for start, stop in pairwise(splits)],
        np.diff(splits),
    )


def _interaction_split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features of a pair after each combination of bins."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    row_sums = prefix_sums[:, :, -1:]
    column_sums = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = (
        prefix_sums,
        row_sums - prefix_sums,
        column_sums - prefix_sums,
        total - row_sums - column_sums + prefix_sums,
    )
    return sum(map(_leaf_gain, quadrants)) - _leaf_gain(total)


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    update = np.zeros(sums.shape[1:])
    split_row, split_column = np.unravel_index(
        _interaction_split_gains(sums).argmax(), update.shape
    )
    for rows in (slice(split_row + 1), slice(split_row + 1, None)):
        for columns in (slice(split_column + 1), slice(split_column + 1, None)):
            update[rows, columns] = _leaf_value(sums[:, rows, columns])
    return update


def _build_gradient_histogram(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    probs = _sigmoid(logits)
    sums = [
        np.bincount(cell_indices, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _boost(
    terms: list[Term],
    matrix: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    params: BoostingParams,
) -> None:
    indices_by_term = [term.cells(matrix) for term in terms]
    for _ in range(params.rounds):
        for term, cell_indices in zip(terms, indices_by_term):
            sums = _build_gradient_histogram(term, cell_indices, labels, logits)
            tree = (
                _fit_main_effect_tree(sums, params.leaves)
                if term.table.ndim == 1
                else _fit_interaction_tree(sums)
            )
            update = params.learning_rate * tree
            term.table += update
            logits += update.ravel()[cell_indices]


def fit_additive_model(
    matrix: np.ndarray,
    labels: np.ndarray,
    feature_names: list[str],
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit the model to 0/1 ``labels``. The feature matrix must have at least one row and only finite values."""

    def init_terms(order: int, num_bins: int) -> list[Term]:
        edges = [_quantile_edges(values, num_bins) for values in matrix.T]
        return [
            Term(
                list(features),
                [edges[i] for i in features],
                np.zeros([len(edges[i]) + 1 for i in features]),
            )
            for features in combinations(range(len(edges)), order)
        ]

    def score_interaction(pair: Term) -> float:
        return _interaction_split_gains(
            _build_gradient_histogram(pair, pair.cells(matrix), labels, logits)
        ).max()

    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    logits = np.full(len(labels), intercept)
    main_effects = init_terms(1, _BINS)
    _boost(main_effects, matrix, labels, logits, params)
    interactions = sorted(
        init_terms(2, _PAIR_BINS), key=score_interaction, reverse=True
    )[: params.pairs]
    _boost(interactions, matrix, labels, logits, params)
    return AdditiveModel(feature_names, intercept, main_effects + interactions)
