"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Adam decay rates (beta1, beta2). Low values suit full-batch gradients, which shrink quickly.
_MOMENTUM, _SQUARED_MOMENTUM = 0.8, 0.9

Features = Sequence[Sequence[str]]

# The transition into an item with this feature uses a second transition matrix.
BOUNDARY = "boundary"


class LinearChainCRF(NamedTuple):
    """CRF parameters: emission weights per feature for the True label, and transition scores for adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, items: Features) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Unknown features are ignored; ties resolve to False."""
        best, backpointers = None, []
        for features in items:
            trans, score = self.transitions[BOUNDARY in features], sum(
                self.weights.get(name, 0.0) for name in features
            )
            path_scores = [
                [best[prev] + trans[prev][curr] if best else 0.0 for prev in (0, 1)]
                for curr in (0, 1)
            ]
            backpointers.append(
                [scores[True] > scores[False] for scores in path_scores]
            )
            best = [max(path_scores[False]), max(path_scores[True]) + score]
        labels = [best[True] > best[False]] if best else []
        for backpointer in reversed(backpointers[1:]):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over equal-length chains, one per column, with a transition matrix for each step.

    Returns each item's marginal probability of True, and each step's marginals for the four label pairs. Zero-padding
    a chain does not affect its results.
    """
    prob = 0.5 + 0.5 * np.tanh(np.clip(scores, -30, 30) / 2)
    forward = np.stack([1 - prob, prob], axis=-1)
    backward = np.ones_like(forward)
    potentials = np.exp(transitions) * forward[1:, :, None, :]
    for step in range(1, len(scores)):
        alpha = np.einsum("ci,cij->cj", forward[step - 1], potentials[step - 1])
        beta = np.einsum("cij,cj->ci", potentials[-step], backward[-step])
        forward[step], backward[-step - 1] = (
            message / (message[:, :1] + message[:, 1:]) for message in (alpha, beta)
        )
    unary = forward * backward
    pairwise = forward[:-1, :, :, None] * potentials * backward[1:, :, None, :]
    return (
        unary[..., 1] / np.einsum("sci->sc", unary),
        pairwise / np.einsum("scij->sc", pairwise)[..., None, None],
    )


def train(
    chains: Sequence[tuple[Features, Sequence[bool]]],
    l2_reg: float = 0.3,
    steps: int = 120,
) -> LinearChainCRF:
    """Fit a CRF to non-empty labelled chains, maximising the log-likelihood minus `l2_reg` * ||parameters||^2 / 2."""
    items = [features for chain, _ in chains for features in chain]
    feature_names, feature_idx = np.unique(
        [name for features in items for name in features], return_inverse=True
    )
    item_idx = np.repeat(np.arange(len(items)), [len(features) for features in items])
    lengths = np.array([len(labels) for _, labels in chains])
    mask = np.arange(lengths.max()) < lengths[:, None]
    y_true, is_boundary = np.zeros((2, *mask.shape), np.int64)
    y_true[mask] = np.concatenate([labels for _, labels in chains])
    is_boundary[mask] = [BOUNDARY in features for features in items]
    # One-hot selector of the transition matrix for each step of each chain. Padded steps are all zeros.
    selector = (
        (np.eye(2)[is_boundary] * mask[..., None]).transpose(1, 0, 2)[1:].reshape(-1, 2)
    )
    observed = np.bincount(
        (4 * is_boundary[:, 1:] + 2 * y_true[:, :-1] + y_true[:, 1:])[mask[:, 1:]],
        minlength=8,
    )

    parameters, first_moment, second_moment = np.zeros(
        (3, len(observed) + len(feature_names))
    )
    transitions = parameters[: len(observed)].reshape(2, 4)
    weights = parameters[len(observed) :]
    scores = np.zeros(mask.shape)
    for step in range(steps):
        scores[mask] = np.bincount(item_idx, weights[feature_idx], len(items))
        unary, pairwise = compute_marginals(
            scores.T,
            (selector @ transitions).reshape(lengths.max() - 1, len(chains), 2, 2),
        )
        expected = (selector.T @ pairwise.reshape(-1, 4)).ravel()
        residuals = (y_true - unary.T)[mask]
        gradient = (
            np.append(
                observed - expected, np.bincount(feature_idx, residuals[item_idx])
            )
            - l2_reg * parameters
        )
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = (
            _SQUARED_MOMENTUM * second_moment + (1 - _SQUARED_MOMENTUM) * gradient**2
        )
        parameters += (
            0.5 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-3)
        )
    return LinearChainCRF(
        dict(zip(feature_names.tolist(), weights.tolist())),
        transitions.reshape(2, 2, 2).tolist(),
    )
