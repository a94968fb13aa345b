"""A linear-chain conditional random field (CRF) with binary labels, over flat token arrays.

A label sequence's score is the sum of the emission scores of its positive tokens, plus a transition
score (`bond`) for each adjacent positive pair. With features for the first and last token of a
sequence, this can express any transition matrix. Sequences are concatenated with a zero transition
score between them, so they are all solved in one batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from belfry.llm.fitting import minimize

# Scores are clipped to this magnitude, at which probabilities already round to 0 or 1.
_MAX_SCORE = 50


@dataclass(frozen=True)
class Crf:
    """CRF weights for the hashed `features` seen on positive tokens; others have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bond: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each token is positive. `features` has a row per template."""
        emissions = self.bias + np.append(self.weights, 0)[
            _places(features, self.features)
        ].sum(0)
        return forward_backward(emissions, self.bond * _has_predecessor(offsets))[0]


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: np.ndarray
) -> Crf:
    """Fit a CRF to `labels` by maximum likelihood, with an L2 `penalty` per feature template."""
    vocabulary, first_idx = np.unique(features[:, labels], return_index=True)
    penalties = np.append(
        np.repeat(penalty, labels.sum())[first_idx], [0.01, penalty.max()]
    )
    feature_idx, has_prev = _places(features, vocabulary), _has_predecessor(offsets)
    templates, tokens = np.nonzero(feature_idx < len(vocabulary))
    feature_idx = feature_idx[templates, tokens]
    num_positive_pairs = (labels & np.roll(labels, 1) & has_prev).sum()
    # Tokens with no known features default to the negative label.
    prior = np.append(np.zeros(len(vocabulary)), [-5.0, 0.0])

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, transition) = parameters[:-2], parameters[-2:]
        emissions = bias + np.bincount(tokens, weights[feature_idx], len(labels))
        emissions, transition = (
            np.clip(x, -_MAX_SCORE, _MAX_SCORE) for x in (emissions, transition)
        )
        token_probs, pair_probs, log_partition = forward_backward(
            emissions, transition * has_prev
        )
        residuals = token_probs - labels
        deviation = parameters - prior
        gradient = np.append(
            np.bincount(feature_idx, residuals[tokens], len(vocabulary)),
            [residuals.sum(), pair_probs[has_prev].sum() - num_positive_pairs],
        )
        nll = log_partition - emissions[labels].sum() - transition * num_positive_pairs
        return (
            nll + (penalties * deviation**2).sum() / 2,
            gradient + penalties * deviation,
        )

    fitted = minimize(loss, prior)
    return Crf(vocabulary, fitted[:-2], *fitted[-2:].tolist())


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the token marginals, pairwise marginals and log partition function.

    The marginals are the probabilities that token `i` is positive, and that tokens `i - 1` and `i`
    both are. `transitions[i]` is the transition score between those two tokens.
    """
    unary = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
    pairwise = np.exp(transitions)
    forward = _solve_odds_recurrence(unary, unary * pairwise, np.ones(len(unary)))
    backward = _solve_odds_recurrence(
        unary[::-1], (unary * np.roll(pairwise, -1))[::-1], np.ones(len(unary))
    )[::-1]
    prev_forward = np.roll(forward, 1)
    joint = prev_forward * pairwise * backward
    total = 1 + prev_forward + backward + joint
    return (backward + joint) / total, joint / total, float(np.log1p(forward).sum())


def _solve_odds_recurrence(
    base: np.ndarray, gain: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Solve `odds[i] = (base[i] + gain[i] * odds[i - 1]) / (1 + damping[i] * odds[i - 1])`.

    The initial odds are zero. Two consecutive steps compose into one of the same form, so each
    level of recursion halves the problem size.
    """
    odds = base.copy()
    if len(odds) > 1:
        first, second = slice(0, -1, 2), slice(1, None, 2)
        scale = 1 / (1 + damping[second] * base[first])
        odds[second] = _solve_odds_recurrence(
            (base[second] + gain[second] * base[first]) * scale,
            (base[second] * damping[first] + gain[second] * gain[first]) * scale,
            (damping[first] + damping[second] * gain[first]) * scale,
        )
        prev_odds = odds[1:-1:2]
        odds[2::2] = (base[2::2] + gain[2::2] * prev_odds) / (
            1 + damping[2::2] * prev_odds
        )
    return odds


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    has_prev = np.ones(offsets[-1] + 1, bool)
    has_prev[offsets] = False
    return has_prev[:-1]


def _places(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each feature's index in `vocabulary`, or `len(vocabulary)` if it is missing."""
    indices = pc.index_in(features.ravel(), value_set=pa.array(vocabulary, pa.uint64()))
    return indices.fill_null(len(vocabulary)).to_numpy().reshape(features.shape)
