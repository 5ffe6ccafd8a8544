"""A linear-chain conditional random field that tags each token as inside or outside a span.

The score of a tag sequence is the sum of its inside tokens' feature weights, plus ``coupling`` for
each pair of adjacent inside tokens. With two tags this is as expressive as a full transition
matrix, whose other entries are absorbed into the bias.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, repeat

import numpy as np

from mienframe.llm.arrays import batch_by_cost
from mienframe.llm.fitting import minimize

FEATURE_BITS = 20
_MAX_SCORE = 30
_TOKENS_PER_PASS = 1 << 17


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor by which earlier tokens scale each token's inside odds.

    ``transitions[i]`` is the pairwise potential between tokens i and i + 1. Each step applies
    ``m -> (1 + transition*odds*m) / (1 + odds*m)``. These maps compose, so the sequence is split
    into blocks and vectorized across them: one pass computes each block's composed map, and a
    second computes the results from each block's incoming message.
    """
    n = len(odds)
    block_size = math.isqrt(len(odds)) // 4 + 1
    unary, coupled = (
        np.pad(values, (0, -n % block_size), constant_values=1)
        .reshape(-1, block_size)
        .T.copy()
        for values in (odds, odds * transitions)
    )
    outside, inside = np.repeat(np.eye(2)[:, :, None], unary.shape[1], axis=2)
    for unary_row, coupled_row in zip(unary, coupled, strict=True):
        outside, inside = outside + unary_row * inside, outside + coupled_row * inside
        scale = 1 / (outside[0] + outside[1])
        outside *= scale
        inside *= scale

    incoming = [1.0]
    for a, b, c, d in np.concatenate([inside, outside]).T.tolist():
        incoming.append((a + b * incoming[-1]) / (c + d * incoming[-1]))

    messages = np.empty_like(unary)
    message = np.array(incoming[:-1])
    for row in range(block_size):
        messages[row] = message
        message = (1 + coupled[row] * message) / (1 + unary[row] * message)
    return messages.T.ravel()[:n]


def forward_backward(
    scores: np.ndarray, has_previous: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact marginals P(token is inside) and P(token and next token are both inside).

    The input holds concatenated sequences; ``has_previous`` is false at the start of each one.
    """
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE, dtype=np.float64))
    in_transitions = np.where(has_previous, math.exp(coupling), 1.0)
    out_transitions = np.roll(in_transitions, -1)
    forward = odds * _forward_messages(odds, out_transitions)
    backward_messages = _forward_messages(odds[::-1], in_transitions[::-1])[::-1]
    next_backward = np.roll(odds * backward_messages, -1)
    unary = forward * backward_messages
    pairwise = forward * next_backward * out_transitions
    return unary / (1 + unary), np.roll(has_previous, -1) * pairwise / (
        1 + forward + next_backward + pairwise
    )


@dataclass(frozen=True)
class TokenSequences:
    """Token sequences with features stored once per token type.

    Token i has the hashed features ``features[:, types[i]]``, each below ``2**FEATURE_BITS``. The
    first feature applies to the next token, the second to the previous token, and the rest to
    the token itself.
    """

    features: np.ndarray
    types: np.ndarray
    follows: np.ndarray

    @cached_property
    def _passes(self) -> list[slice]:
        """Slices that group whole sequences into batches small enough to fit in the CPU cache."""
        offsets = np.append(np.flatnonzero(~self.follows), len(self.follows))
        batches = batch_by_cost(np.diff(offsets), _TOKENS_PER_PASS)
        return [slice(offsets[batch.start], offsets[batch.stop]) for batch in batches]

    def infer(
        self, weights: np.ndarray, bias: float, coupling: float
    ) -> tuple[np.ndarray, float]:
        """Return per-token inside probabilities and the expected count of adjacent inside pairs."""
        next_weights, previous_weights, *self_weights = (
            weights[row] for row in self.features
        )
        self_weights = sum(self_weights) + bias
        inside_probs = np.zeros(len(self.types))
        expected_pairs = 0.0
        for batch in self._passes:
            types = self.types[batch]
            has_previous = self.follows[batch]
            scores = self_weights[types]
            scores[1:] += next_weights[types[:-1]] * has_previous[1:]
            scores[:-1] += previous_weights[types[1:]] * has_previous[1:]
            inside_probs[batch], pair_probs = forward_backward(
                scores, has_previous, coupling
            )
            expected_pairs += pair_probs.sum()
        return inside_probs, expected_pairs

    def by_feature(self, token_values: np.ndarray, n_features: int) -> np.ndarray:
        """For each feature, sum ``token_values`` over the tokens it applies to."""
        has_next = self.follows[1:]
        n_types = self.features.shape[1]
        self_sums = np.bincount(self.types, token_values, n_types)
        next_sums = np.bincount(self.types[:-1], token_values[1:] * has_next, n_types)
        previous_sums = np.bincount(
            self.types[1:], token_values[:-1] * has_next, n_types
        )
        sums_by_type = zip(
            self.features, chain([next_sums, previous_sums], repeat(self_sums))
        )
        return sum(np.bincount(row, sums, n_features) for row, sums in sums_by_type)


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's probability of being inside a span, given its entire sequence."""
        return sequences.infer(self.weights, self.bias, self.coupling)[0]

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        tags: np.ndarray,
        ridge: float = 0.05,
        steps: int = 30,
    ) -> ChainCrf:
        """Maximize the conditional likelihood of boolean ``tags``, with L2 regularization."""
        is_active = np.zeros(1 << FEATURE_BITS, bool)
        is_active[sequences.features] = True
        n_active = np.count_nonzero(is_active)
        reindexed = replace(
            sequences, features=(is_active.cumsum(dtype="i4") - 1)[sequences.features]
        )
        observed_pairs = np.count_nonzero(tags[1:] & tags[:-1] & sequences.follows[1:])

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            residuals, expected_pairs = reindexed.infer(parameters, *parameters[-2:])
            residuals -= tags
            weights_grad = (
                reindexed.by_feature(residuals, n_active) + ridge * parameters[:-2]
            )
            coupling_grad = expected_pairs - observed_pairs + ridge * parameters[-1]
            return np.append(weights_grad, [residuals.sum(), coupling_grad])

        parameters = minimize(compute_gradient, n_active + 2, steps)
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[is_active] = parameters[:-2]
        return cls(weights, float(parameters[-2]), float(parameters[-1]))
