"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging.

Each token is a row of feature ids, and its score for a tag is the sum of those features' weights.
Every sequence starts and ends in an implicit ``OUTSIDE`` state.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

EPOCHS = 6
BATCH_SEQUENCES = 64
LEARNING_RATE = 0.5
L2_PENALTY = 0.002
_INVALID_TAG_SCORE = -50.0


@dataclass(frozen=True)
class LinearChainCrf:
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return emission scores by token and tag. ``features`` has one array per feature template."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def best_tags(self, emissions: np.ndarray) -> np.ndarray:
        """Return the most probable tags, splitting the sequence at provably ``OUTSIDE`` tokens."""
        tags = np.full(len(emissions), OUTSIDE)
        candidate_mask = self._may_be_tagged(emissions)
        if candidate_mask.any():
            boundaries = np.flatnonzero(
                np.diff(candidate_mask, prepend=False, append=False)
            )
            for start, end in boundaries.reshape(-1, 2):
                tags[start:end] = self.viterbi(emissions[start:end])
        return tags

    def _may_be_tagged(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of tokens in any span that could score at least as high as all ``OUTSIDE``.

        Assuming the best tag and transition at each step gives an upper bound, so pruning is exact.
        """
        gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        step_gain = gains[BEGIN:, BEGIN:].max()
        boundary_gain = (
            gains[OUTSIDE, BEGIN:].max() + gains[BEGIN:, OUTSIDE].max() - step_gain
        )
        emission_gains = (
            np.maximum(emissions[:, BEGIN], emissions[:, INSIDE])
            - emissions[:, OUTSIDE]
        )
        prefix_sums = np.concatenate(([0.0], np.cumsum(emission_gains + step_gain)))
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        return suffix_max - np.minimum.accumulate(prefix_sums[:-1]) + boundary_gain >= 0

    def viterbi(self, emissions: np.ndarray) -> list[int]:
        scores = self.transitions[OUTSIDE] + emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            path_scores = scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0) + emission
        tags = [int((scores + self.transitions[:, OUTSIDE]).argmax())]
        for prev_tags in reversed(backpointers):
            tags.append(int(prev_tags[tags[-1]]))
        return tags[::-1]


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    n_features: int,
    non_inside_features: list[int],
) -> LinearChainCrf:
    """Fit a CRF to ``(features[template, token], tags)`` pairs by maximum likelihood with AdaGrad.

    A token with any of the ``non_inside_features`` cannot be tagged ``INSIDE``.
    """
    model = LinearChainCrf(
        np.zeros((n_features, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    model.transitions[OUTSIDE, INSIDE] = model.weights[non_inside_features, INSIDE] = (
        _INVALID_TAG_SCORE
    )
    sorted_sequences = sorted(
        (s for s in sequences if len(s[1])), key=lambda sequence: len(sequence[1])
    )
    batch_starts = range(0, len(sorted_sequences), BATCH_SEQUENCES)
    batches = [
        _pad_batch(sorted_sequences[start : start + BATCH_SEQUENCES])
        for start in batch_starts
    ]

    parameters = model.weights, model.transitions
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for batch_idx in rng.permutation(len(batches)):
            gradients = _compute_gradients(model, *batches[batch_idx])
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += np.minimum(gradient**2, 25)
                parameter -= LEARNING_RATE * gradient.clip(-5, 5) / np.sqrt(accumulator)
    return model


def _pad_batch(
    batch: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return features, tags and a token mask, padded with at least one ``OUTSIDE`` step per side."""
    shape = max(len(tags) for _, tags in batch) + 2, len(batch)
    features = np.zeros((len(batch[0][0]), *shape), np.intp)
    tags = np.full(shape, OUTSIDE)
    mask = np.zeros(shape, bool)
    for seq_idx, (seq_features, seq_tags) in enumerate(batch):
        steps = slice(1, 1 + len(seq_tags))
        features[:, steps, seq_idx] = seq_features
        tags[steps, seq_idx], mask[steps, seq_idx] = seq_tags, True
    return features, tags, mask


def _compute_gradients(
    model: LinearChainCrf, features: np.ndarray, tags: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients as expected minus observed counts, using the forward-backward algorithm."""

    def normalize(values: np.ndarray, axes: int | tuple[int, int] = -1) -> np.ndarray:
        return values / values.sum(axis=axes, keepdims=True)

    observed = np.eye(len(TAGS))[tags]
    exp_emissions = np.where(
        mask[..., None], np.exp(model.emissions(features)), observed
    )
    exp_transitions = np.exp(model.transitions)
    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    for step in range(1, len(exp_emissions)):
        forward[step] = normalize(
            forward[step - 1] @ exp_transitions * exp_emissions[step]
        )
        backward[-step - 1] = normalize(
            backward[-step] @ exp_transitions.T * exp_emissions[-step - 1]
        )

    pair_marginals = normalize(
        forward[:-1, :, :, None] * exp_transitions * backward[1:, :, None, :], (-2, -1)
    )
    observed_transitions = np.einsum("sbi,sbj->ij", observed[:-1], observed[1:])
    errors = (pair_marginals.sum(axis=-1) - observed[:-1])[mask[:-1]]
    feature_ids = features[:, mask].ravel()
    weight_gradients = [
        np.bincount(
            feature_ids, np.tile(errors[:, tag], len(features)), len(model.weights)
        )
        for tag in TAGS
    ]
    return (
        np.stack(weight_gradients, axis=1) + L2_PENALTY * model.weights,
        pair_marginals.sum((0, 1)) - observed_transitions,
    )
