"""Gradients and Viterbi decoding for a linear-chain conditional random field (CRF).

`transitions[a, b]` is the score of tag `b` following tag `a`. Tag 0 means "outside any span".
"""

import numpy as np

from tillworks.llm.batches import lengths_to_offsets

OUTSIDE = 0


def gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the true tags' negative log-likelihood using forward-backward.

    `emissions` has axes (position, tag, sequence), and `tags` has axes (position, sequence).
    """
    emission_probs = softmax(emissions)
    exp_transitions = np.exp(transitions)
    forward = emission_probs.copy()
    backward = np.ones_like(emission_probs)
    for t in range(1, len(emission_probs)):
        forward[t] *= exp_transitions.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0)
        backward[-t - 1] = exp_transitions @ (emission_probs[-t] * backward[-t])
        backward[-t - 1] /= backward[-t - 1].sum(axis=0)
    marginals = forward * backward
    marginals /= marginals.sum(axis=1, keepdims=True)
    posterior_ratios = marginals[1:] / (exp_transitions.T @ forward[:-1])
    labels = one_hot(tags, len(transitions))
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], posterior_ratios, ((0, 2), (0, 2))
    )
    return marginals - labels, expected_counts - np.tensordot(
        labels[:-1], labels[1:], ((0, 2), (0, 2))
    )


def must_be_outside(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of positions where `OUTSIDE` is optimal regardless of the neighbouring tags."""
    max_incoming_gain = (transitions - transitions[:, :1]).max(axis=0)
    max_outgoing_gain = (transitions - transitions[:1]).max(axis=1)
    max_span_score = (
        emissions[:, 1:] + (max_incoming_gain + max_outgoing_gain)[1:, None]
    ).max(axis=1)
    return emissions[:, OUTSIDE] > max_span_score


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for segments bounded by `OUTSIDE` on both sides.

    `emissions` has one row per position, with segments concatenated. They are decoded as one batch.
    """
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    scores = emissions[starts] + transitions[OUTSIDE]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step, active in enumerate(n_active[1:], 1):
        positions = starts[:active] + step
        path_scores = scores[:active, :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        scores[:active] = path_scores.max(axis=1) + emissions[positions]
    current_tags = (scores + transitions[:, OUTSIDE]).argmax(axis=1)
    tags = np.zeros(len(emissions), np.int8)
    for step, active in reversed(list(enumerate(n_active))):
        positions = starts[:active] + step
        tags[positions] = current_tags[:active]
        current_tags[:active] = backpointers[positions, current_tags[:active]]
    return tags


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along axis 1."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def one_hot(tags: np.ndarray, n_tags: int) -> np.ndarray:
    """One-hot encode the tags along a new axis 1."""
    return (tags[:, None] == np.arange(n_tags)[:, None]).astype(np.float32)
