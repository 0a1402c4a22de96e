"""Character-level span tagger: a bidirectional LSTM with a conditional random field (BiLSTM-CRF).

Tags follow the BIO scheme: 0 is outside, and entity type `k` uses `2k + 1` for a span's first
character and `2k + 2` for the rest.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillworks.llm import crf
from tillworks.llm.batches import lengths_to_offsets, find_run_offsets
from tillworks.llm.lstm import Lstm
from tillworks.llm.pii_rules import Span

# Windows advance by `STRIDE` characters, with `MARGIN` characters of context on each side.
STRIDE = 320
MARGIN = 32
INFERENCE_BATCH_SIZE = 384

EMBEDDING_DIM = 8
HIDDEN_UNITS = 16
TRAINING_BATCH_SIZE = 32
LEARNING_RATE = 0.03

# Clipping transition scores lets most characters be tagged as outside without Viterbi decoding.
MAX_TRANSITION = 1.5

# Spans below this length, or below this mean probability for their entity type, are dropped.
MIN_SPAN = 7
MIN_CONFIDENCE = 0.8

PADDING = "\n"

# Each ASCII character is its own symbol; any other maps to the first of these checks it passes.
_CHAR_CLASS_CHECKS = (str.isupper, str.isalpha, str.isdigit, str.isspace, bool)
_N_SYMBOLS = 128 + len(_CHAR_CLASS_CHECKS)


class Tagger(NamedTuple):
    """A trained span tagger for the entity types in `kinds`."""

    kinds: Sequence[str]
    network: Lstm
    transitions: np.ndarray

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans detected in each text, in order.

        The network scores overlapping windows, and each character takes its scores from the window
        whose central region contains it. Viterbi decoding then runs over all of a text's scores, so
        a span that crosses a window boundary is not split.
        """
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        if not spans_by_text:
            return spans_by_text
        padded_lengths = [-(-(len(text) + MARGIN) // STRIDE) * STRIDE for text in texts]
        padded = "".join(
            text.ljust(length, PADDING) for text, length in zip(texts, padded_lengths)
        )
        positions, scores = self._doubtful(
            to_symbols(PADDING * MARGIN + padded + PADDING * MARGIN)
        )
        text_offsets = lengths_to_offsets(padded_lengths)
        for kind, start, end in self._spans(positions, scores):
            text_index = np.searchsorted(text_offsets, start, side="right") - 1
            start = start - text_offsets[text_index]
            end = min(end - text_offsets[text_index], len(texts[text_index]))
            if end - start >= MIN_SPAN:
                spans_by_text[text_index].append(
                    Span(
                        kind,
                        *_expand_to_digit_boundaries(
                            texts[text_index], int(start), int(end)
                        ),
                    )
                )
        return [list(dict.fromkeys(spans)) for spans in spans_by_text]

    def _doubtful(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate positions that may be inside a span, and their scores."""
        windows = sliding_window_view(symbols, STRIDE + 2 * MARGIN)[::STRIDE]
        candidate_positions, candidate_scores = [], []
        for batch_start in range(0, len(windows), INFERENCE_BATCH_SIZE):
            scores = self.network.middle_scores(
                windows[batch_start : batch_start + INFERENCE_BATCH_SIZE].T, MARGIN
            )
            window, position = np.nonzero(
                ~crf.must_be_outside(scores, self.transitions).T
            )
            candidate_positions.append((batch_start + window) * STRIDE + position)
            candidate_scores.append(scores[position, :, window])
        return np.concatenate(candidate_positions), np.concatenate(candidate_scores)

    def _spans(self, positions: np.ndarray, scores: np.ndarray) -> Iterator[Span]:
        run_ids = positions - np.arange(len(positions))
        tags = crf.viterbi_decode(
            scores, self.transitions, np.diff(find_run_offsets(run_ids))
        )
        kinds = (tags - 1) // 2
        for start, end in pairwise(
            find_run_offsets(run_ids, kinds, np.cumsum(tags % 2)).tolist()
        ):
            if end - start >= MIN_SPAN and (kind := kinds[start]) >= 0:
                probabilities = crf.softmax(scores[start:end])[
                    :, 2 * kind + 1 : 2 * kind + 3
                ]
                if probabilities.sum(axis=1).mean() >= MIN_CONFIDENCE:
                    yield Span(
                        self.kinds[kind], positions[start], positions[end - 1] + 1
                    )


def to_symbols(text: str) -> np.ndarray:
    """Encode each character as its symbol id."""
    return _symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
    )


def to_tags(length: int, spans: Sequence[Span], kinds: Sequence[str]) -> np.ndarray:
    """Return the BIO tag of each character. Where spans overlap, the later one takes precedence."""
    tags = np.zeros(length, np.uint8)
    for kind, start, end in spans:
        tags[start:end] = 2 * kinds.index(kind) + 2
        tags[start : min(start + 1, end)] = 2 * kinds.index(kind) + 1
    return tags


def train_tagger(
    symbols: np.ndarray, tags: np.ndarray, kinds: Sequence[str], steps: int
) -> Tagger:
    """Train a tagger with Adam on equal-length windows, one per row.

    The loss is the CRF loss plus a per-character cross-entropy, which keeps the emission scores
    meaningful as probabilities. A symbol's embedding is the sum of its own and that of its character
    class, so what is learnt about common letters generalizes to rare ones. With no training
    windows, the tagger detects no spans.
    """
    rng = np.random.default_rng(0)
    n_tags = 2 * len(kinds) + 1
    char_classes = [_char_class(chr(code)) for code in range(128)] + list(
        range(len(_CHAR_CLASS_CHECKS))
    )
    features = np.hstack(
        [np.eye(_N_SYMBOLS), np.eye(len(_CHAR_CLASS_CHECKS))[char_classes]]
    ).astype(np.float32)
    weights = Lstm.random(features.shape[1], n_tags, EMBEDDING_DIM, HIDDEN_UNITS, rng)
    weights.embedding[[code for code in range(128) if chr(code).isalnum()]] = 0
    weights.embedding[128:_N_SYMBOLS] = 0
    weights.bias[crf.OUTSIDE] = 3
    transitions = np.zeros((n_tags, n_tags), np.float32)
    optimizer = _Adam([*weights, transitions])
    for step in range(steps if len(symbols) else 0):
        batch_indices = rng.integers(len(symbols), size=TRAINING_BATCH_SIZE)
        inputs = symbols[batch_indices].T
        targets = tags[batch_indices].T
        activations = []
        network = weights._replace(embedding=features @ weights.embedding)
        scores = network.scores(inputs, activations)
        grad_scores, grad_transitions = crf.gradients(scores, transitions, targets)
        grad_scores += crf.softmax(scores) - crf.one_hot(targets, n_tags)
        grad_network = network.gradients(inputs, activations, grad_scores)
        grad_weights = grad_network._replace(
            embedding=features.T @ grad_network.embedding
        )
        learning_rate = LEARNING_RATE * min(1, 3 * (1 - step / steps))
        optimizer.step([*grad_weights, grad_transitions], learning_rate)
        transitions.clip(-MAX_TRANSITION, MAX_TRANSITION, out=transitions)
    return Tagger(
        kinds, weights._replace(embedding=features @ weights.embedding), transitions
    )


class _Adam:
    DECAYS = 0.9, 0.98

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._n_steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        mean_rate, square_rate = [
            (1 - decay) / (1 - decay**self._n_steps) for decay in self.DECAYS
        ]
        for (param, mean, mean_square), gradient in zip(self._state, gradients):
            mean += mean_rate * (gradient - mean)
            mean_square += square_rate * (gradient**2 - mean_square)
            param -= learning_rate * mean / (np.sqrt(mean_square) + 1e-3)


def _expand_to_digit_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Expand a span that starts or ends inside a run of digits to cover the whole run."""
    while start > 0 and text[start - 1 : start + 1].isdigit():
        start -= 1
    while end < len(text) and text[end - 1 : end + 1].isdigit():
        end += 1
    return start, end


def _char_class(character: str) -> int:
    return next(
        index for index, check in enumerate(_CHAR_CLASS_CHECKS) if check(character)
    )


@cache
def _symbol_table() -> np.ndarray:
    return np.array(
        [*range(128), *[128 + _char_class(chr(code)) for code in range(128, 2**16)]],
        np.uint8,
    )
