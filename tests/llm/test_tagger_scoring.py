"""Tests that optimized window scoring matches the forward pass used in training."""

import numpy as np
import pytest

from tillworks.llm.kernels import tanh
from tillworks.llm.lstm import Lstm


def test_tanh_approximation_is_accurate_and_bounded():
    values = np.float32([*np.linspace(-12, 12, 20_001), -1e30, 1e30])
    out, *scratch = np.empty((3, len(values)), np.float32)
    assert abs(tanh(values, out, scratch) - np.tanh(values)).max() < 1e-4
    assert abs(out).max() <= 1


@pytest.mark.parametrize("margin", [0, 1, 8])
def test_middle_scores_match_full_window_scores(margin):
    rng = np.random.default_rng(0)
    network = Lstm.random(20, 5, 8, 16, rng)
    symbols = rng.integers(20, size=(60, 7))
    expected = network.scores(symbols)[margin : len(symbols) - margin]
    assert network.middle_scores(symbols, margin) == pytest.approx(expected, abs=3e-4)
