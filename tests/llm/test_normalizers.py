"""Test that float32 probabilities match float64, even for large logits."""

from dataclasses import replace

import numpy as np
import pytest

from tillworks.llm.kernels import MAX_EXPONENT, sum_powers_of_two
from tillworks.llm.log_bilinear import LogBilinear


def test_powers_of_two_are_accurate_across_exponent_range():
    exponents = np.linspace(-MAX_EXPONENT, MAX_EXPONENT, 20_001, dtype=np.float32)[
        :, None
    ]
    expected = np.exp2(exponents[:, 0].astype(float))
    actual = sum_powers_of_two(exponents, np.empty((2, *exponents.shape), np.float32))
    assert abs(actual / expected - 1).max() < 4e-6


@pytest.mark.parametrize("spread", [0.3, 5])
def test_float32_probabilities_match_float64(spread):
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(np.arange(512), 2, 4)
    network_f32 = network.with_parameters(
        rng.normal(0, spread, len(network.parameters))
    )
    network_f64 = replace(network_f32, parameters=network_f32.parameters.astype(float))
    batch = rng.integers(512, size=(150, 2)), rng.integers(512, size=150)
    expected = network_f64.log10_probabilities(*batch)
    assert network_f32.log10_probabilities(*batch) == pytest.approx(
        expected, rel=1e-5, abs=1e-4
    )
