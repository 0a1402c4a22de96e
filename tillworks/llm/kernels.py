"""Fast float32 approximations of the two functions that dominate scoring time.

NumPy vectorizes addition and multiplication on every CPU, but on ARM its `tanh` and `exp2` cost as
much as twenty such operations. Both kernels work in place, using same-shape `scratch` buffers.
"""

from collections.abc import Sequence

import numpy as np


def _as_0d_arrays(*scalars: float) -> tuple[np.ndarray, ...]:
    """Wrap scalars in 0-d arrays to avoid NumPy's per-call conversion overhead."""
    return tuple(np.array(scalar, np.float32) for scalar in scalars)


# Minimax coefficients, highest degree first. The numerators have an implicit leading 1.
_TANH_LIMITS = _as_0d_arrays(-5, 5)
_TANH_NUMERATOR = _as_0d_arrays(155.31864, 1526.59439)
_TANH_DENOMINATOR = _as_0d_arrays(19.2983252, 663.436471, 1526.88434)
_POWER_NUMERATOR = _as_0d_arrays(5.84297333, 25.103921, 72.4256383, 104.491857)
_POWER_DENOMINATOR = 104.491934

# Adding the bias rounds a float to an integer, left as a biased exponent in the low-order bits.
_FRACTION_BITS = 23
_ROUNDING_BIAS = np.array(1.5 * 2**_FRACTION_BITS + 127, np.float32)

MAX_EXPONENT = 100


def tanh(
    values: np.ndarray, out: np.ndarray, scratch: Sequence[np.ndarray]
) -> np.ndarray:
    """Approximate tanh to within 0.0001, writing to `out`. Requires two `scratch` buffers."""
    squares, terms = scratch
    values.clip(*_TANH_LIMITS, out=out)
    np.multiply(out, out, out=squares)
    out *= _polynomial(squares, _TANH_NUMERATOR, terms)
    np.multiply(squares, _TANH_DENOMINATOR[0], out=terms)
    terms += _TANH_DENOMINATOR[1]
    terms *= squares
    terms += _TANH_DENOMINATOR[2]
    out /= terms
    return out


def sum_powers_of_two(
    exponents: np.ndarray, scratch: Sequence[np.ndarray]
) -> np.ndarray:
    """Approximate the row-wise sum of `2 ** exponents` to within a relative error of 4e-6.

    `exponents` must be within +/-`MAX_EXPONENT` and is overwritten. Requires two `scratch` buffers.
    """
    rounded, terms = scratch
    np.add(exponents, _ROUNDING_BIAS, out=rounded)
    exponents -= np.subtract(rounded, _ROUNDING_BIAS, out=terms)
    bits = rounded.view(np.int32)
    bits <<= _FRACTION_BITS
    return (
        np.vecdot(_polynomial(exponents, _POWER_NUMERATOR, terms), rounded)
        / _POWER_DENOMINATOR
    )


def _polynomial(values: np.ndarray, coefficients: tuple, out: np.ndarray) -> np.ndarray:
    np.add(values, coefficients[0], out=out)
    for coefficient in coefficients[1:]:
        out *= values
        out += coefficient
    return out
