"""Deterministic pseudorandom numbers for tasks, derived from 64-bit hashes of row ids."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def uniform_draws(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Draw uniformly from the open interval (0, 1), one row per salt and one column per hash."""
    return ((mix64(hashes ^ salts[:, None]) >> 12) + 0.5) / 2**52
