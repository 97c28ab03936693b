"""HyperMinHash sketches (Yu and Weber, 2017), LSH banding and Jaccard similarity estimation.

The first 8 bits of an element's hash select one of 256 buckets. A bucket's 16-bit register stores
its minimum hash as a small float: the count of leading zeros plus one, then ten mantissa bits. The
register of an empty bucket is 0.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from cellcohort.hashing import mix64
from cellcohort.llm.ragged import run_start_mask, row_indices

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
_FLOAT_BITS = 53
# Two redundant bands let a sketch skip the hot band keys caused by boilerplate.
_TARGET_SHARED_BANDS = 3


def compute_sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each row of sorted 64-bit hashes."""
    buckets = hashes >> (64 - BUCKET_BITS)
    is_bucket_min = run_start_mask(buckets, bounds)
    remaining_bits = (hashes[is_bucket_min] << BUCKET_BITS >> (64 - _FLOAT_BITS)) | 1
    fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
    leading_zeros = _FLOAT_BITS - exponent
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(bounds) - 1, BUCKETS), np.uint16)
    values = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    registers[row_indices(bounds)[is_bucket_min], buckets[is_bucket_min]] = values
    return registers


def expected_collisions(size: float, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponential, with the set's size per bucket as its
    rate. Two minima collide if they have the same exponent and mantissa.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    total_rates = rate + other_rates
    scales = 0.5 ** np.arange(1, _FLOAT_BITS + 1)
    interval_probs = np.exp(-total_rates * scales) - np.exp(-2 * total_rates * scales)
    collision_probs = (
        rate
        * other_rates
        / total_rates
        * interval_probs
        * np.ldexp(scales, -MANTISSA_BITS)
    )
    return BUCKETS * collision_probs.sum(axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    size: float,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate a non-empty set's Jaccard similarity to other sets, correcting for collisions."""
    is_filled = registers > 0
    match_counts = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    union_counts = np.count_nonzero((other_registers > 0) | is_filled, axis=1)
    return (
        np.maximum(match_counts - expected_collisions(size, other_sizes), 0)
        / union_counts
    )


def binomial_lower_bound(trials: int, success_prob: float, miss_rate: float) -> int:
    """Return the largest k such that P(X < k) <= ``miss_rate`` for a binomial variable X."""
    pmf = (
        math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials)
    )
    return sum(cumulative_prob <= miss_rate for cumulative_prob in accumulate(pmf))


@dataclass(frozen=True)
class Banding:
    """LSH bands of ``width`` registers; similar sets should match in at least ``shared`` bands."""

    width: int
    shared: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose the widest bands with a false negative rate <= ``miss_rate`` at ``threshold``."""
        for width in range(16, 0, -1):
            min_shared = binomial_lower_bound(
                BUCKETS // width, threshold**width, miss_rate
            )
            if min_shared >= _TARGET_SHARED_BANDS:
                return cls(width, min_shared)
        raise ValueError(
            f"{BUCKETS} registers cannot find a similarity as low as {threshold}"
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit band keys for each sketch."""
        num_bands = BUCKETS // self.width
        values = _densify(registers)[:, : num_bands * self.width].astype(np.uint64)
        positions = np.arange(values.shape[1], dtype=np.uint64) << 32
        return (
            mix64(values | positions)
            .reshape(-1, num_bands, self.width)
            .sum(axis=2)
            .view(np.int64)
        )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones, so short texts do not all collide on empty bands.

    Each bucket keeps its own register if filled, and otherwise probes the other buckets in its own
    random order (Shrivastava, 2017). The result packs the source bucket index above the register.
    """
    bucket_ids = np.arange(BUCKETS, dtype=np.uint32)
    priorities = np.random.default_rng(0).integers(
        1, 1 << 24, (BUCKETS, BUCKETS), np.uint32
    )
    np.fill_diagonal(priorities, 0)
    candidates = priorities << BUCKET_BITS | bucket_ids[:, None]
    source_buckets = np.tile(bucket_ids, (len(registers), 1))
    is_filled = registers > 0
    for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
        source_buckets[row] = candidates[is_filled[row]].min(axis=0) % BUCKETS
    return source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)
