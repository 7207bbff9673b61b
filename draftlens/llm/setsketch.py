"""SetSketch (Ertl, 2021): a compact, mergeable, locality-sensitive sketch for sets.

Each element has an exponentially distributed value per register. A register stores the minimum over
the set, quantized to powers of ``BASE`` so that it fits in two bytes.
"""

import numpy as np

from draftlens.llm import ragged
from draftlens.llm.words import GOLDEN_RATIO, mix64

BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = (1 << 16) - 1
_REGISTERS_PER_BATCH = 1 << 14
_BISECTIONS = 12


def compute_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute a row of ``n_registers`` values for each set of 64-bit hashes. Empty sets yield all zeros."""
    offsets = ragged.offsets(sizes)
    sketches = np.zeros((len(sizes), n_registers), "<u2")
    for batch in ragged.slice_by_weight(
        np.full(len(sizes), n_registers), _REGISTERS_PER_BATCH
    ):
        minima = _compute_register_minima(
            elements[offsets[batch.start] : offsets[batch.stop]],
            sizes[batch],
            n_registers,
        )
        sketches[batch] = np.clip(
            np.floor(1 - np.log(minima) / np.log(BASE)), 0, _MAX_REGISTER_VALUE
        )
    return sketches


def _compute_register_minima(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute the minimum value per register for each set.

    Each element seeds ascending, exponentially spaced points that are assigned to random registers.
    Sampling stops once they exceed every minimum of the element's set, so a large set costs about
    one point per element instead of one per element and register.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_idx = ragged.row_indices(sizes)
    last_point = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        steps = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64) + 1
        bits = mix64(elements + (steps * GOLDEN_RATIO)[:, None])
        gaps = np.log(((bits >> 16).view(np.int64) + 0.5) / (1 << 48)) / (
            -RATE * n_registers
        )
        points = last_point + np.cumsum(gaps, axis=0)
        register_idx = ((bits & 0xFFFF).view(np.int64) * n_registers) >> 16
        np.minimum.at(
            minima.ravel(),
            (set_idx * n_registers + register_idx).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_point = points[-1, active]
        n_drawn = n_drawn + len(steps)
    return minima


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of non-empty sets from their sketches and sizes.

    The counts of registers that are larger on the left, larger on the right and equal follow a
    multinomial distribution. The log-likelihood is concave in the similarity, so the
    maximum-likelihood estimate is found by bisection on its derivative.
    """
    n_larger = (left > right).sum(axis=1)
    n_smaller = (left < right).sum(axis=1)
    n_equal = left.shape[1] - n_larger - n_smaller
    left_fraction = left_size / (left_size + right_size)
    low = np.zeros(len(left))
    high = np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        p_larger, d_larger = _larger_register_probability(left_fraction, mid)
        p_smaller, d_smaller = _larger_register_probability(1 - left_fraction, mid)
        derivative = (
            n_larger * d_larger / p_larger
            + n_smaller * d_smaller / p_smaller
            - n_equal * (d_larger + d_smaller) / (1 - p_larger - p_smaller)
        )
        low = np.where(derivative > 0, mid, low)
        high = np.where(derivative > 0, high, mid)
    return (low + high) / 2


def _larger_register_probability(
    size_fraction: np.ndarray, jaccard: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that a set has the larger register, and its derivative in ``jaccard``.

    ``size_fraction`` is the set's size divided by the sum of both set sizes.
    """
    scale = (BASE - 1) / BASE
    scaled_diff = scale * (size_fraction - (1 - size_fraction) * jaccard)
    return -np.log1p(-scaled_diff) / np.log(BASE), -scale * (1 - size_fraction) / (
        (1 - scaled_diff) * np.log(BASE)
    )
