"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each set element seeds a stream of points with exponential spacings, and each point is assigned to a random register.
A register stores the negated logarithm of its minimum point, quantized to 16 bits, so smaller points give larger
values. The sketch of a union is the element-wise maximum of the sketches, and the probability that two sets match
in a register is at least their Jaccard similarity.
"""

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, offsets_to_parent_indices

REGISTER_DTYPE = np.dtype("<u2")
# The paper's base and rate for 16-bit registers, which support cardinalities from 1 to 10^18.
BASE, RATE = 1.001, 20.0

_SIMILARITY_GRID = np.linspace(0, 1, 41)


def sketch(sets: Ragged, n_registers: int) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes. An empty set gives all zeros."""
    minima = np.full((len(sets.lengths), n_registers), np.inf)
    seeds = sets.values
    set_ids = offsets_to_parent_indices(sets.offsets)
    last_points, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        steps = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)[
            :, None
        ]
        random_bits = mix64(seeds + steps * GOLDEN_GAMMA)
        spacings = -np.log((random_bits.astype(np.uint32) + 0.5) / 2**32)
        points = last_points + np.cumsum(spacings, axis=0)
        register_ids = (
            (random_bits >> np.uint64(32)) * np.uint64(n_registers) >> np.uint64(32)
        ).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_ids).ravel(),
            points.ravel(),
        )
        # Points only increase, so a stream that exceeds every register minimum of its set can stop early.
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        seeds = seeds[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn = n_drawn + len(steps)
    values = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return np.clip(values, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets, given their sketches."""
    return np.maximum(first, second)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the query's Jaccard similarity to each candidate, with the evidence that it is below ``threshold``.

    Uses the paper's joint maximum-likelihood estimator, based on both cardinalities and the counts of greater,
    smaller and equal registers. The evidence is the log-likelihood ratio of the estimate to the threshold, or 0 if
    the estimate is at or above the threshold.
    """
    n_greater = (query > candidates).sum(axis=1)[:, None]
    n_smaller = (query < candidates).sum(axis=1)[:, None]
    query_fraction = (query_size / (query_size + candidate_sizes))[:, None]
    candidate_fraction = 1 - query_fraction
    max_similarity = np.minimum(
        query_fraction / candidate_fraction, candidate_fraction / query_fraction
    )
    similarity = np.minimum(np.append(_SIMILARITY_GRID, threshold), max_similarity)

    def prob_greater(fraction: np.ndarray, other_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(
            (other_fraction * similarity - fraction) * (1 - 1 / BASE)
        ) / np.log(BASE)

    p_gt = prob_greater(query_fraction, candidate_fraction)
    p_lt = prob_greater(candidate_fraction, query_fraction)
    outcomes = [
        (n_greater, p_gt),
        (n_smaller, p_lt),
        (len(query) - n_greater - n_smaller, 1 - p_gt - p_lt),
    ]
    log_likelihood = sum(
        count * np.log(np.maximum(probability, 1e-12))
        for count, probability in outcomes
    )
    estimates = similarity[np.arange(len(candidates)), log_likelihood.argmax(axis=1)]
    return estimates, np.where(
        estimates < threshold, log_likelihood.max(axis=1) - log_likelihood[:, -1], 0.0
    )
