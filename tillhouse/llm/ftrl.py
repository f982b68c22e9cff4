"""Task-local multinomial logistic regression on hashed TF-IDF character n-grams.

The optimizer is FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013), whose L1 penalty
leaves most weights exactly zero.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    Ragged,
    code_points,
    offsets_to_parent_indices,
    run_offsets,
    decode_strings,
)
from tillhouse.llm.training import softmax

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
LONGEST_NGRAM = 3

_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A CSR matrix with one row per text. Row ``i`` holds entries ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to L2-normalized TF-IDF vectors with sublinear term frequency."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf.take(self.features)
        norms = np.sqrt(Ragged(values * values, self.offsets).sums())
        return self._replace(
            values=values / np.repeat(np.maximum(norms, 1e-9), np.diff(self.offsets))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each class's weights."""
        return np.stack(
            [
                Ragged(row.take(self.features) * self.values, self.offsets).sums()
                for row in weights
            ],
            1,
        )


def ngram_counts(column: pa.Array) -> SparseRows:
    """Count hashed character n-grams of length 1 to :data:`LONGEST_NGRAM` over each full, lowercased text."""
    chars = code_points([text.lower() for text in decode_strings(column)])
    key_dtype = np.min_scalar_type(max(2**31, len(column) + 1 << FEATURE_BITS))
    row_prefixes = (np.arange(len(column) + 1) << FEATURE_BITS).astype(key_dtype)
    key_prefixes = np.repeat(row_prefixes[:-1], chars.lengths)
    hashes = np.zeros(len(key_prefixes) + 1, np.uint32)
    keys = []
    for char_offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + chars.values[char_offset:]) * _MULTIPLIER
        hashes ^= hashes >> 15
        keys.append(hashes & np.uint32(FEATURES - 1) | key_prefixes[: len(hashes)])
        for overlap in range(char_offset):
            # N-grams that cross into the next text get a sentinel key, which sorts last and is dropped below.
            keys[-1][chars.offsets[1:-1] - 1 - overlap] = row_prefixes[-1]
    keys = np.concatenate(keys)
    keys.sort()
    runs = run_offsets(keys[: np.searchsorted(keys, row_prefixes[-1])])
    unique_keys = keys[runs[:-1]]
    return SparseRows(
        (unique_keys & (FEATURES - 1)).astype(np.intp),
        np.diff(runs),
        np.searchsorted(unique_keys, row_prefixes),
    )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with learning rate ``alpha / (beta + sqrt(sum of squared gradients))`` and elastic-net penalties.

    The optimizer state is an array of shape ``(2, classes, features)`` that holds the adjusted gradient sums and
    the sums of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, grad_sq_sums = state
        soft_thresholded = np.sign(grad_sums) * np.maximum(
            np.abs(grad_sums) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )

    def update(self, state: np.ndarray, batch: SparseRows, labels: np.ndarray) -> None:
        """Apply one mini-batch update to ``state`` in place, changing only the features present in the batch."""
        active_features, local_indices = np.unique(batch.features, return_inverse=True)
        grad_sums, grad_sq_sums = active_state = state[:, :, active_features]
        weights = self.weights(active_state)
        errors = softmax(batch._replace(features=local_indices).times(weights))
        errors[np.arange(len(labels)), labels] -= 1
        row_indices = offsets_to_parent_indices(batch.offsets)
        gradient = np.stack(
            [
                np.bincount(
                    local_indices,
                    error[row_indices] * batch.values,
                    len(active_features),
                )
                for error in errors.T
            ]
        )
        new_grad_sq_sums = grad_sq_sums + gradient**2
        sigma = (np.sqrt(new_grad_sq_sums) - np.sqrt(grad_sq_sums)) / self.alpha
        state[:, :, active_features] = (
            grad_sums + gradient - sigma * weights,
            new_grad_sq_sums,
        )
