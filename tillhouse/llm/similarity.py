"""Near-duplicate criteria and locality-sensitive hashing (LSH) search over a bounded number of texts in one task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm import setsketch
from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    NON_WHITESPACE,
    Ragged,
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# A candidate pair is pruned before the exact check only if its sketches give at least this log-likelihood ratio, in
# nats, against a match. About one true match in a hundred million is pruned.
PRUNING_EVIDENCE_THRESHOLD = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    A pair is a candidate if it collides in any of ``bands`` LSH bands of ``band_registers`` registers each. See
    :meth:`chance_of_missing`.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_registers: int = 6

    def chance_of_missing(self) -> float:
        """Return the LSH false negative probability at the threshold: 5e-7 by default, and far lower above it."""
        return (1 - (self.percent / 100) ** self.band_registers) ** self.bands

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's sorted, distinct 64-bit shingle hashes. Too few words give a single shorter shingle."""
        words = TokenizedTexts(texts, NON_WHITESPACE)
        counts = np.diff(words.offsets)
        padding = self.shingle_words - 1
        # Zero padding fills out short texts and prevents shingles from crossing text boundaries.
        starts = lengths_to_offsets(counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = words.hashes()
        shingles = padded[: starts[-1]]
        for offset in range(1, self.shingle_words):
            shingles = mix64(shingles) + padded[offset : starts[-1] + offset]
        stops = starts[:-1] + np.maximum(counts - padding, counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
        )
        return Ragged.stack(
            [values[run_offsets(values)[:-1]] for values in sorted_shingles]
        )

    def sketch(self, sets: Ragged) -> np.ndarray:
        return setsketch.sketch(sets, self.bands * self.band_registers)

    def connect(
        self, sets: Ragged, registers: np.ndarray, groups: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(high, low)`` edges of a spanning forest that connects the ``groups`` containing similar sets.

        Only sets on different ``sides`` that are not already connected are compared, so a cluster of near
        duplicates takes roughly linear time.
        """
        groups, sizes, unvisited = (
            groups.copy(),
            sets.lengths,
            np.ones(len(groups), bool),
        )
        bucket_ids, buckets = self._buckets(registers)
        encoded = pa.array(sets.values).dictionary_encode()
        id_sets = Ragged(encoded.indices.to_numpy(), sets.offsets)
        in_query = np.zeros(len(encoded.dictionary), bool)
        for query in np.argsort(
            -buckets.lengths[bucket_ids].sum(axis=1), kind="stable"
        ):
            unvisited[query] = False
            shares_band = np.zeros(len(groups), bool)
            shares_band[buckets.take(bucket_ids[query]).values] = True
            candidates = np.flatnonzero(
                shares_band
                & unvisited
                & (groups != groups[query])
                & (sides != sides[query])
            )
            if not len(candidates):
                continue
            _, pruning_evidence = setsketch.estimate_jaccard(
                registers[query],
                sizes[query],
                registers[candidates],
                sizes[candidates],
                self.percent / 100,
            )
            candidates = candidates[pruning_evidence < PRUNING_EVIDENCE_THRESHOLD]

            in_query[id_sets.row(query)] = True
            candidate_sets = id_sets.take(candidates)
            n_shared = Ragged(
                in_query[candidate_sets.values], candidate_sets.offsets
            ).sums()
            in_query[id_sets.row(query)] = False
            matches = candidates[
                100 * n_shared
                >= self.percent * (sizes[query] + sizes[candidates] - n_shared)
            ]
            if len(matches):
                root, *merged_groups = np.unique(groups[[query, *matches]]).tolist()
                groups[np.isin(groups, merged_groups)] = root
                yield from ((group, root) for group in merged_groups)

    def _buckets(self, registers: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return the LSH bucket id for each set and band, and the set indices in each bucket."""
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for offset in range(self.band_registers):
            keys = mix64(keys + registers[:, offset :: self.band_registers])
        _, bucket_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
        members = np.argsort(bucket_ids, axis=None, kind="stable") // self.bands
        return bucket_ids.reshape(keys.shape), Ragged(
            members, lengths_to_offsets(sizes)
        )
