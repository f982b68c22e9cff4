"""Posting lists for one segment of a positional inverted index, holding the sorted positions of each term.

Positions are numbered consecutively across all documents in the segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    ALPHANUMERIC,
    Ragged,
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_by_size,
)

POSITION_DTYPE = np.dtype("<u4")
# Maximum number of candidates (occurrences of each phrase's rarest term) to check per batch.
CANDIDATE_BATCH_SIZE = 1 << 18

_STRIDE, _NOWHERE = 1 << 34, 1 << 33


def build_inverted_index(texts: pa.Array) -> tuple[np.ndarray, pa.Array, Ragged]:
    """Return the word count of each text, the term dictionary, and the posting list of each term."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    encoded = words.spellings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids * _STRIDE + np.arange(len(term_ids))).astype(
        POSITION_DTYPE
    )
    return (
        np.diff(words.offsets),
        encoded.dictionary,
        Ragged(positions, lengths_to_offsets(np.bincount(term_ids))),
    )


class Postings:
    """Posting lists for a set of terms in one segment, whose documents start at ``doc_offsets``."""

    def __init__(self, posting_lists: Ragged, doc_offsets: np.ndarray):
        self._lists = posting_lists
        self._counts = posting_lists.lengths
        self._doc_offsets = doc_offsets
        # Flatten the lists into one sorted array, so a single binary search can look up any mix of terms.
        keys = (
            offsets_to_parent_indices(posting_lists.offsets) * _STRIDE
            + posting_lists.values
        )
        self._keys = np.concatenate(
            [[-_STRIDE], keys, [len(posting_lists.offsets) * _STRIDE]]
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_offsets, positions, "right") - 1

    def match(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Match equal-length phrases, yielding batches of phrase indices, first positions and last positions.

        A match is a minimal span within one document that has the terms in order, with at most ``slop`` extra words.
        Candidates come from the rarest term and are intersected with the other terms in order of increasing frequency.
        """
        frequency_order = np.argsort(self._counts[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in split_by_size(self._counts[rarest_terms], CANDIDATE_BATCH_SIZE):
            occurrences = self._lists.take(rarest_terms[batch])
            phrase_idx = batch.start + offsets_to_parent_indices(occurrences.offsets)
            anchor = occurrences.values.astype(np.int64)
            for rank in range(1, phrases.shape[1]):
                term_idx = frequency_order[phrase_idx, rank]
                offset = term_idx - frequency_order[phrase_idx, 0]
                min_position = anchor + offset - slop * (offset < 0)
                in_range = (
                    self._next(phrases[phrase_idx, term_idx], min_position)
                    <= min_position + slop
                )
                phrase_idx = phrase_idx[in_range]
                anchor = anchor[in_range]
            if slop:
                spans = self._tighten(
                    phrases[phrase_idx], anchor, frequency_order[phrase_idx, 0]
                )
                phrase_idx, first, last = np.unique(
                    np.stack([phrase_idx, *spans]), axis=1
                )
            else:
                first = anchor - frequency_order[phrase_idx, 0]
                last = first + phrases.shape[1] - 1
            is_match = (last - first < phrases.shape[1] + slop) & (
                self.document_at(first) == self.document_at(last)
            )
            yield phrase_idx[is_match], first[is_match], last[is_match]

    def _tighten(
        self, terms: np.ndarray, anchor: np.ndarray, anchor_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find each anchor's minimal span by scanning back to the first term, forward to the last, then back again."""
        reverse_indices = range(terms.shape[1] - 2, -1, -1)
        last = anchor
        for term_idx in reverse_indices:
            last = np.where(
                term_idx < anchor_idx,
                self._previous(terms[:, term_idx], last - 1),
                last,
            )
        for term_idx in range(1, terms.shape[1]):
            last = self._next(terms[:, term_idx], last + 1)
        first = last
        for term_idx in reverse_indices:
            first = self._previous(terms[:, term_idx], first - 1)
        return first, last

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or a sentinel past the segment if none exists."""
        next_keys = self._keys[np.searchsorted(self._keys, terms * _STRIDE + positions)]
        return np.minimum(next_keys - terms * _STRIDE, _NOWHERE)

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        previous_keys = self._keys[
            np.searchsorted(self._keys, terms * _STRIDE + positions, "right") - 1
        ]
        return np.maximum(previous_keys - terms * _STRIDE, -_NOWHERE)
