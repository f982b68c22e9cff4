"""Content-defined chunking with a gear rolling hash (Xia et al., "FastCDC", 2016), splitting at its local minima.

A chunk boundary depends only on the few words around it, so an insertion only affects nearby boundaries and a
passage is chunked the same way wherever it appears. Whitespace runs are collapsed to a single space, so line
wrapping and indentation have no effect either.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    NON_WHITESPACE,
    Ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Rolling window size in bytes. The 16-bit hash shifts left by one bit per byte, so older bytes drop out.
WINDOW = 16

_GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
_WHITESPACE_TO_SPACE = bytes(
    byte if NON_WHITESPACE[byte] else ord(" ") for byte in range(256)
)
# After this many bytes without whitespace (e.g. Chinese text or encoded data), any character can start a word.
_UNSPACED_BYTES = 32
_UNSPACED_WORD_CHARS = 4


class Chunks(NamedTuple):
    """The ordered chunks of a batch: each chunk's text index, byte length, word count and 64-bit digest."""

    texts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    digests: np.ndarray

    def repeats_within_text(self) -> np.ndarray:
        """Return a mask of the chunks that duplicate an earlier chunk in the same text."""
        keys = (
            self.digests.view(np.uint64) + self.texts.astype(np.uint64) * GOLDEN_GAMMA
        )
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, vectorized by repeatedly doubling the window."""
    hashes, width = _GEAR.take(data), 1
    while width < WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def chunk_texts(column: pa.Array, radius: int) -> Chunks:
    """Split texts before each word where the rolling hash is the minimum within ``radius`` words on either side.

    Chunks average ``2 * radius + 1`` words and have more than ``radius`` unless hashes tie. A boundary never falls
    inside a multi-byte character. Chunk lengths refer to the original texts, including all whitespace.
    """
    texts, source_offsets = _collapse_whitespace(Ragged.of(column))
    chunks = _build_chunks(texts, radius)
    return chunks._replace(
        lengths=np.diff(source_offsets[lengths_to_offsets(chunks.lengths)])
    )


def _collapse_whitespace(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Collapse whitespace runs to one space. Also return each output byte's original offset, plus the end offset."""
    data = np.frombuffer(
        texts.values.tobytes().translate(_WHITESPACE_TO_SPACE), np.uint8
    )
    is_non_space = data != ord(" ")
    keep_mask = np.ones(len(data) + 1, bool)
    np.logical_or(is_non_space[1:], is_non_space[:-1], out=keep_mask[1:-1])
    keep_mask[texts.offsets] = True
    source_offsets = np.flatnonzero(keep_mask)
    return (
        Ragged(data[keep_mask[:-1]], np.searchsorted(source_offsets, texts.offsets)),
        source_offsets,
    )


def _build_chunks(texts: Ragged, radius: int) -> Chunks:
    # Left-pad each text with spaces so that its hashes do not depend on the previous text.
    data = np.frombuffer(
        b"".join(b" " * WINDOW + text.tobytes() for text in texts.rows()), np.uint8
    )
    text_ends = lengths_to_offsets(texts.lengths + WINDOW)[1:]
    text_starts = text_ends - texts.lengths
    hashes = gear_hashes(data)
    is_word_start = _word_starts(data, hashes)
    is_word_start[text_starts[texts.lengths > 0]] = True

    word_starts = np.flatnonzero(is_word_start)
    first_word_indices = np.searchsorted(word_starts, np.append(text_starts, len(data)))
    text_indices = offsets_to_parent_indices(first_word_indices)
    is_boundary = _local_minima(hashes[word_starts - 1], first_word_indices, radius) | (
        word_starts == text_starts[text_indices]
    )
    boundaries = np.flatnonzero(is_boundary)
    chunk_starts = word_starts[boundaries]
    lengths = (
        np.minimum(
            np.append(chunk_starts[1:], len(data)), text_ends[text_indices[boundaries]]
        )
        - chunk_starts
    )
    digests = hash_spans(data, chunk_starts, lengths).view(np.int64)
    return Chunks(
        text_indices[boundaries],
        lengths,
        np.diff(boundaries, append=len(word_starts)),
        digests,
    )


def _word_starts(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    is_non_space = np.frombuffer(data.tobytes().translate(NON_WHITESPACE), bool)
    is_word_start = is_non_space.copy()
    is_word_start[1:] &= ~is_non_space[:-1]
    in_long_run, width = is_non_space.copy(), 1
    while width < _UNSPACED_BYTES:
        in_long_run[width:] = in_long_run[width:] & in_long_run[:-width]
        width *= 2
    run_positions = np.flatnonzero(in_long_run)
    is_char_start = data[run_positions] & 0xC0 != 0x80
    is_word_start[run_positions] = is_char_start & (
        hashes[run_positions - 1] < 2**WINDOW // _UNSPACED_WORD_CHARS
    )
    return is_word_start


def _local_minima(values: np.ndarray, offsets: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of the values that have no smaller value within ``radius`` positions in the same run."""
    counts = np.diff(offsets)
    starts = radius + lengths_to_offsets(counts + radius)
    positions = concat_ranges(starts[:-1], counts)
    padded = np.full(starts[-1], np.iinfo(values.dtype).max, values.dtype)
    padded[positions] = values
    window_min = padded.copy()
    for shift in range(1, radius + 1):
        np.minimum(window_min[shift:], padded[:-shift], out=window_min[shift:])
        np.minimum(window_min[:-shift], padded[shift:], out=window_min[:-shift])
    return values == window_min[positions]
