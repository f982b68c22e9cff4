"""NumPy utilities for Arrow batches: ragged array views, tokenization and hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from one slice of text to fit in the CPU cache.
SLICE_BYTES = 1 << 19
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Tokenization tables that map each byte to a class. A word is a run of bytes of the same nonzero class.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
WITH_PUNCTUATION = bytes(
    non_space + alnum for non_space, alnum in zip(NON_WHITESPACE, ALPHANUMERIC)
)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``max_size`` bytes or elements of ``column`` (of its first field, for a struct)."""
    for batch in batches:
        values = (
            batch[column].field(0)
            if pa.types.is_struct(batch[column].type)
            else batch[column]
        )
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for row_slice in split_by_size(sizes.fill_null(0).to_numpy() + 128, max_size):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, in 8-byte blocks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(start: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.astype(np.uint64)
        unused_bits = (8 - np.minimum(bytes_left, 8)) * 8
        return mix64(mix64(blocks[start] << unused_bits) + bytes_left * GOLDEN_GAMMA)

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    tail_hashes = hash_block(
        np.repeat(starts[long_spans], n_tail_blocks) + block_offsets,
        np.repeat(lengths[long_spans], n_tail_blocks) - block_offsets,
    )
    hashes[long_spans] += Ragged(tail_hashes, lengths_to_offsets(n_tail_blocks)).sums()
    return hashes


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
    ) -> "Ragged":
        """View a list, string or binary column as values of ``dtype``. Nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if pa.types.is_list(column.type):
            lengths = pc.list_value_length(column).fill_null(0).to_numpy()
            return cls(
                column.flatten().to_numpy().view(dtype), lengths_to_offsets(lengths)
            )
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, rows: list[np.ndarray]) -> "Ragged":
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return map(self.row, range(len(self.offsets) - 1))

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def sums(self) -> np.ndarray:
        is_nonempty = self.offsets[:-1] < self.offsets[1:]
        nonempty_sums = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums

    def as_lists(self, dtype: np.dtype | str) -> pa.Array:
        """Convert to an Arrow list array. ``dtype`` must be signed because Spark has no unsigned integers."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.astype(dtype, copy=False)
        )

    def as_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in column.cast(pa.large_binary()).to_pylist()
    ]


def code_points(texts: list[str]) -> Ragged:
    """Return the Unicode code points of each text, padded with one space on each side."""
    padded = "".join(f" {text} " for text in texts)
    return Ragged(
        np.frombuffer(padded.encode("utf-32-le"), "<u4"),
        lengths_to_offsets([len(text) + 2 for text in texts]),
    )


class TokenizedTexts:
    """Texts split into ASCII-lowercased words. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, column: pa.Array, byte_class_table: bytes):
        texts = Ragged.of(column)
        lowercased = texts.values.tobytes().lower()
        byte_classes = np.frombuffer(lowercased.translate(byte_class_table), np.uint8)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[texts.offsets] = True
        self._data = np.frombuffer(lowercased, np.uint8)
        self._in_word = byte_classes > 0
        self._starts = np.flatnonzero(is_boundary[:-1] & self._in_word)
        self._lengths = (
            np.flatnonzero(is_boundary[1:] & self._in_word) + 1 - self._starts
        )
        self.offsets = np.searchsorted(self._starts, texts.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self._data, self._starts, self._lengths)

    def spellings(self) -> pa.Array:
        return Ragged(
            self._data[self._in_word], lengths_to_offsets(self._lengths)
        ).as_bytes()
