"""Re-Pair (Larsson and Moffat, "Off-line dictionary-based compression", 2000) for the token ids of one shard."""

import struct
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# A rule takes three integers to store, so it only saves space if used at least four times.
MIN_PAIR_COUNT = 4
# Each pass replaces all pairs whose count is at least this fraction of the highest count.
PASS_SHARE = 1 / 32
# Stop once a pass at the MIN_PAIR_COUNT threshold replaces less than this fraction of the sequence.
MIN_GAIN = 0.03

_HASH_BITS = 18
_MULTIPLIER = np.uint32(0x9E3779B1)
_MAGIC = b"RPG1"
_HEADER = "<BQ"
_HEADER_BYTES = struct.calcsize(_HEADER)


class Grammar(NamedTuple):
    """A sequence of symbols and the rules that expand it to token ids.

    A symbol ``s < len(alphabet)`` is a terminal for token ``alphabet[s]``. Any other symbol refers to rule
    ``r = s - len(alphabet)``, which expands to ``left[r]`` followed by ``right[r]``, or ``lengths[r]`` tokens in total.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, tokens: np.ndarray) -> "Grammar":
        """Repeatedly replace the most frequent pairs with new symbols until a pass yields little compression."""
        is_present = np.bincount(tokens) > 0
        alphabet = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present) - 1).astype(np.uint32)[tokens]
        left = sequence[:0]
        right = sequence[:0]
        lengths = np.ones(len(alphabet), np.int64)
        should_continue = True
        while should_continue:
            positions, min_count = _find_replacement_positions(sequence, len(lengths))
            should_continue = len(positions) > (
                MIN_GAIN * len(sequence) if min_count == MIN_PAIR_COUNT else 0
            )
            pairs = sequence[positions].astype(np.int64) << 32 | sequence[positions + 1]
            runs = run_offsets(pairs)
            new_left = sequence[positions[runs[:-1]]]
            new_right = sequence[positions[runs[:-1]] + 1]
            sequence[positions] = np.repeat(
                len(lengths) + np.arange(len(new_left)), np.diff(runs)
            )
            sequence = np.delete(sequence, positions + 1)
            left = np.append(left, new_left)
            right = np.append(right, new_right)
            lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
        return cls(alphabet, left, right, lengths[len(alphabet) :], sequence)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress tokens ``start`` to ``stop``, using the stored lengths to skip symbols outside that range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate(
            [np.ones(n_terminals, np.int64), self.lengths.astype(np.int64)]
        )
        offsets = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        needs_trimming = offsets[first] < start or offsets[last] > stop
        symbols = self.sequence[first:last].astype(np.int64)
        positions = offsets[first:last] - start
        expanded = np.empty(stop - start, np.int64)
        while len(symbols):
            # Nonterminals written here are overwritten by their expansions in later iterations.
            expanded[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rules = symbols[nonterminal_indices] - n_terminals
            positions = positions[nonterminal_indices]
            symbols = np.concatenate(
                [self.left[rules], self.right[rules]], dtype=np.int64
            )
            positions = np.concatenate(
                [positions, positions + lengths[symbols[: len(rules)]]]
            )
            if needs_trimming:
                in_range = (positions < len(expanded)) & (
                    positions + lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
        return self.alphabet.astype(np.uint32)[expanded]

    def to_bytes(self) -> bytes:
        """Serialize as ``RPG1`` followed by each field's width (1 byte), count (8 bytes) and values, little-endian."""
        parts = [_MAGIC]
        for values in self:
            width = np.min_scalar_type(int(values.max(initial=0))).itemsize
            parts += [
                struct.pack(_HEADER, width, len(values)),
                values.astype(f"<u{width}").tobytes(),
            ]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        if data[: len(_MAGIC)] != _MAGIC:
            raise ValueError("These bytes are not a token grammar")
        fields, offset = [], len(_MAGIC)
        for _ in cls._fields:
            width, count = struct.unpack_from(_HEADER, data, offset)
            fields.append(
                np.frombuffer(data, f"<u{width}", count, offset + _HEADER_BYTES)
            )
            offset += _HEADER_BYTES + width * count
        return cls(*fields)


def _find_replacement_positions(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, int]:
    """Return the start positions of the pairs to replace next, grouped by pair, and the count threshold used.

    When two pairs overlap, the more frequent one takes priority.
    """
    position_bits = len(sequence).bit_length()
    symbol_bits = n_symbols.bit_length()
    if len(sequence) < 2 * MIN_PAIR_COUNT or position_bits + 2 * symbol_bits > 63:
        return np.empty(0, np.int64), MIN_PAIR_COUNT
    # Hash bucket counts are an upper bound on pair counts, so most pairs can be pruned before sorting.
    hashes = (
        (sequence[:-1] * _MULTIPLIER + sequence[1:]) * _MULTIPLIER >> (32 - _HASH_BITS)
    ).astype(np.intp)
    hash_counts = np.bincount(hashes)
    min_count = max(MIN_PAIR_COUNT, int(hash_counts.max() * PASS_SHARE))
    is_candidate = (hash_counts >= min_count).take(hashes)
    is_candidate[_find_self_overlaps(sequence)] = False
    positions = np.flatnonzero(is_candidate)

    # Pack pair and position into one key so that a single sort yields both the counts and the positions.
    keys = (
        sequence.take(positions).astype(np.int64) << symbol_bits
        | sequence[1:].take(positions)
    ) << position_bits | positions
    keys.sort()
    runs = run_offsets(keys >> position_bits)
    counts = np.diff(runs)
    frequent = np.flatnonzero(counts >= min_count)
    frequent = frequent[np.argsort(counts[frequent], kind="stable")]
    positions = keys[concat_ranges(runs[frequent], counts[frequent])] & (
        (1 << position_bits) - 1
    )
    ranks = np.repeat(np.arange(1, len(frequent) + 1, dtype=np.int32), counts[frequent])

    rank_by_position = np.zeros(len(sequence), np.int32)
    rank_by_position[positions] = ranks
    has_priority = (ranks > rank_by_position[positions - 1]) & (
        ranks > rank_by_position[positions + 1]
    )
    positions = positions[has_priority]
    ranks = ranks[has_priority]
    return positions[np.bincount(ranks)[ranks] >= MIN_PAIR_COUNT], min_count


def _find_self_overlaps(sequence: np.ndarray) -> np.ndarray:
    """Return every second pair position in runs of one symbol, so ``aaaa`` counts as two ``aa`` pairs, not three."""
    repeat_positions = np.flatnonzero(sequence[:-1] == sequence[1:])
    run_lengths = np.diff(
        run_offsets(repeat_positions - np.arange(len(repeat_positions)))
    )
    return repeat_positions[
        concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 1
    ]
