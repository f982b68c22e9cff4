"""Encode texts with the ``tokenizers`` library, caching results so each distinct word is tokenized only once.

This is about ten times faster than encoding whole texts. It is valid for tokenizers that ignore whitespace and case
and split on punctuation; all others fall back to encoding the unmodified texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import Ragged, lengths_to_offsets, decode_strings
from tillhouse.llm.tokens import TOKEN_DTYPE

# About 40 MB. Frequent words are seen early, so the cache stops growing at this size without evicting.
WORD_CACHE_SIZE = 1_000_000

_WORDS_PER_CALL = 512
_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = "One word's ids,\n2\tx\r!\v?\fAre  \nthe Same. Is It so? It is; Unbreakably so: Yes!"


class WordEncoder:
    """A tokenizer, built from its JSON definition, with a per-word cache of token ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = Ragged(np.empty(0, TOKEN_DTYPE), lengths_to_offsets([]))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        all_bracketed = all(
            len(token.split()) == 1 and token[0] in "<[" and token[-1] in ">]"
            for token in added_tokens
        )
        pieces, ids = self._by_word(pa.array([_PROBE_TEXT]))
        self._is_word_based = all_bracketed and np.array_equal(
            ids.take(pieces.values).values, self._plainly(_PROBE_TEXT)
        )

    def encode(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the piece indices of each text and the token ids of each piece. No special tokens are added."""
        if self._is_word_based:
            return self._by_word(texts)
        pieces = Ragged(np.arange(len(texts)), np.arange(len(texts) + 1))
        return pieces, Ragged.stack(
            [self._plainly(text) for text in decode_strings(texts)]
        )

    def _plainly(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )

    def _by_word(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts, part_offsets = _normalize_and_split_words(Ragged.of(words.dictionary))
        parts = parts.as_bytes().dictionary_encode()
        ids = self._ids_of(parts.dictionary).take(parts.indices.to_numpy())
        pieces = Ragged(
            words.indices.to_numpy(),
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
        )
        return pieces, Ragged(ids.values, ids.offsets[part_offsets])

    def _ids_of(self, words: pa.Array) -> Ragged:
        """Return the token ids of the given distinct words, using the cache where possible."""
        input_positions = (
            pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        )
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[input_positions] = np.arange(len(input_positions))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        is_lower = pc.match_substring_regex(words.take(misses), "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        misses = np.concatenate([misses[is_lower], misses[~is_lower]])
        cache_idx[misses] = len(input_positions) + np.arange(len(misses))

        uncached, id_chunks = words.take(misses), [self._ids]
        for encode, subset in [
            (self._by_model, uncached[: is_lower.sum()]),
            (self._joined, uncached[is_lower.sum() :]),
        ]:
            id_chunks += map(encode, _decode_word_batches(subset))
        ids = [chunk.values for chunk in id_chunks]
        lengths = [chunk.lengths for chunk in id_chunks]
        all_ids = Ragged(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )
        if (
            len(self._words) + len(uncached) <= WORD_CACHE_SIZE
            and len(all_ids.values) <= 8 * WORD_CACHE_SIZE
        ):
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), all_ids
        return all_ids.take(cache_idx[:-1])

    def _by_model(self, words: list[str]) -> Ragged:
        """Encode words containing only a-z, which need no normalisation or pre-tokenization."""
        tokens = list(map(self._tokenizer.model.tokenize, words))
        return Ragged(
            np.array([token.id for word in tokens for token in word], TOKEN_DTYPE),
            lengths_to_offsets([*map(len, tokens)]),
        )

    def _joined(self, words: list[str]) -> Ragged:
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        offsets = np.searchsorted([start for start, _ in encoded.offsets], word_starts)
        return Ragged(np.array(encoded.ids, TOKEN_DTYPE), offsets)


def _decode_word_batches(words: pa.Array) -> Iterator[list[str]]:
    """Yield the words as batches of strings. Decoding a whole batch is much faster than decoding each word."""
    offsets = [*range(0, len(words), _WORDS_PER_CALL), len(words)]
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, words), b" ")
    return (batch.split(" ") for batch in decode_strings(joined))


def _normalize_and_split_words(words: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split words like ``Word,`` into ``word`` and ``,``. Return all parts and each word's offset into them.

    An initial capital is lowercased, or trailing punctuation split off, only when adjacent to a-z, where no
    combining character or other punctuation can be involved.
    """
    data = words.values.copy()
    multibyte_idx = np.flatnonzero(words.lengths > 1)
    first_pos = words.offsets[multibyte_idx]
    last_pos = words.offsets[multibyte_idx + 1] - 1

    def is_letter(positions: np.ndarray, alphabet_start: str) -> np.ndarray:
        return data[positions] - np.uint8(ord(alphabet_start)) < 26

    data[first_pos[is_letter(first_pos, "A") & is_letter(first_pos + 1, "a")]] += ord(
        "a"
    ) - ord("A")
    has_punct = np.isin(
        data[last_pos], list(_TRAILING_PUNCTUATION.encode())
    ) & is_letter(last_pos - 1, "a")
    parts_per_word = 1 + np.bincount(
        multibyte_idx[has_punct], minlength=len(words.lengths)
    )
    return Ragged(
        data,
        np.insert(words.offsets, multibyte_idx[has_punct] + 1, last_pos[has_punct]),
    ), lengths_to_offsets(parts_per_word)
