"""Byte-level BPE with tiktoken and a local rank file. Neither encoding nor decoding requires a shuffle."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Ragged, decode_strings
from tillhouse.llm.frames import (
    add_columns,
    map_texts,
    repartition_if_small,
    text_or_empty,
)
from tillhouse.llm.tokens import (
    TOKEN_DTYPE,
    token_ids_column,
    token_ids_type,
    read_tokenizer_file,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that the rank files were built for.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15

# A PATTERN match always ends at the last character before whitespace, and at a letter or digit before punctuation.
# PATTERN has no lookbehind and only looks ahead from whitespace, so splitting there does not change any match.
_SAFE_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@、。，])")


class BytePairCodec:
    """BPE encoder and decoder whose merge ranks are broadcast to the executors once.

    ``rank_file`` is a path on the submitting machine; a bare file name is looked up in ``$TOKENIZER_DIR``.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str = RANK_FILE,
        piece_chars: int = CHUNK_CHARS,
    ):
        lines = map(str.split, read_tokenizer_file(rank_file).strip().splitlines())
        self._ranks = spark.sparkContext.broadcast(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
        self._piece_chars = piece_chars

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._encode_piece(chunk)
                for chunk in split_at_safe_boundaries(text, self._piece_chars)
            ]
        )

    def decode(self, token_ids: np.ndarray) -> bytes:
        return self._by_pattern.decode_bytes(token_ids.tolist())

    def _encode_piece(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._piece_chars:
            return self._by_pattern.encode_to_numpy(chunk, disallowed_special=())
        # A very long match, such as a million spaces, would overflow the stack in tiktoken's regex engine.
        matches = regex.findall(PATTERN, chunk)
        return np.concatenate(
            [
                self._unsplit.encode_to_numpy(match, disallowed_special=())
                for match in matches
            ]
        )

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local",
            pat_str=PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``piece_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + piece_chars):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def encode(docs: DataFrame, codec: BytePairCodec, packed: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (an array, or little-endian 32-bit integers as binary if ``packed``).

    Null or empty text produces no tokens, and special tokens are treated as plain text. Long texts are encoded in
    chunks, which does not change the result. Rows are independent, so null and duplicate document ids pass through.
    """
    return add_columns(
        repartition_if_small(docs),
        text_or_empty(),
        partial(_encode_batch, codec, packed),
        _encoded_schema(packed),
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` (array or packed) into a new binary column, ``decoded``.

    The output is binary because a token sequence may start or end inside a multi-byte character. Null ``token_ids``
    decode to empty bytes, and an out-of-vocabulary id raises an error.
    """
    return add_columns(
        df,
        F.col("token_ids"),
        lambda token_ids: [_decode_batch(codec, token_ids)],
        "decoded binary",
    )


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Replace ``text`` with the columns from :func:`encode` and :func:`decode`, running both in one Python worker."""

    def round_trip(texts: pa.Array) -> list:
        n_tokens, token_ids = _encode_batch(codec, packed, texts)
        return [n_tokens, token_ids, _decode_batch(codec, token_ids)]

    return map_texts(
        repartition_if_small(docs),
        round_trip,
        f"{_encoded_schema(packed)}, decoded binary",
    )


def _encoded_schema(packed: bool) -> str:
    return f"n_tokens long, token_ids {token_ids_type(packed)}"


def _encode_batch(codec: BytePairCodec, packed: bool, texts: pa.Array) -> list:
    token_ids = Ragged.stack([codec.encode(text) for text in decode_strings(texts)])
    return [token_ids.lengths, token_ids_column(token_ids, packed)]


def _decode_batch(codec: BytePairCodec, token_ids: pa.Array) -> list[bytes]:
    return [codec.decode(row) for row in Ragged.of(token_ids, TOKEN_DTYPE).rows()]
