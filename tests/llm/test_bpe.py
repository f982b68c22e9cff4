import base64
import hashlib

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import bag
from tillhouse.llm import bpe
from tillhouse.llm.queries import bpe_round_trip
from tillhouse.llm.tokens import read_tokenizer_file


@pytest.fixture(scope="module")
def library():
    lines = map(str.split, read_tokenizer_file(bpe.RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500)
@given(st.text("ab's1 \n\t.。漢\u00a0\u0301\x1c_", max_size=60), st.integers(0, 9))
def test_split_at_safe_boundaries_preserves_pretokenization(text, chunk_chars):
    chunks = bpe.split_at_safe_boundaries(text, chunk_chars)
    assert [
        word for chunk in chunks for word in regex.findall(bpe.PATTERN, chunk)
    ] == regex.findall(bpe.PATTERN, text)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, odd_docs, library):
    codec = bpe.BytePairCodec(spark, piece_chars=7)
    rows = bpe.decode(bpe.encode(odd_docs, codec), codec).collect()
    assert bag(row[:5] for row in rows) == bag(EDGE_CASE_ROWS)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded, row["a.b`c"]) == (
            len(row.token_ids),
            (row.text or "").encode(),
            "extra",
        )


def test_oversized_pretoken_round_trips(spark):
    codec = bpe.BytePairCodec(spark)
    text = "a" + " " * 1_200_000 + "b" * 100_000
    assert codec.decode(codec.encode(text)) == text.encode()


def test_token_ids_truncated_mid_character_decode_to_leading_bytes(spark):
    codec = bpe.BytePairCodec(spark)
    first_token_df = bpe.encode(documents(spark, ["\U0001f600"]), codec).selectExpr(
        "slice(token_ids, 1, 1) AS token_ids"
    )
    assert bpe.decode(first_token_df, codec).first().decoded == b"\xf0\x9f\x98"


def test_empty_input_returns_no_rows(spark, no_docs):
    assert bpe.encode(no_docs, bpe.BytePairCodec(spark)).collect() == []


def test_round_trip_digests_match_tiktoken(spark, sample_dir, library):
    def build_expected_row(doc_id, text, *_):
        token_ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert bag(bpe_round_trip(spark, sample_dir)) == bag(
        build_expected_row(*row) for row in read_table_rows(sample_dir)
    )
