import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, read_table_rows
from tests.support import bag, session_settings
from tillhouse.llm.grammar import Grammar
from tillhouse.llm.queries import stored_tokens
from tillhouse.llm.token_store import TOKENIZER_FILE, TokenStore
from tillhouse.llm.tokens import read_tokenizer_file
from tillhouse.llm.word_encoder import WordEncoder

TEXT_FRAGMENTS = [*"aAbJ'sS1 \n.,!-éΣ漢\u00a0\u030c\x1c", "<|endoftext|>", "The", "it"]


def load_reference_encoder(file: str = TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(read_tokenizer_file(file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=60),
    st.integers(1, 9),
    *[st.integers(-2, 99)] * 2,
)
def test_grammar_round_trips_any_token_range(pattern, repeats, start, length):
    tokens = np.array(pattern * repeats, np.uint32)
    grammar = Grammar.from_bytes(Grammar.compress(tokens).to_bytes())
    assert grammar.expand().tolist() == tokens.tolist()
    assert (
        grammar.expand(start, start + length).tolist()
        == tokens[max(start, 0) : max(start + length, 0)].tolist()
    )


@pytest.mark.parametrize("pattern", [[5], range(100)])
def test_repeated_patterns_compress_to_nested_rules(pattern):
    tokens = np.resize(np.array(pattern, np.uint32), 100_000)
    grammar = Grammar.compress(tokens)
    assert len(grammar.to_bytes()) < 1000 and grammar.lengths.max() > 10_000
    assert np.array_equal(grammar.expand(), tokens)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_encoder_matches_reference_tokenizer(file):
    encoder = WordEncoder(read_tokenizer_file(file))
    reference_encode = load_reference_encoder(file)

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        pieces, ids = encoder.encode(pa.array(texts))
        assert [ids.take(row).values.tolist() for row in pieces.rows()] == list(
            map(reference_encode, texts)
        )

    assert_ids_match()


def test_edge_case_rows_are_stored_in_order_and_support_random_access(
    spark, odd_docs, tmp_path
):
    reference_encode = load_reference_encoder()
    store = TokenStore(spark, str(tmp_path / "store [1]"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = sorted(
            store.write(odd_docs, 1, shard_tokens=500).documents().collect(),
            key=lambda row: row.start,
        )
    assert [row.doc_id for row in rows] == [
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        8,
        None,
        None,
    ]
    assert bag((row.doc_id, *row.token_ids) for row in rows) == bag(
        (row[0], *reference_encode(row[1]), 1) for row in EDGE_CASE_ROWS
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    all_tokens = [token for row in rows for token in row.token_ids]
    assert [
        token for _, ids in sorted(store.tokens(490, 3000).collect()) for token in ids
    ] == all_tokens[490:3000]
    assert sorted(store.documents(between=(4, 5)).collect()) == rows[4:6]
    assert store.tokens(len(all_tokens), len(all_tokens) + 5).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(odd_docs, 1)


def test_empty_input_creates_empty_store(spark, no_docs, tmp_path):
    assert (
        TokenStore(spark, str(tmp_path / "store"))
        .write(no_docs, 1)
        .documents()
        .collect()
        == []
    )


def test_checksums_match_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference_encode = load_reference_encoder()
    expected = []
    start = 0
    for doc_id, text, *_ in sorted(read_table_rows(data_dir)):
        ids = np.array([*reference_encode(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_tokens(spark, data_dir).collect()) == expected
