import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from tillhouse.llm.arrays import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    Ragged,
    TokenizedTexts,
    slice_batches,
    decode_strings,
)

TEXTS = st.lists(
    st.none() | st.text("aAb1 .\n\x00é漢", max_size=40), min_size=2, max_size=6
)


@settings(max_examples=200)
@given(TEXTS)
def test_tokens_match_regex_reference_and_map_one_to_one_to_hashes(texts):
    column = pa.array(texts, pa.string())[1:]
    for char_classes, tokenize in [
        (NON_WHITESPACE, by_hand.spaced_words),
        (ALPHANUMERIC, by_hand.index_words),
    ]:
        tokenized = TokenizedTexts(column, char_classes)
        tokens = decode_strings(tokenized.spellings())
        assert list(Ragged(tokens, tokenized.offsets).rows()) == [
            tokenize(by_hand.lower_ascii(text)) for text in texts[1:]
        ]
        assert (
            len(set(tokens))
            == len(set(tokenized.hashes()))
            == len(set(zip(tokens, tokenized.hashes())))
        )


def test_slice_batches_preserves_rows_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["a", None, "b" * 5000, "c"]})
    assert [
        chunk["text"].to_pylist() for chunk in slice_batches([batch], "text", 1000)
    ] == [["a", None], ["b" * 5000], ["c"]]
