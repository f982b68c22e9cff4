import random
import textwrap

import numpy as np
import pyarrow as pa

from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import bag
from tillhouse.llm import chunking
from tillhouse.llm.queries import deduplicated_passages
from tillhouse.llm.substring_dedup import (
    CHUNK_RADIUS,
    remove_repeated_passages,
    find_repeated_passages,
)


def digests(*texts: str) -> list[set]:
    chunks = chunking.chunk_texts(pa.array(texts), CHUNK_RADIUS)
    assert np.bincount(chunks.texts, chunks.lengths, len(texts)).tolist() == [
        len(text.encode()) for text in texts
    ]
    return [set(chunks.digests[chunks.texts == index]) for index in range(len(texts))]


def remove_spans(text: str, spans: list) -> str:
    remaining = bytearray(text.encode())
    for start, stop in reversed(spans):
        del remaining[start:stop]
    return remaining.decode()


def test_gear_hashes_match_bytewise_rolling_hash():
    data = generate_text(0, 50).encode()
    expected = [0]
    for byte in data:
        expected.append(
            (2 * expected[-1] + int(chunking._GEAR[byte])) % 2**chunking.WINDOW
        )
    assert chunking.gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 3000)
    original, _, edited = digests(text, "", text[:5001] + "something new" + text[5001:])
    assert len(original) > 350 and len(original - edited) <= 3
    assert digests("another text first", text)[1] == original


def test_keeps_only_first_occurrence_of_passage(spark, any_size):
    passages = [generate_text(seed, 51) for seed in range(100)]
    texts = [
        f"{generate_text(1000 + n, 30)} {passages[n % 100]} {generate_text(2000 + n, 30)}"
        for n in range(200)
    ]
    texts += [f"{passages[0]}\n{generate_text(3000 + n, 30)}" for n in range(100)]
    texts += [
        f"{generate_text(4000 + n, 40)}\n{generate_text(5000, 14)}" for n in range(50)
    ]
    rows = sorted(find_repeated_passages(documents(spark, texts)).collect())
    assert [row.n_removed_words > 0 for row in rows] == [False] * 100 + [True] * 200 + [
        False
    ] * 50
    for row, text in zip(rows, texts):
        assert row.text == remove_spans(text, row.removed_spans)
        assert len(row.text.split()) + row.n_removed_words == len(text.split())
        assert all(
            text[start:stop].strip() in " ".join(passages)
            for start, stop in row.removed_spans
        )


def test_removes_duplicate_passages_regardless_of_line_wrapping(spark):
    passage = generate_text(1, 200)
    copies = [
        textwrap.fill(passage, 80),
        textwrap.fill(passage, 30, subsequent_indent="\t  ").replace("\n", "\r\n"),
    ]
    assert digests(*copies) == digests(passage, passage)
    texts = [
        f"{generate_text(10 + n, 30)}  \n\n{copy}\n {generate_text(20 + n, 30)} \n"
        for n, copy in enumerate([passage, *copies])
    ]
    first, *duplicates = sorted(
        find_repeated_passages(documents(spark, texts)).collect()
    )
    assert first.text == texts[0]
    for row, text, copy in zip(duplicates, texts[1:], copies, strict=True):
        assert row.n_removed_words > 170 and row.text == remove_spans(
            text, row.removed_spans
        )
        assert len(row.text.split()) + row.n_removed_words == len(text.split())
        assert all(
            text[start:stop].strip() in copy for start, stop in row.removed_spans
        )


def test_removes_duplicate_passage_but_keeps_inserted_word(spark):
    passages = [generate_text(seed, 60).split() for seed in range(100)]
    texts = [
        " ".join(words)
        for words in passages
        + [[*words[:30], "INSERTED", *words[30:]] for words in passages]
    ]
    rows = sorted(find_repeated_passages(documents(spark, texts)).collect())
    assert [row.n_removed_words > 0 for row in rows] == [False] * 100 + [True] * 100
    for row, text in zip(rows[100:], texts[100:]):
        assert "INSERTED" in row.text and row.text == remove_spans(
            text, row.removed_spans
        )


def test_short_duplicates_are_not_merged_across_long_gaps_or_documents(spark):
    lines = [generate_text(seed, 22) for seed in range(10)]
    texts = [
        *lines,
        *lines,
        " ".join(
            f"{line} {generate_text(100 + n, 60)}" for n, line in enumerate(lines)
        ),
    ]
    assert [
        row.text
        for row in sorted(find_repeated_passages(documents(spark, texts)).collect())
    ] == texts


def test_text_without_spaces_is_split_on_character_boundaries(spark):
    def generate_cjk_text(seed: int, length: int) -> str:
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5E00), k=length))
        )

    texts = [
        generate_cjk_text(1, 100) + generate_cjk_text(2, 400),
        generate_cjk_text(3, 77) + generate_cjk_text(2, 400) + generate_cjk_text(4, 50),
    ]
    first, second = sorted(find_repeated_passages(documents(spark, texts)).collect())
    assert first.text == texts[0]
    assert len(second.text) < 300 and second.text == remove_spans(
        texts[1], second.removed_spans
    )


def test_edge_case_rows_are_unchanged_unless_they_contain_duplicates(spark, odd_docs):
    extra_df = documents(
        spark,
        {
            20: generate_text(6, 40_000),
            21: f"{generate_text(21, 200)} {generate_text(21, 200)}",
        },
    )
    deduplicated_df = remove_repeated_passages(
        odd_docs.unionByName(extra_df, allowMissingColumns=True)
    )
    assert deduplicated_df.dtypes == odd_docs.dtypes
    rows = [row[:5] for row in deduplicated_df.collect()]
    assert bag(row for row in rows if row[0] not in (-9, 21)) == bag(
        EDGE_CASE_ROWS[:-1]
    )
    shortened = {
        doc_id: text
        for doc_id, text, _, _, n_chars in rows
        if doc_id in (-9, 21) and n_chars == len(text)
    }
    assert (
        len(shortened[-9]) < 30
        and shortened[21].startswith(generate_text(21, 200))
        and len(shortened[21].split()) < 230
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_repeated_passages(no_docs).collect() == []


def test_removes_only_duplicates_and_leaves_no_shared_50_grams(spark, sample_dir):
    texts = {doc_id: text for doc_id, text, *_ in read_table_rows(sample_dir)}
    seen_hashes, seen_ngrams = set(), set()
    for row in sorted(deduplicated_passages(spark, sample_dir).collect()):
        words = row.text.split()
        source_ngrams = by_hand.word_ngrams(texts.pop(row.doc_id).split(), 8)
        passage_hashes = (
            set(map(hash, by_hand.word_ngrams(words, 50)))
            if len(words) >= 50
            else set()
        )
        assert not passage_hashes & seen_hashes
        assert row.n_removed_words == 0 or len(set(source_ngrams) - seen_ngrams) < len(
            source_ngrams
        )
        seen_hashes |= passage_hashes
        seen_ngrams.update(source_ngrams)
    assert not texts
