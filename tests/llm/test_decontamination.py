import hashlib
import random

import pytest

from tests.llm import by_hand
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import bag, create_df
from tillhouse.llm.decontamination import detect_contamination, drop_contaminated
from tillhouse.llm.positional_index import PositionalIndex
from tillhouse.llm.queries import benchmark_overlap

EDGE_CASE_ITEMS = [
    (10, " ".join(generate_text(6, 40_000).split()[-14:]).upper()),
    (9, " ".join(generate_text(6, 40_000).split()[-18:-6])),
    (2, " ".join(generate_text(7, 80).split()[:9]) + " but no tenth"),
    (3, generate_text(8, 80)),
    (3, generate_text(8, 80)),
    (4, "ab, AB; ab"),
    (5, None),
    (6, "?!"),
    (None, "Zoë s CAFÉ"),
]


def shortest_spans(words: list[str], phrase: list[str], slop: int) -> list[tuple]:
    def contains_subsequence(start: int, stop: int) -> bool:
        remaining = iter(words[start:stop])
        return all(word in remaining for word in phrase)

    spans = [
        (a, b)
        for b in range(len(words) + 1)
        for a in range(max(b - len(phrase) - slop, 0), b)
    ]
    return [
        (a, b)
        for a, b in spans
        if contains_subsequence(a, b)
        and not contains_subsequence(a + 1, b)
        and not contains_subsequence(a, b - 1)
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 4, 2, 1, 1], k=rng.randint(0, 25)) for _ in range(60)
    ]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 4)) for _ in range(30)]
    index = PositionalIndex(spark, str(tmp_path / "index")).build(
        documents(spark, map(" ".join, texts)), 2000
    )
    matches_df = index.search(
        create_df(spark, enumerate(map(" ".join, phrases)), BENCHMARK_SCHEMA),
        slop=slop,
        block_bytes=700,
    )
    assert bag(matches_df.select("doc_id", "item_id", "start", "stop")) == bag(
        (doc_id, str(item_id), *span)
        for doc_id, words in enumerate(texts)
        for item_id, phrase in enumerate(phrases)
        for span in shortest_spans(words, phrase, slop)
    )


def test_detect_contamination_matches_brute_force_on_edge_cases(
    spark, odd_docs, tmp_path
):
    index = PositionalIndex(spark, str(tmp_path / "index")).build(odd_docs)
    expected = by_hand.benchmark_overlaps(
        [row[1] for row in EDGE_CASE_ROWS], EDGE_CASE_ITEMS
    )
    assert (40_000, 18, ("10", "9")) in expected
    rows = detect_contamination(
        index, create_df(spark, EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)
    ).collect()
    assert bag(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in rows
    ) == bag(
        (row[0], *overlap, overlap[1] > 0)
        for row, overlap in zip(EDGE_CASE_ROWS, expected)
    )
    assert (
        detect_contamination(index, create_df(spark, [], BENCHMARK_SCHEMA))
        .filter("contaminated")
        .isEmpty()
    )


def test_drops_only_contaminated_rows(spark, odd_docs, any_size):
    clean_df = drop_contaminated(
        odd_docs, create_df(spark, EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)
    )
    overlaps = by_hand.benchmark_overlaps(
        [row[1] for row in EDGE_CASE_ROWS], EDGE_CASE_ITEMS
    )
    assert clean_df.columns == odd_docs.columns
    assert bag(row[:5] for row in clean_df.collect()) == bag(
        row for row, overlap in zip(EDGE_CASE_ROWS, overlaps) if not overlap[1]
    )


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    index = PositionalIndex(spark, str(tmp_path / "index")).build(no_docs)
    assert (
        detect_contamination(
            index, create_df(spark, EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_brute_force(spark, sample_dir):
    doc_ids, texts, *_ = zip(*read_table_rows(sample_dir))
    assert bag(benchmark_overlap(spark, sample_dir)) == bag(
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, (n_words, n_matched, item_ids) in zip(
            doc_ids,
            by_hand.benchmark_overlaps(texts, read_table_rows(sample_dir, "benchmark")),
        )
    )
