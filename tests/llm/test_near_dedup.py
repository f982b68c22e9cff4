import numpy as np
import pyarrow as pa
import pytest

from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from tests.support import bag
from tillhouse.llm import near_dedup, setsketch
from tillhouse.llm.arrays import Ragged, mix64
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.similarity import SimilarityConfig


def sketches(*sets: range) -> np.ndarray:
    return setsketch.sketch(
        Ragged.stack([mix64(np.array(elements, np.uint64)) for elements in sets]), 2048
    )


def expected_report(texts: dict, shingle_size: int) -> list[tuple]:
    roots = by_hand.connected_components(texts, shingle_size)
    return [
        (
            doc_id,
            len(by_hand.shingles(text, shingle_size)),
            roots[doc_id],
            roots[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    ]


def test_merged_sketches_equal_sketch_of_union():
    first, second, union, empty = sketches(
        range(3), range(2, 5000), range(5000), range(0)
    )
    assert np.array_equal(setsketch.merge(first, second), union)
    assert np.array_equal(setsketch.merge(first, empty), first)


@pytest.mark.parametrize(
    ("other", "similarity"),
    [(range(900), 1), (range(100, 1000), 0.8), (range(600, 1500), 0.2)],
)
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(
    other, similarity
):
    base_sketch, other_sketch = sketches(range(900), other)
    (estimate,), (rejection_score,) = setsketch.estimate_jaccard(
        base_sketch, 900, other_sketch[None], np.array([len(other)]), 0.8
    )
    assert [(base_sketch == other_sketch).mean(), estimate] == pytest.approx(
        [similarity] * 2, abs=0.03
    )
    assert (rejection_score > 16) == (similarity < 0.8)


def test_connects_pairs_at_threshold_but_not_below():
    def build_text(pair_id: int, words: range) -> str:
        return " ".join(f"{pair_id}-{word}" for word in words)

    config = SimilarityConfig(shingle_words=1)
    ids = np.arange(2000)
    texts = [
        build_text(pair_id, words)
        for pair_id in range(1000)
        for words in (range(45), range(5, 50 + pair_id % 2))
    ]
    shingle_sets = config.shingle_sets(pa.array(texts))
    edges = config.connect(shingle_sets, config.sketch(shingle_sets), ids, ids)
    assert sorted(edges) == [(min_id + 1, min_id) for min_id in range(0, 2000, 4)]
    assert config.chance_of_missing() < 1e-6


def test_clusters_exceeding_cell_size_stay_connected_with_bounded_task_size(
    spark, monkeypatch
):
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 500).split()
    texts = [
        replace_random_words(base_text, seed, 1 + seed % 7) for seed in range(240)
    ] + [base_text.upper()] * 100
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    texts += [
        generate_text(3, 60) + " " + generate_text(seed, 25) for seed in range(100, 140)
    ]
    texts = {i * 7919 % 1009: text for i, text in enumerate(texts)}

    original_links = near_dedup._links
    max_cell_sizes = []

    def links_spy(assignments_df, *args):
        max_cell_sizes.append(
            max(bag(assignments_df.select("cell", "other_cell")).values())
        )
        return original_links(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    report_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=2), cell_shingles=4000
    )
    assert bag(report_df) == bag(expected_report(texts, 2))
    assert len(max_cell_sizes) == 2 and max(max_cell_sizes) < 100


def test_deduplicating_edge_cases_keeps_one_row_per_group_and_all_blank_rows(
    spark, odd_docs
):
    duplicates_df = documents(
        spark,
        {
            0: generate_text(8, 80),
            20: replace_random_words(generate_text(6, 40_000), 0, 50),
            21: generate_text(10, 80),
            22: "ONE",
        },
    )
    deduplicated_df = drop_near_duplicates(
        odd_docs.unionByName(duplicates_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == odd_docs.columns
    dropped_rows = bag([EDGE_CASE_ROWS[7], EDGE_CASE_ROWS[8], EDGE_CASE_ROWS[10]])
    assert bag(row[:5] for row in deduplicated_df.collect()) == bag(
        EDGE_CASE_ROWS
    ) - dropped_rows + bag(duplicates_df.filter("doc_id IN (0, 21)"))


def test_reports_every_edge_case_row(odd_docs):
    expected = [
        (doc_id, len(by_hand.shingles(text, 5)), doc_id, True)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert bag(find_near_duplicates(odd_docs)) == bag(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_near_duplicate_groups_match_brute_force(spark, sample_dir):
    texts = {doc_id: text for doc_id, text, *_ in read_table_rows(sample_dir)}
    assert bag(near_duplicate_groups(spark, sample_dir)) == bag(
        expected_report(texts, 2)
    )
