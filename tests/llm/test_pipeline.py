import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    document,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, create_df, stopping_after_write_to, write_parquet

PASSAGE = generate_text(1, 70)
QUESTION = generate_text(2, 25)
CLEAN_DOCS = [
    document(doc_id, generate_text(doc_id, 150)) for doc_id in range(100, 140)
]
BAD_DOCS = [
    document(200, generate_text(200, 150).replace(" ", "### ")),
    document(201, replace_random_words(generate_text(100, 150), 0, 1)),
    document(202, f"{generate_text(202, 100)} {PASSAGE}"),
    document(203, f"{PASSAGE} {generate_text(203, 100)}"),
    document(204, f"{generate_text(204, 100)} {QUESTION}"),
]


@pytest.fixture
def data_dir(tmp_path):
    write_parquet(
        tmp_path / "data" / "benchmark.parquet", [(1, QUESTION)], BENCHMARK_SCHEMA
    )
    return tmp_path / "data"


def test_applies_all_stages_and_resumes_after_interruption(spark, data_dir, warehouse):
    docs = with_conflicting_columns(
        create_df(spark, EDGE_CASE_ROWS + CLEAN_DOCS + BAD_DOCS, DOCUMENTS_SCHEMA)
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    with stopping_after_write_to("near_dedup"):
        corpus_pipeline.run(spark, str(data_dir), warehouse.url)
    encoded_rows = corpus_pipeline.run(spark, str(data_dir), warehouse.url).collect()

    stage_dfs = [
        docs,
        *(warehouse.read(name) for name, _ in corpus_pipeline.PIPELINE_STAGES),
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    ids_by_stage = [bag(df.select("doc_id")) for df in stage_dfs]
    expected_dropped_ids = [[1, 2, 3, 4, 5, None, -9, 200], [7, 201], [], [204], []]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [bag(zip(ids)) for ids in expected_dropped_ids]

    texts = dict(stage_dfs[-2].select("doc_id", "text").collect())
    assert (
        PASSAGE in texts[202]
        and texts[203].endswith(generate_text(203, 100))
        and len(texts[203].split()) < 135
    )
    assert all(texts[doc_id] == text for doc_id, text, *_ in CLEAN_DOCS)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in encoded_rows
    )


def test_empty_input_returns_no_rows(spark, data_dir):
    write_parquet(data_dir / "documents.parquet", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, str(data_dir)).collect() == []
