import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import bag, create_df
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.ftrl import FEATURES, FtrlOptimizer, ngram_counts
from tillhouse.llm.language_id import train_language_identifier
from tillhouse.llm.queries import predicted_languages

GREEK = "αβγδεζηθικλμ"


def test_ngrams_are_counted_per_text():
    texts = ["Abab é", "", "ba"]
    features = ngram_counts(pa.array(texts))
    for text, counts in zip(texts, Ragged(features.values, features.offsets).rows()):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())


def test_stronger_l1_penalty_gives_sparser_weights_and_still_separates_classes():
    features = ngram_counts(
        pa.array([generate_text(0, 300), generate_text(1, 300, GREEK)])
    ).tf_idf(np.ones(FEATURES, np.float32))
    nonzero_counts = []
    for optimizer in (FtrlOptimizer(l1=0), FtrlOptimizer(l1=0.02)):
        state = np.zeros((2, 2, FEATURES), np.float32)
        optimizer.update(state, features, np.arange(2))
        assert features.times(optimizer.weights(state)).argmax(axis=1).tolist() == [
            0,
            1,
        ]
        nonzero_counts.append(np.count_nonzero(optimizer.weights(state)))
    assert nonzero_counts[1] < nonzero_counts[0] / 4


def test_trains_and_predicts_on_edge_case_rows(spark, odd_docs):
    extra_rows = [
        document(n, generate_text(n, 40, GREEK), "el") for n in range(100, 140)
    ]
    extra_rows += [document(n, generate_text(n, 40)) for n in range(200, 600)] + [
        document(99, "123 ...", "digits")
    ]
    train_df = odd_docs.unionByName(
        create_df(spark, extra_rows, DOCUMENTS_SCHEMA), allowMissingColumns=True
    )
    model = train_language_identifier(train_df, sample_per_language=50)
    assert model.languages == ["el", "en"] and model.temperature != 1

    unseen_df = documents(spark, {20: generate_text(20, 5, GREEK), 21: "42!"})
    predictions_df = model.predict(
        odd_docs.unionByName(unseen_df, allowMissingColumns=True)
    ).filter("doc_id IS DISTINCT FROM 5")
    expected = {
        "und": [1, 2, 3, None, 21],
        "en": [4, 6, 7, 7, 8, 8, None, -9],
        "el": [20],
    }
    assert bag(
        predictions_df.selectExpr("doc_id", "lang_pred", "score BETWEEN 0.5 AND 1")
    ) == bag(
        (doc_id, lang, lang != "und")
        for lang, doc_ids in expected.items()
        for doc_id in doc_ids
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark, no_docs):
    model = train_language_identifier(no_docs)
    assert model.predict(no_docs).collect() == []
    assert model.predict(documents(spark, ["hello"])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    languages = {doc_id: lang for doc_id, _, lang, *_ in read_table_rows(sample_dir)}
    rows = [
        row for row in predicted_languages(spark, sample_dir).collect() if row.held_out
    ]
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in rows])
    assert accuracy > 0.98 and np.mean([row.score for row in rows]) == pytest.approx(
        accuracy, abs=0.05
    )
