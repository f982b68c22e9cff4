"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic."""

import zlib

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import bag, create_df
from tillhouse.llm.lexicon import Lexicon
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import ToxicityModel, train_toxicity_model
from tillhouse.schemas import BIGINT, layout

LABELS_SCHEMA = layout(doc_id=BIGINT, toxic=BIGINT)
LEXICON = Lexicon(
    {"idiot": 1, "trash": 0.5, "stupid*": 0.8, "shut up": 0.7, "ass": 1}, ["trash can"]
)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t id!ot @idiot idiot$$$", ["idiot"] * 4),
        ("іdіоt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id\u200biot", ["idiot"] * 4),
        ("tr@$h, a55, $tupidity", ["trash", "ass", "stupid*"]),
        ("Shut...\n up", ["shut up"]),
        ("an idiotic class of 455", []),
        ("put the trash in the TRASH-CAN", ["trash"]),
        ("", []),
    ],
)
def test_lexicon_matches_obfuscated_terms_and_ignores_benign_uses(text, found):
    assert LEXICON.scan(text)[0] == found


def test_score_increases_with_term_weight_and_decreases_with_text_length(spark):
    texts = [
        generate_text(0, 50),
        "trash " + generate_text(0, 5000),
        "trash " + generate_text(0, 50),
        "idiot " + generate_text(0, 50),
    ]
    rows = (
        ToxicityModel(LEXICON)
        .score(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert 0 < rows[0].score < rows[1].score < rows[2].score < rows[3].score < 1
    assert [row.predicted for row in rows] == [0, 0, 1, 1]


def test_learns_stems_and_exceptions_with_edge_case_rows(spark, odd_docs):
    def build_text(doc_id: int) -> str:
        insults = " ".join(
            "zzyx" + generate_text(doc_id + offset, 1) for offset in range(2)
        )
        return f"{generate_text(doc_id, 60)} {insults if doc_id % 5 == 0 else 'zzyxberry' if doc_id % 9 == 0 else ''}"

    docs_df = odd_docs.unionByName(
        documents(spark, {n: build_text(n) for n in range(100, 400)}),
        allowMissingColumns=True,
    )
    labels = [(n, int(n % 5 == 0)) for n in range(100, 300)] + [
        (1, 0),
        (7, 0),
        (7, 0),
        (8, None),
        (None, 1),
    ]
    model = train_toxicity_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert "zzyx*" in model.lexicon.weights and all(
        term.startswith("zzyx") for term in model.lexicon.weights
    )
    assert "zzyxberry" in model.lexicon.exceptions
    expected = [(row[0], 0) for row in EDGE_CASE_ROWS] + [
        (n, int(n % 5 == 0)) for n in range(100, 400)
    ]
    assert bag(model.score(docs_df).select("doc_id", "predicted")) == bag(expected)


@pytest.mark.parametrize("max_labelled", [200, 5000])
def test_duplicate_labelled_texts_do_not_affect_training(spark, max_labelled):
    insults = ["zzyx", "qqwv", "xxkj", "vvqz"]
    texts = [
        f"{generate_text(n, 60)} {insults[n % 4] if n % 5 == 0 else ''}"
        for n in range(200)
    ]
    labels_df = create_df(
        spark, [(n, int(n % 5 == 0 or n >= 200)) for n in range(1200)], LABELS_SCHEMA
    )
    baseline, with_duplicates = (
        train_toxicity_model(
            documents(spark, corpus), labels_df, max_labelled=max_labelled
        )
        for corpus in (texts, texts + texts[:1] * 1000)
    )
    assert (
        set(baseline.lexicon.weights) == set(insults)
        and with_duplicates.lexicon.weights == baseline.lexicon.weights
    )
    assert (with_duplicates.intercept, with_duplicates.slope) == (
        baseline.intercept,
        baseline.slope,
    )


def test_uses_only_known_terms_without_training_data(spark, no_docs):
    model = train_toxicity_model(
        no_docs, create_df(spark, [], LABELS_SCHEMA), known_terms={"idiot": 1}
    )
    assert model.score(no_docs).collect() == []
    assert bag(
        model.score(documents(spark, ["idiot", "hello"])).select("doc_id", "predicted")
    ) == bag([(0, 1), (1, 0)])


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {doc_id: toxic for doc_id, _, toxic in read_table_rows(data_dir, "labels")}
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = bag(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[0, 1]
    )
