import math
import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import bag
from tillhouse.llm import pseudo_likelihood
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.pseudo_likelihood import LEARNING_RATE, train_masked_model
from tillhouse.llm.queries import pseudo_likelihoods
from tillhouse.llm.window_network import NetworkShape, WindowNetwork

COUNTS = np.arange(9, 0, -1)
SMALL = NetworkShape(reach=2, embedding=3, hidden=4, classes=3)


@pytest.fixture
def network() -> WindowNetwork:
    size = len(WindowNetwork(COUNTS, SMALL).parameters)
    return WindowNetwork(COUNTS, SMALL, np.random.default_rng(0).normal(0, 0.7, size))


def test_token_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(
        Ragged.stack([np.array([3, 1, token, 8]) for token in range(len(COUNTS))])
    )
    assert sum(math.exp(row[2]) for row in log_probs.rows()) == pytest.approx(1)


def test_prediction_uses_bidirectional_context_within_document(network):
    texts = [[1, 2, 3, 4, 5], [6, 2, 3, 4, 5], [1, 2, 3, 6, 5], [1, 2, 3, 4, 6]]
    baseline, left, right, far = (
        row[1]
        for row in network.log_probabilities(Ragged.stack(np.array(texts))).rows()
    )
    assert (
        far == pytest.approx(baseline)
        and left != pytest.approx(baseline)
        and right != pytest.approx(baseline)
    )


def test_gradients_match_finite_differences(network):
    tokens = Ragged.stack([np.array([0, 4, 4, 8, 2]), np.array([7])])
    gradients = np.concatenate(
        [
            layer.ravel()
            for layer in network._gradients(*SMALL.contexts(tokens, len(COUNTS)))
        ]
    )

    def loss(step: np.ndarray) -> float:
        return (
            -WindowNetwork(COUNTS, SMALL, network.parameters + step)
            .log_probabilities(tokens)
            .values.sum()
        )

    numerical_gradients = [
        (loss(step) - loss(-step)) / 2e-3 for step in 1e-3 * np.eye(len(gradients))
    ]
    assert gradients == pytest.approx(numerical_gradients, abs=1e-3)


def test_softmax_is_numerically_stable_for_large_logits(network):
    scaled_network = WindowNetwork(
        COUNTS, SMALL, (200 * network.parameters).astype(np.float32)
    )
    log_probs = scaled_network.log_probabilities(
        Ragged.stack([np.array([3, 1, token, 8]) for token in range(len(COUNTS))])
    )
    assert np.isfinite(log_probs.values).all() and sum(
        math.exp(row[2]) for row in log_probs.rows()
    ) == pytest.approx(1)


def test_gradients_do_not_accumulate_across_batches():
    shape = NetworkShape(reach=2, embedding=4, hidden=4, classes=3)
    tokens = Ragged.stack([np.array([0, 1, 1, 0])])
    parameters = np.random.default_rng(0).normal(
        0, 0.7, len(WindowNetwork(COUNTS, shape).parameters)
    )
    network = WindowNetwork(COUNTS, shape, parameters)
    network._gradients(
        *shape.contexts(Ragged.stack([np.arange(len(COUNTS))]), len(COUNTS))
    )
    gradients = np.concatenate(
        [
            layer.ravel()
            for layer in network._gradients(*shape.contexts(tokens, len(COUNTS)))
        ]
    )

    def loss(step: np.ndarray) -> float:
        return (
            -WindowNetwork(COUNTS, shape, parameters + step)
            .log_probabilities(tokens)
            .values.sum()
        )

    numerical_gradients = [
        (loss(step) - loss(-step)) / 2e-5 for step in 1e-5 * np.eye(len(gradients))
    ]
    assert gradients == pytest.approx(numerical_gradients, abs=1e-6)


def test_fluent_text_has_much_lower_perplexity_than_shuffled_or_random_text(spark):
    rng = random.Random(0)
    phrases = [f"the w{n} of x{n} is y{n} ." for n in range(20)]
    corpus = [
        " ".join(rng.choices(phrases, k=400)) + " " + generate_text(seed, 40)
        for seed in range(90)
    ]
    model = train_masked_model(
        documents(spark, corpus), vocabulary=70, mask_share=1, epochs=2
    )
    fluent = " ".join(rng.choices(phrases, k=30))
    texts = [fluent, " ".join(rng.sample(fluent.split(), 210)), generate_text(999, 210)]
    ordered, shuffled, gibberish = (
        model.score(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert ordered.n_tokens == 210 and ordered.perplexity == pytest.approx(
        math.exp(-ordered.log_likelihood / 210)
    )
    assert 100 * ordered.perplexity < min(shuffled.perplexity, gibberish.perplexity)


def test_rare_words_split_class_probability_by_frequency(spark, any_size):
    counts = {"often": 12, "seldom": 3, "once": 1, "long" * 20: 4}
    corpus = ["the " * 50, *[f"{word} " * count for word, count in counts.items()]]
    model = train_masked_model(documents(spark, corpus), vocabulary=1, turns=1)
    network = WindowNetwork(model.counts, model.shape, model.parameters)
    token_log_likelihood = network.log_probabilities(
        Ragged.stack([np.array([1, 0, 0, 1, 0])])
    ).values.sum()
    word_probs = {word: count / 20 for word, count in counts.items()} | {
        "unseen": 1 / 21
    }
    rows = sorted(
        model.score(
            documents(spark, [f"the {word} {word} the once" for word in word_probs] * 2)
        ).collect()
    )
    expected = [
        token_log_likelihood + 2 * math.log(prob) + math.log(word_probs["once"])
        for prob in word_probs.values()
    ]
    assert [row.log_likelihood for row in rows] == pytest.approx(expected * 2, abs=1e-4)


def test_joins_only_rarest_words_without_changing_score(spark, monkeypatch):
    corpus = ["the " * 50, "often " * 12, "seldom rarely " * 3, "once"]
    model = train_masked_model(documents(spark, corpus), vocabulary=1, turns=1)
    docs_df = documents(spark, ["the often seldom often rarely once unseen"])
    scores = []
    for limit, joined_words in [
        (5, "unseen"),
        (3, "once rarely seldom unseen"),
        (0, "often once rarely seldom unseen"),
    ]:
        monkeypatch.setattr(pseudo_likelihood, "CARRIED_WORDS", limit, raising=False)
        assert (
            sorted(entry.word for entry in model._network_scores(docs_df).first().rare)
            == joined_words.encode().split()
        )
        scores.append(model.score(docs_df).first().log_likelihood)
    assert scores == pytest.approx([scores[-1]] * 3, rel=1e-12)


def test_every_position_is_a_training_target(spark):
    model = train_masked_model(
        documents(spark, [" ".join(f"w{n:02}" for n in range(40))]),
        shape=SMALL,
        turns=1,
    )
    network = WindowNetwork(model.counts, SMALL)
    network.train(Ragged.stack([np.arange(1, 41)]), np.arange(40), LEARNING_RATE)
    assert model.parameters == pytest.approx(network.parameters, abs=1e-5)


def test_scores_every_edge_case_row(odd_docs):
    rows = train_masked_model(odd_docs).score(odd_docs).collect()
    actual = bag(
        (
            row.doc_id,
            row.n_tokens > 0,
            row.log_likelihood < 0,
            row.perplexity is not None,
        )
        for row in rows
    )
    assert actual == bag(
        (doc_id, *[bool(text and text.strip())] * 3)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(no_docs):
    assert train_masked_model(no_docs).score(no_docs).collect() == []


def test_every_document_gets_a_finite_score(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = sorted(pseudo_likelihoods(spark, data_dir).collect())
    for row, (doc_id, text, *_) in zip(
        rows, sorted(read_table_rows(data_dir)), strict=True
    ):
        assert (
            row.doc_id == doc_id
            and row.n_tokens >= len(text.split())
            and 1 < row.perplexity < math.inf
        )
