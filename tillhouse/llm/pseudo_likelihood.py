"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020).

Each token is predicted from its left and right context by a :mod:`~tillhouse.llm.window_network` trained on the
whole corpus. Tokens are runs of letters and digits or runs of punctuation, with A-Z lowercased.

The network predicts in-vocabulary words directly and maps all others to one out-of-vocabulary (OOV) class. An OOV
word has probability ``P(OOV | context) * count(word) / count(OOV)``, based on a distributed word count table. The
most frequent entries of that table are broadcast, so only the rarest words need a shuffle join.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    WITH_PUNCTUATION,
    Ragged,
    TokenizedTexts,
    offsets_to_parent_indices,
    slice_batches,
)
from tillhouse.llm.frames import map_texts, quoted, repartition_if_small, text_or_empty
from tillhouse.llm.training import sum_partition_vectors
from tillhouse.llm.window_network import NetworkShape, WindowNetwork
from tillhouse.operators.joins import skew_join
from tillhouse.session import pin

VOCABULARY = 8_191
# The context window excludes the token being predicted, so every position can be a target.
MASK_SHARE = 1.0
TURNS = 3
LEARNING_RATE = 0.1
# Maximum number of word counts to broadcast. This only affects where a count is looked up, never the score.
CARRIED_WORDS = 1 << 18

_LONGEST_WORD = 64
_COUNTING_BYTES = 4 << 20
_NETWORK_SCORES = (
    "n_tokens long, log_likelihood double, rare array<struct<word: binary, uses: long>>"
)
_SMALL_ROW_GROUPS = {"parquet.block.size": str(16 << 20)}


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model. Token ``i`` maps to ``words[i - 1]``, and token 0 is the OOV class.

    ``counts`` holds the token frequencies, and ``all_words`` is the materialized output of :func:`word_counts`.
    """

    words: pa.Array
    counts: np.ndarray
    all_words: DataFrame
    shape: NetworkShape
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``log_likelihood`` (in nats) and ``perplexity``, which is low for prose.

        The OOV probability is split among OOV words in proportion to their counts, and an unseen word is scored as
        if it had been added to the corpus once. Null or blank text gives no tokens, a log-likelihood of 0 and a null
        perplexity. Scoring depends only on the text, so null and duplicate ids pass through.
        """
        passthrough_cols = [
            name
            for name in docs.columns
            if name.lower() not in ("text", "n_tokens", "log_likelihood")
        ]
        # Use positional aliases to support arbitrary input column names.
        aliases = [f"_{i}" for i in range(len(passthrough_cols))]
        texts = docs.select(*map(quoted, passthrough_cols), "text").toDF(
            *aliases, "text"
        )
        # Materialize so that inference runs once and both sides of the join see the same row ids.
        with_row_ids = self._network_scores(texts).withColumn(
            "row", F.monotonically_increasing_id()
        )
        rows = pin(with_row_ids, options=_SMALL_ROW_GROUPS)
        scored = (
            rows.join(self._shares_of_class(rows), "row", "left")
            .select(
                *aliases,
                "n_tokens",
                F.col("log_likelihood") + F.coalesce("log_share", F.lit(0.0)),
            )
            .toDF(*passthrough_cols, "n_tokens", "log_likelihood")
        )
        return scored.withColumn(
            "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
        )

    def trained_on(
        self, texts: DataFrame, mask_share: float = MASK_SHARE
    ) -> "MaskedModel":
        """Train one network replica per partition and average the parameters, weighted by masked token count."""
        model_broadcast = self._broadcast(texts)
        shape = self.shape

        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            words, counts, parameters = model_broadcast.value
            network = WindowNetwork(counts, shape, parameters)
            n_masked = 0
            for batch in slice_batches(batches, "text"):
                _, tokens = _tokenize(batch["text"], words)
                # Seed from the data so that a retried task masks the same tokens.
                rng = np.random.default_rng(zlib.crc32(tokens.values))
                masked = rng.choice(
                    len(tokens.values),
                    math.ceil(mask_share * len(tokens.values)),
                    replace=False,
                )
                network.train(tokens, masked, LEARNING_RATE)
                n_masked += len(masked)
            return np.append(network.parameters - parameters, np.float32(1)) * n_masked

        total = sum_partition_vectors(
            texts, train_partition, len(self.parameters) + 1, np.float32
        )
        model_broadcast.destroy()
        return replace(
            self, parameters=self.parameters + total[:-1] / max(total[-1], 1)
        )

    def _network_scores(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, a partial ``log_likelihood`` and the ``rare`` words left to look up."""
        model_broadcast = self._broadcast(docs)
        shape = self.shape
        counts_broadcast = docs.sparkSession.sparkContext.broadcast(
            _top_word_counts(self.all_words, CARRIED_WORDS)
        )

        def score_texts(texts: pa.Array) -> list:
            vocabulary, counts, parameters = model_broadcast.value
            words, tokens = _tokenize(texts, vocabulary)
            log_probs = WindowNetwork(counts, shape, parameters).log_probabilities(
                tokens
            )
            oov_log_probs, unscored_words = _score_rare_words(
                words, tokens, counts_broadcast.value, counts[0]
            )
            return [tokens.lengths, log_probs.sums() + oov_log_probs, unscored_words]

        return map_texts(repartition_if_small(docs), score_texts, _NETWORK_SCORES)

    def _shares_of_class(self, rows: DataFrame) -> DataFrame:
        """Compute ``log_share``, the sum of ``log P(word | OOV)``, for each ``row`` that has rare words."""
        rare_words = rows.select("row", F.inline("rare"))
        oov_count = int(self.counts[0])
        probability = F.coalesce(
            F.try_divide("count", F.lit(oov_count)), F.lit(1 / (oov_count + 1))
        )
        with_counts = skew_join(rare_words, self.all_words, "word", "left")
        return with_counts.groupBy("row").agg(
            F.sum(F.col("uses") * F.log(probability)).alias("log_share")
        )

    def _broadcast(self, docs: DataFrame) -> Broadcast:
        return docs.sparkSession.sparkContext.broadcast(
            (self.words, self.counts, self.parameters)
        )


def train_masked_model(
    docs: DataFrame,
    vocabulary: int = VOCABULARY,
    shape: NetworkShape = NetworkShape(),
    mask_share: float = MASK_SHARE,
    turns: int = TURNS,
    epochs: int = 1,
) -> MaskedModel:
    """Build a vocabulary and train a model on all documents, masking a ``mask_share`` fraction of the tokens.

    The ``vocabulary`` most frequent words get their own token ids, with ties broken by sort order. Counts for the
    remaining words are kept in a materialized table. Each epoch hash-partitions the documents into ``turns``
    training rounds, and the replicas are averaged after each round. Duplicate rows are counted every time. An empty
    corpus gives a model that treats every word as OOV.
    """
    texts = repartition_if_small(docs.select(text_or_empty().alias("text")))
    counts_df = pin(word_counts(texts))
    (total,) = counts_df.agg(F.sum("count")).first()
    eligible = counts_df.filter(F.length("word") <= _LONGEST_WORD)
    top_words = eligible.orderBy(F.desc("count"), "word").limit(vocabulary).toArrow()
    counts = top_words["count"].to_numpy()
    counts = np.append((total or 0) - counts.sum(), counts)
    words = top_words["word"].combine_chunks()
    initial_parameters = WindowNetwork(counts, shape).parameters
    model = MaskedModel(words, counts, counts_df, shape, initial_parameters)
    for round_index in range(epochs * turns):
        bucket = F.pmod(F.xxhash64("text", F.lit(round_index // turns)), F.lit(turns))
        model = model.trained_on(
            texts.filter(bucket == round_index % turns), mask_share
        )
    return model


def word_counts(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the corpus, as bytes, with its ``count``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _COUNTING_BYTES):
            counts = pc.value_counts(
                TokenizedTexts(batch["text"], WITH_PUNCTUATION).spellings()
            )
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    return (
        texts.mapInArrow(count_words, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _top_word_counts(counts_df: DataFrame, limit: int) -> dict[bytes, int]:
    """Collect counts for up to ``limit`` of the most frequent words, using a threshold to avoid sorting the words."""
    eligible = counts_df.filter(F.length("word") <= _LONGEST_WORD)
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2 n) distinct counts.
    histogram = (
        eligible.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    threshold = (
        histogram["count"]
        .to_numpy()[histogram["words"].to_numpy().cumsum() > limit]
        .max(initial=0)
    )
    top_words = eligible.filter(F.col("count") > int(threshold)).toArrow()
    return dict(
        zip(top_words["word"].to_numpy(), top_words["count"].to_numpy().tolist())
    )


def _tokenize(texts: pa.Array, vocabulary: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the flattened words of ``texts`` and the token ids of each text."""
    tokenized = TokenizedTexts(texts, WITH_PUNCTUATION)
    words = tokenized.spellings()
    return words, Ragged(
        pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1, tokenized.offsets
    )


def _score_rare_words(
    words: pa.Array, tokens: Ragged, top_counts: dict[bytes, int], oov_count: int
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's summed ``log P(word | OOV)`` for OOV words in ``top_counts``, and its remaining OOV words."""
    is_oov = tokens.values == 0
    oov = words.filter(is_oov).dictionary_encode()
    text_indices = offsets_to_parent_indices(tokens.offsets)[is_oov]
    word_ids = oov.indices.to_numpy()
    counts = np.fromiter(
        map(top_counts.get, oov.dictionary.to_numpy(zero_copy_only=False), repeat(0)),
        np.int64,
    )[word_ids]
    has_count = counts > 0
    n_texts = len(tokens.lengths)
    log_probs = np.bincount(
        text_indices[has_count], np.log(counts[has_count] / oov_count), n_texts
    )
    return log_probs, _term_frequencies(
        oov.dictionary, word_ids[~has_count], text_indices[~has_count], n_texts
    )


def _term_frequencies(
    words: pa.Array, word_ids: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    """Return ``(word, uses)`` counts per text, where ``words[word_ids[i]]`` occurs in text ``text_indices[i]``."""
    n_distinct = max(len(words), 1)
    pair_keys, counts = np.unique(
        text_indices * n_distinct + word_ids, return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [words.take(pair_keys % n_distinct), counts], ["word", "uses"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pair_keys // n_distinct, np.arange(n_texts + 1)), entries
    )
