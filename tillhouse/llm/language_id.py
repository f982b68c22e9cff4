"""Language identification using a sparse linear model with distributed training and temperature scaling."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import slice_batches
from tillhouse.llm.frames import add_columns, repartition_if_small, text_or_empty
from tillhouse.llm.ftrl import FEATURES, FtrlOptimizer, ngram_counts
from tillhouse.llm.training import softmax, sum_partition_vectors
from tillhouse.session import pin, create_scratch_dir

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 3_000
EPOCHS = 3
# The model stores a weight per language and feature, so high-cardinality labels (e.g. free-form tags) are rejected.
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_MINIBATCH_BYTES = 1 << 14
_DOCS_PER_LEARNER = 1_500
# One in this many texts is held out from training to calibrate the temperature.
_CALIBRATION_FOLDS = 8
_TEMPERATURES = np.geomspace(1 / 16, 16, 65)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier: language labels, IDF vector, one weight row per language and softmax temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with the predicted language ``lang_pred`` and its calibrated probability ``score``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties
        go to the language that sorts first. Only the text is read, so null and duplicate ids pass through.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        temperature = self.temperature
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.idf, self.weights)
        )

        def classify(texts: pa.Array) -> list:
            idf, weights = broadcast_model.value
            predictions = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            if len(weights) and is_valid.any():
                probs = softmax(
                    ngram_counts(texts.drop_null()).tf_idf(idf).times(weights)
                    / np.float64(temperature)
                )
                predictions[is_valid], scores[is_valid] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            return [labels[predictions], scores]

        valid_text = F.when(text_or_empty().rlike(_LETTER), text_or_empty())
        return add_columns(
            repartition_if_small(docs),
            valid_text,
            classify,
            "lang_pred string, score double",
            drop=["text"],
        )


def train_language_identifier(
    docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    epochs: int = EPOCHS,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``, skipping rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. The classifier uses a hash-based sample of about
    ``sample_per_language`` distinct texts per language, or all of them if there are fewer. Each epoch trains on
    the sample's partitions in parallel and averages the resulting optimizer states.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    labelled = labelled.filter(F.col("text").rlike(_LETTER))
    idf = _inverse_document_frequencies(labelled)

    count_map = F.map_from_arrays(
        F.lit(list(lang_counts)).cast("array<string>"),
        F.lit(list(lang_counts.values())).cast("array<long>"),
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), count_map[F.col("lang")]) < sample_per_language
    )
    with create_scratch_dir(docs.sparkSession, "languages") as scratch:
        sample = pin(labelled.filter(is_sampled).distinct(), scratch)
        sample_counts = dict(sample.groupBy("lang").count().collect())
        languages = sorted(sample_counts)
        if not languages:
            return LanguageIdentifier([], idf, np.zeros((0, FEATURES), np.float32))
        sample = sample.withColumn(
            "label", F.array_position(F.lit(languages), F.col("lang")) - 1
        )
        has_enough_samples = F.col("lang").isin(
            [lang for lang in languages if sample_counts[lang] >= _CALIBRATION_FOLDS]
        )
        is_holdout = has_enough_samples & (
            F.pmod(F.hash("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        )
        n_partitions = math.ceil(sum(sample_counts.values()) / _DOCS_PER_LEARNER)

        state = np.zeros((2, len(languages), FEATURES), np.float32)
        for epoch in range(epochs):
            train_df = sample.filter(~is_holdout).repartition(n_partitions)
            state = _train_and_average(
                train_df.sortWithinPartitions(F.xxhash64("text", F.lit(epoch))),
                state,
                idf,
                optimizer,
            )
        return _calibrate_temperature(
            LanguageIdentifier(languages, idf, optimizer.weights(state)),
            sample.filter(is_holdout),
        )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each n-gram feature, using 0 for those that occur in no document."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(FEATURES + 1)
        for batch in slice_batches(batches, "text"):
            np.add.at(counts, ngram_counts(batch["text"]).features, 1.0)
            counts[-1] += len(batch)
        return counts

    counts = sum_partition_vectors(
        repartition_if_small(docs.select("text")), count_documents, FEATURES + 1
    )
    return np.where(counts > 0, 1 + np.log((1 + counts[-1]) / (1 + counts)), 0)[
        :-1
    ].astype(np.float32)


def _train_and_average(
    train_df: DataFrame, state: np.ndarray, idf: np.ndarray, optimizer: FtrlOptimizer
) -> np.ndarray:
    """Train on each partition starting from ``state`` and return the mean state, weighted by row count."""
    broadcast_model = train_df.sparkSession.sparkContext.broadcast((state, idf))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_state = broadcast_model.value[0].copy()
        n_rows = 0
        for minibatch in slice_batches(batches, "text", _MINIBATCH_BYTES):
            optimizer.update(
                local_state,
                ngram_counts(minibatch["text"]).tf_idf(broadcast_model.value[1]),
                minibatch["label"].to_numpy(),
            )
            n_rows += len(minibatch)
        return np.append(local_state, np.float32(1)) * n_rows

    weighted_sum = sum_partition_vectors(
        train_df, train_partition, state.size + 1, np.float32
    )
    broadcast_model.destroy()
    return weighted_sum[:-1].reshape(state.shape) / max(weighted_sum[-1], 1)


def _calibrate_temperature(
    model: LanguageIdentifier, holdout_df: DataFrame
) -> LanguageIdentifier:
    """Select the temperature that minimises holdout log loss. As in Platt scaling, one extra error is assumed."""
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )

    def sum_log_losses(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        idf, weights = broadcast_model.value
        sums = np.zeros((3, len(_TEMPERATURES)))
        for batch in slice_batches(batches, "text"):
            logits = ngram_counts(batch["text"]).tf_idf(idf).times(weights)
            neg_log_probs = -np.log(
                softmax(logits / _TEMPERATURES[:, None, None]) + 1e-300
            )
            sums[0] += neg_log_probs[
                :, np.arange(len(batch)), batch["label"].to_numpy()
            ].sum(axis=1)
            sums[1] += neg_log_probs.mean(axis=2).sum(axis=1)
            sums[2] += len(batch)
        return sums

    label_loss, uniform_loss, n_rows = sum_partition_vectors(
        repartition_if_small(holdout_df), sum_log_losses, 3 * len(_TEMPERATURES)
    ).reshape(3, -1)
    broadcast_model.destroy()
    best_temperature = _TEMPERATURES[
        np.argmin(label_loss + uniform_loss / (n_rows + 1))
    ]
    return replace(model, temperature=float(best_temperature)) if n_rows[0] else model
