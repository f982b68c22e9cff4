"""Score toxicity by weighted lexicon matches per word, using a lexicon learned from labelled documents."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import slice_batches, decode_strings
from tillhouse.llm.frames import map_texts, select_id_and_text, repartition_if_small
from tillhouse.llm.lexicon import TextNormaliser, Lexicon
from tillhouse.operators.joins import skew_join
from tillhouse.session import pin, create_scratch_dir

# Benign English phrases containing a word that is abusive in other contexts.
EXCEPTIONS = (
    "blue tit",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "killer whale",
    "pond scum",
    "pussy willow",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash collect*",
)
MAX_LABELLED_DOCS = 50_000
MAX_TERMS = 5_000
STEM_LENGTHS = (4, 5, 6)
# Minimum fraction of a term's occurrences that must be in toxic documents.
MIN_PRECISION = 0.6
# A term stays in the lexicon only if it ranks in the top N by evidence in at least one toxic document.
TERMS_PER_DOCUMENT = 3
# Smoothing added to every word count, so that a single match cannot dominate a very short text.
EXTRA_WORDS = 20

_RATE_STEPS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic function that maps the square root of matched weight per word to a score."""

    lexicon: Lexicon
    intercept: float = -4.0
    slope: float = 50.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``terms`` (the distinct matched entries), ``rate``, ``score`` and ``predicted``.

        A null or empty text matches nothing and gets the lowest score. Scoring uses only the text, so null
        and duplicate ids pass through.
        """
        lexicon = self.lexicon

        def match_texts(texts: pa.Array) -> list:
            scans = [lexicon.scan(text) for text in decode_strings(texts)]
            rates = [
                sum(map(lexicon.weights.get, matches)) / (n_words + EXTRA_WORDS)
                for matches, n_words in scans
            ]
            return [[sorted(set(matches)) for matches, _ in scans], rates]

        score = 1 / (1 + F.exp(-self.intercept - self.slope * F.sqrt("rate")))
        match_rates = map_texts(
            repartition_if_small(docs), match_texts, "terms array<string>, rate double"
        )
        return match_rates.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_labelled: int = MAX_LABELLED_DOCS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model with ``known_terms`` plus up to ``max_terms`` learned words and stems, and as many exceptions.

    ``labels`` has columns ``doc_id`` and ``toxic``. Null ids and labels are skipped, and an id is toxic if any of its
    labels is. Duplicate texts count once, as toxic if at least half of them are. At most ``max_labelled`` distinct
    texts are used, sampled by hash. Unless both classes are present, nothing is learned and only the known
    terms are used.
    """
    with create_scratch_dir(docs.sparkSession, "toxicity") as scratch:
        sample = pin(_distinct_labelled_texts(docs, labels, max_labelled), scratch)
        word_counts = pin(_word_counts(sample), scratch)
        terms = _prune_redundant_terms(
            sample.filter("toxic"),
            pin(_select_significant_terms(word_counts, max_terms), scratch),
            exceptions,
        )
        lexicon = Lexicon(
            terms | dict(known_terms or {}),
            [*exceptions, *_find_stem_exceptions(word_counts, terms, max_terms)],
        )
        return _calibrate_model(ToxicityModel(lexicon), sample)


def _distinct_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return distinct labelled texts with ``text_hash`` and ``toxic`` columns. Duplicates add no evidence."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    by_hash = skew_join(texts.drop("text"), doc_labels, "doc_id").groupBy("text_hash")
    deduped = by_hash.agg(
        F.min("doc_id").alias("doc_id"),
        (2 * F.count_if("toxic") >= F.count("*")).alias("toxic"),
    )
    sampled = deduped.orderBy("text_hash").limit(max_labelled)
    return (
        texts.join(F.broadcast(sampled), ["doc_id", "text_hash"])
        .drop("doc_id")
        .dropDuplicates(["text_hash"])
    )


def _word_counts(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each normalised word."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = TextNormaliser()
        for batch in slice_batches(batches, "text", 4 << 20):
            for label in (False, True):
                texts = decode_strings(
                    batch["text"].filter(
                        batch["toxic"].to_numpy(zero_copy_only=False) == label
                    )
                )
                counts = Counter(
                    word for text in texts for word in set(normalise(text).split())
                )
                if counts:
                    freqs = np.array(list(counts.values()))
                    yield pa.record_batch(
                        {
                            "word": list(counts),
                            "toxic": freqs * label,
                            "clean": freqs * (not label),
                        }
                    )

    counts = repartition_if_small(sample).mapInArrow(
        count_words, "word string, toxic long, clean long"
    )
    return counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _stems() -> Column:
    stems = [
        F.expr(f"if(length(word) >= {size}, left(word, {size}) || '*', NULL)")
        for size in STEM_LENGTHS
    ]
    return F.array_compact(F.array(*stems))


def _select_significant_terms(word_counts: DataFrame, max_terms: int) -> DataFrame:
    """Select words and stems significantly over-represented in toxic documents, correcting for multiple testing."""
    n_toxic, n_clean, vocab_size = word_counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    prior = ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2)
    terms = word_counts.select(
        F.explode(F.array_append(_stems(), F.col("word"))).alias("term"),
        "toxic",
        "clean",
    )
    return (
        terms.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn(
            "weight", (F.col("toxic") + prior) / (F.col("toxic") + F.col("clean") + 1)
        )
        .withColumn(
            "evidence",
            F.expr(
                f"toxic * ln(weight / {prior}D) + clean * ln((1 - weight) / {1 - prior}D)"
            ),
        )
        .filter(
            (F.col("weight") >= max(MIN_PRECISION, prior))
            & (F.col("evidence") > math.log(vocab_size + 1))
        )
        # A stem with the same counts as a longer entry only adds a risk of false positives.
        .groupBy(F.left("term", F.lit(STEM_LENGTHS[0])), "weight", "evidence")
        .agg(
            F.max_by(
                "term", F.struct(~F.col("term").endswith("*"), F.length("term"), "term")
            ).alias("term")
        )
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .select("term", "weight", "evidence")
    )


def _prune_redundant_terms(
    toxic_docs: DataFrame, candidates: DataFrame, exceptions: Sequence[str]
) -> dict[str, float]:
    """Drop terms that only co-occur with stronger ones, such as rare words in near-duplicate toxic texts."""
    weights = dict(candidates.select("term", "weight").collect())
    scored = ToxicityModel(Lexicon(weights, exceptions)).score(toxic_docs)
    matches = scored.select("text_hash", F.explode("terms").alias("term")).join(
        F.broadcast(candidates), "term"
    )
    rank = F.row_number().over(
        Window.partitionBy("text_hash").orderBy(F.desc("evidence"), "term")
    )
    top_terms = matches.withColumn("place", rank).filter(
        F.col("place") <= TERMS_PER_DOCUMENT
    )
    return dict(top_terms.select("term", "weight").distinct().collect())


def _find_stem_exceptions(
    word_counts: DataFrame, terms: Iterable[str], max_words: int
) -> list[str]:
    """Return words that start with one of the stems but occur mostly in clean documents."""
    stems = F.split(F.lit(" ".join(terms)), " ")
    benign_words = word_counts.filter(
        (F.col("clean") > F.col("toxic") + 1) & F.arrays_overlap(_stems(), stems)
    )
    return [
        row.word
        for row in benign_words.orderBy(F.desc("clean"), "word")
        .limit(max_words)
        .collect()
    ]


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the coefficients to a histogram of the sample by damped Newton steps, with the current ones as a prior."""
    rate_bin = F.round(F.sqrt(F.least("rate", F.lit(1.0))) * _RATE_STEPS)
    histogram = (
        model.score(sample)
        .groupBy(rate_bin)
        .agg(F.count_if("toxic"), F.count("*"))
        .collect()
    )
    bins, n_toxic, n_docs = np.array(sorted(histogram), float).reshape(-1, 3).T
    if n_toxic.sum() in (0, n_docs.sum()):
        return model
    features = np.stack([np.ones_like(bins), bins / _RATE_STEPS], axis=1)
    coefs = prior = np.array([model.intercept, model.slope])
    l2_penalty = 1 / prior**2
    for _ in range(200):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (n_docs * probs - n_toxic) + l2_penalty * (
            coefs - prior
        )
        step = np.linalg.solve(
            (features.T * n_docs * probs * (1 - probs)) @ features
            + np.diag(l2_penalty),
            gradient,
        )
        coefs = coefs - step / max(1, 10 * np.abs(step / prior).max())
    return replace(model, intercept=float(coefs[0]), slope=max(float(coefs[1]), 0.0))
