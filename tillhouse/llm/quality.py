"""Filter out documents that are statistical outliers for their language and source. No Python runs on the executors.

Two fixed rules are applied first. Each remaining document is represented by a feature vector of text statistics and
rejected if its Mahalanobis distance from its group's :mod:`robust estimate <tillhouse.llm.covariance>` exceeds a
threshold. The text is scanned once; all later stages use only a few numeric columns per document.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.covariance import (
    SUPPORT_FRACTION,
    RobustEstimator,
    chi_square_quantile,
)
from tillhouse.llm.frames import DOC_KEY, doc_key_columns, repartition_if_small, without
from tillhouse.llm.text_statistics import with_statistics
from tillhouse.operators.joins import skew_join
from tillhouse.session import pin, create_scratch_dir

# Proportions are smoothed for short texts and arcsine-transformed to stabilize their variance. Each feature is scaled
# by a difference considered negligible, such as one e-mail address in a page or one duplicate line in twenty.
FEATURES = {
    "word_length": "ln((word_chars + 100) / (n_words + 20)) / 0.08",
    "symbols": "asin(sqrt(n_symbols / (word_chars + 200))) / 0.03",
    "marks": "asin(sqrt(n_marks / (word_chars + 200))) / 0.04",
    "capitals": "asin(sqrt(n_capitals / (word_chars + 200))) / 0.08",
    "dup_lines": "asin(sqrt(n_dup_lines / (n_lines + 4))) / 0.15",
    "repeats": "asin(sqrt(n_repeat_words / (n_words + 20))) / 0.15",
}
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and outlier detection.

    ``support`` is the fraction of a group used to fit its estimate; the rest can be outliers without biasing it.
    ``coverage`` is the fraction of normally distributed vectors that would be kept. Sources with fewer than
    ``min_group`` documents are pooled by language. If the pool is also too small, only the base rules apply.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = SUPPORT_FRACTION
    coverage: float = 0.9999
    min_group: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and the Mahalanobis ``distance``.

    Null or empty text fails the base rules. The distance is null for documents that fail them or have no group
    estimate. A null or missing ``lang`` or ``source`` is treated as a regular grouping value. Duplicate rows all
    count towards their group, and identical feature vectors within a group always get the same result.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the documents rejected by :func:`assess_quality`, along with any rows that have the same id and text."""
    return without(
        docs,
        pin(
            _apply_quality_rules(docs, rules)
            .filter(~F.col("kept"))
            .select(DOC_KEY)
            .distinct()
        ),
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    with create_scratch_dir(docs.sparkSession, "statistics") as scratch:
        stats = pin(_compute_document_stats(docs, rules), scratch)
        sizes = pin(
            stats.filter("NOT base_failed").groupBy("language", "origin").count(),
            scratch,
        )
        grouped = skew_join(
            stats,
            pin(_assign_reference_groups(sizes, rules.min_group), scratch),
            "origin",
            "left",
        )
        expressions = FEATURES | {"group": "if(base_failed, NULL, group)"}
        vectors = pin(
            grouped.withColumns(
                {name: F.expr(expression) for name, expression in expressions.items()}
            )
        )

    estimator = RobustEstimator(FEATURES, rules.support)
    estimates = estimator.fit(
        vectors.filter("group IS NOT NULL").select("group", *FEATURES)
    )
    threshold = chi_square_quantile(rules.coverage, len(FEATURES)) ** 0.5
    scored = skew_join(vectors, estimates, "group", "left")
    scored = scored.withColumn("distance", F.sqrt(estimator.squared_distance()))
    return scored.withColumn(
        "kept",
        ~F.col("base_failed") & F.coalesce(F.col("distance") <= threshold, F.lit(True)),
    )


def _compute_document_stats(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-document statistics, with hashed ``language`` and ``origin`` (language and source) keys."""
    lang, source = [
        F.expr(name if name in docs.columns else "NULL").cast("string")
        for name in ("lang", "source")
    ]
    lang_hash = F.xxhash64(lang, lang.isNull())
    keys = [
        lang_hash.alias("language"),
        F.xxhash64(lang_hash, source, source.isNull()).alias("origin"),
    ]
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats = with_statistics(
        repartition_if_small(docs.select("doc_id", *doc_key_columns(), *keys, "text"))
    ).drop("text")
    return stats.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )


def _assign_reference_groups(sizes: DataFrame, min_size: int) -> DataFrame:
    """Map each ``origin`` to a reference ``group``: itself, its language pool, or none if both are too small."""
    small_origins = sizes.filter(F.col("count") < min_size)
    pools = (
        small_origins.groupBy("language")
        .agg(F.sum("count").alias("pooled"))
        .filter(F.col("pooled") >= min_size)
    )
    large_origins = sizes.filter(F.col("count") >= min_size).selectExpr(
        "origin", "origin AS group"
    )
    return large_origins.union(
        skew_join(small_origins, pools, "language").select("origin", "language")
    )
