import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import by_hand
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    document,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import bag, create_df
from tillhouse.llm.covariance import RobustEstimator, chi_square_quantile
from tillhouse.llm.quality import COUNT_COLUMNS, assess_quality, drop_low_quality
from tillhouse.llm.queries import quality_verdicts
from tillhouse.llm.text_statistics import with_statistics


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "\n", "#é\t", "\r\n", "\U0001f600<"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=rng.randint(0, 70)))
        for _ in range(300)
    ]
    texts += [row[1] for row in EDGE_CASE_ROWS]
    counts_df = (
        with_statistics(documents(spark, texts)).orderBy("doc_id").select(COUNT_COLUMNS)
    )
    assert counts_df.collect() == list(map(by_hand.counts, texts))


def test_chi_square_quantiles_match_tabulated_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.999, 6),
    ] == pytest.approx([7.378, 22.458], abs=1e-3)


def test_estimator_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100, 80], [80, 100]])
    # The outliers are multivariate: neither feature is extreme on its own. The second group has zero variance.
    inliers = rng.multivariate_normal([50, 20], covariance, 4000)
    outliers = rng.normal([70, 0], 4, (2000, 2))
    x, y = np.concatenate([inliers, outliers, np.ones((50, 2))]).T
    estimator = RobustEstimator(["x", "y"])
    features_df = spark.createDataFrame(
        pa.table({"group": [0] * 6000 + [1] * 50, "x": x, "y": y})
    )
    contaminated_fit, constant_fit = sorted(estimator.fit(features_df).collect())

    assert contaminated_fit.centre == pytest.approx([50, 20], abs=1)
    fitted_cov = np.linalg.inv(np.array(contaminated_fit.precision)[[[0, 1], [1, 2]]])
    assert fitted_cov[0, 1] / np.sqrt(
        fitted_cov[0, 0] * fitted_cov[1, 1]
    ) == pytest.approx(0.8, abs=0.05)
    assert contaminated_fit.log_determinant == pytest.approx(
        np.log(np.linalg.det(fitted_cov))
    )
    assert (constant_fit.centre, constant_fit.precision) == ([1, 1], [1, 0, 1])


def test_outliers_are_detected_per_source(spark, odd_docs):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 200).replace(" ", " | ")

    inliers = [document(n, generate_text(n, 200)) for n in range(100, 160)]
    inliers += [
        document(n, generate_table_text(n), source="tables") for n in range(200, 260)
    ]
    inliers += [
        document(n, generate_text(n, 200), "de", f"blog {n}") for n in range(300, 330)
    ]
    outliers = [
        document(400, generate_table_text(400)),
        document(401, generate_text(401, 200).upper(), "de", None),
    ]
    outliers += [document(402, generate_text(402, 200), source="tables")]
    filtered_df = drop_low_quality(
        odd_docs.unionByName(
            create_df(spark, inliers + outliers, DOCUMENTS_SCHEMA),
            allowMissingColumns=True,
        )
    )
    assert filtered_df.columns == odd_docs.columns
    assert bag(row[:5] for row in filtered_df.collect()) == bag(
        inliers + EDGE_CASE_ROWS[5:11]
    )


def test_small_groups_use_only_base_rules(odd_docs, no_docs):
    kept_flags = [5 <= index < 11 for index in range(len(EDGE_CASE_ROWS))]
    expected = [
        (row[0], *by_hand.counts(row[1]), not kept, kept, None)
        for row, kept in zip(EDGE_CASE_ROWS, kept_flags)
    ]
    assert bag(assess_quality(odd_docs)) == bag(expected)
    assert assess_quality(no_docs).collect() == []


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    texts = {doc_id: text for doc_id, text, *_ in read_table_rows(sample_dir)}
    labels = {
        doc_id: quality for doc_id, quality, _ in read_table_rows(sample_dir, "labels")
    }
    rows = quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: by_hand.counts(text) for doc_id, text in texts.items()
    }
    confusion_matrix = bag(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert (
        confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )
