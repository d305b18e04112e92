"""Evaluate the quality and toxicity models on held-out texts. All test data is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimloom.llm.labelled import sample_labelled_docs
from claimloom.llm.ordinal_regression import CumulativeLink, SparseRows
from claimloom.llm.quality import QualityClassifier
from claimloom.llm.tables import LABELS
from claimloom.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

# Synthetic toxic terms, grouped by severity grade starting at 1.
TOXIC_TERMS = (["blorf", "snerk"], ["grawlix", "zzyzx"], ["quaggy", "fnord"])


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 40 + seed % 200).split()
    variants = [
        " ".join(word.upper() + "!!" for word in words),
        " ".join(words[:3] * 40),
        " ".join(f"{word} {n * 7919}" for n, word in enumerate(words)),
    ]
    return variants[seed % 3]


def generate_toxic_text(seed: int, grade: int, num_words: int = 150) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for term in rng.choices(TOXIC_TERMS[grade - 1], k=3) if grade else []:
        words.insert(rng.randrange(len(words)), rng.choice([term, f"{term.upper()}!"]))
    return " ".join(words)


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_df(
        spark, LABELS.ddl, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)]
    )
    assert collect_sorted_rows(sample_labelled_docs(docs, labels_df, "quality", 5)) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    assert sample_labelled_docs(docs, labels_df, "quality", 1).count() == 1


def test_posterior_matches_gaussians_with_covariance_shrinkage():
    rng = np.random.default_rng(1)
    is_good = np.arange(400) % 4 > 0
    features = (
        rng.normal(size=(400, 3))
        @ rng.normal(size=(3, 3))
        * np.where(is_good, 1, 4)[:, None]
    )
    class_covs = [
        np.cov(features[is_good == label].T, bias=True) for label in (False, True)
    ]
    pooled_cov = 0.25 * class_covs[0] + 0.75 * class_covs[1]
    densities = []
    for label, class_cov in enumerate(class_covs):
        shrunk_cov = 0.9 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.1 * np.diag(
            features.var(axis=0) + 1e-4
        )
        deviations = features - features[is_good == label].mean(axis=0)
        mahalanobis = np.einsum(
            "ni,ij,nj->n", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        prior = np.sum(is_good == label) + 1
        densities.append(
            prior * np.exp(-mahalanobis / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    classifier = QualityClassifier.from_points(
        features, is_good, pooling=0.3, ridge=0.1
    )
    assert classifier.posterior(features) == pytest.approx(
        densities[1] / sum(densities)
    )


def test_quality_filter_drops_only_low_quality_held_out_docs(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 40 + n))
        for n in range(400)
    ]
    labels_df = create_df(spark, LABELS.ddl, [(n, int(n % 4 > 0)) for n in range(200)])
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, *EDGE_CASE_DOCUMENTS])
    )
    classifier = QualityClassifier.fit(docs, labels_df)

    filtered_df = classifier.keep_good(docs)
    assert filtered_df.dtypes == docs.dtypes
    held_out_df = filtered_df.filter("doc_id BETWEEN 200 AND 399").select("doc_id")
    assert collect_sorted_rows(held_out_df) == [(n,) for n in range(200, 400) if n % 4]
    assert filtered_df.filter("doc_id = 9006").count() == 3
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_rows(docs.select(classifier.score()))
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(2)
    dense = (rng.random((6000, 3)) < 0.4) * 1.0
    latent = dense @ [2.0, 0.0, -1.0] + rng.logistic(size=6000)
    ranks = np.searchsorted([-0.5, 1.0, 2.5], latent)
    features = SparseRows(dense.shape, *np.nonzero(dense), dense[dense > 0])
    model = CumulativeLink.fit(features, ranks, lasso=np.zeros(3), ridge=0)
    assert model.weights == pytest.approx([2, 0, -1], abs=0.15)
    assert model.thresholds == pytest.approx([-0.5, 1, 2.5], abs=0.15)
    assert (
        CumulativeLink.fit(features, ranks, lasso=np.ones(3), ridge=0).weights[2] == 0
    )


def test_toxicity_model_predicts_held_out_severity_grades(spark):
    rows = [(n, generate_toxic_text(n, n % 4)) for n in range(400)]
    # This document's only toxic terms appear after 20,000 non-toxic words.
    rows.append((403, f"{generate_text(1, 20_000)} {generate_toxic_text(403, 3, 5)}"))
    labels_df = create_df(spark, LABELS.ddl, [(n, None, n % 4) for n in range(300)])
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, *EDGE_CASE_DOCUMENTS])
    )
    model = ToxicityModel.fit(docs, labels_df)

    scored_df = docs.select("doc_id", model.assess().alias("found")).select(
        "doc_id", "found.*"
    )
    for doc_id, severity, grade, p_toxic in collect_sorted_rows(
        scored_df.filter("doc_id BETWEEN 300 AND 399")
    ):
        assert grade == doc_id % 4 == round(severity) and (p_toxic > 0.5) == (grade > 0)
    filtered_df = model.keep_harmless(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert (
        filtered_df.count() == 100 + len(EDGE_CASE_DOCUMENTS)
        and filtered_df.filter("doc_id = 403").isEmpty()
    )


@pytest.mark.parametrize(
    ("labels", "quality", "severity"),
    [
        ([], 0.5, 0),
        ([(1, 1, 0), (2, 1, 0)], 0.75, 0),
        ([(1, 0, 2), (2, 7, -1)], 1 / 3, 2),
    ],
)
def test_single_class_or_empty_labels_yield_constant_scores(
    spark, labels, quality, severity
):
    docs = create_documents_df(spark, [(1, "a b"), (2, None)])
    labels_df = create_df(spark, LABELS.ddl, labels)
    scores = (
        QualityClassifier.fit(docs, labels_df).score(),
        ToxicityModel.fit(docs, labels_df).assess(),
    )
    scored_df = docs.select(scores[0], scores[1]["severity"])
    assert collect_sorted_rows(scored_df) == [pytest.approx((quality, severity))] * 2
    assert create_documents_df(spark, []).select(*scores).collect() == []
