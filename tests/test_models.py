"""Tests for the ML models, evaluated on held-out prescribers."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from claimloom.models.segments import FEATURES
from claimloom.queries import estimates
from claimloom.sources.extracts import CLAIM_HISTORY, DRUG_CATALOG, RAW_CLAIMS
from tests.support import data_dir, make_raw_row, collect_sorted_rows, write_extract

# Synthetic specialties mapped to the generic drugs they prescribe most (one letter per drug).
DRUGS_BY_SPECIALTY = {"Hearts": "ABC", "Skin": "CDE", "Nerves": "EFG"}


def make_prescription_rows(relabel_test_npis: bool = False) -> list[dict]:
    rng = random.Random(5)
    rows = []
    for npi in range(1, 301):
        specialty = rng.choices(list(DRUGS_BY_SPECIALTY), weights=[2, 1, 1])[0]
        label = "Wrong" if relabel_test_npis and npi % 5 == 0 else specialty
        for generic_name in rng.choices(
            DRUGS_BY_SPECIALTY[specialty] * 6 + "ABCDEFG", k=4
        ):
            rows.append(
                make_raw_row(
                    prscrbr_npi=str(npi), prscrbr_type=label, gnrc_name=generic_name
                )
            )
    return [
        *rows,
        make_raw_row(prscrbr_npi="1001", prscrbr_type=None, gnrc_name="D"),
        make_raw_row(prscrbr_npi="1002", prscrbr_type="Skin", gnrc_name="never seen"),
        make_raw_row(prscrbr_npi="1002", prscrbr_type="Nerves", gnrc_name="never seen"),
        make_raw_row(prscrbr_npi="1003", gnrc_name=" "),
    ]


def accuracy_gain_over_baseline(predictions: list[tuple]) -> float:
    """Return test accuracy minus that of always predicting the train fold's majority class."""
    ((majority_class, _),) = Counter(
        p[2] for p in predictions if p[1] == "train"
    ).most_common(1)
    held_out = [
        (label, predicted)
        for _, fold, label, predicted in predictions
        if fold == "test"
    ]
    return np.mean(
        [
            (label == predicted) - (label == majority_class)
            for label, predicted in held_out
        ]
    )


def test_specialty_model_is_fit_on_train_fold_only(spark, tmp_path):
    write_extract(tmp_path, RAW_CLAIMS, make_prescription_rows())
    predictions = collect_sorted_rows(
        estimates.specialty_prediction(spark, str(tmp_path))
    )
    assert accuracy_gain_over_baseline(predictions) > 0.3
    assert predictions[300:] == [
        (1001, "unlabelled", None, "Skin"),
        (1002, "unlabelled", None, "Hearts"),
    ]
    write_extract(tmp_path, RAW_CLAIMS, make_prescription_rows(relabel_test_npis=True))
    relabelled_predictions = collect_sorted_rows(
        estimates.specialty_prediction(spark, str(tmp_path))
    )
    assert [row[3] for row in relabelled_predictions] == [row[3] for row in predictions]


def test_specialty_prediction_is_null_without_training_data(spark, tmp_path):
    write_extract(tmp_path, RAW_CLAIMS, [make_raw_row(prscrbr_npi="5")])
    assert collect_sorted_rows(
        estimates.specialty_prediction(spark, str(tmp_path))
    ) == [(5, "test", "Cardiology", None)]


def test_specialty_accuracy_beats_baseline_on_full_release(spark):
    predictions = collect_sorted_rows(
        estimates.specialty_prediction(spark, data_dir("sf0.1"))
    )
    assert accuracy_gain_over_baseline(predictions) > 0.1


def test_beneficiary_estimates_vary_by_drug_and_are_clamped_when_suppressed(
    spark, tmp_path
):
    def make_claim(
        npi: int, generic_name: str | None, claim_count: int, beneficiaries: str | None
    ) -> dict:
        return make_raw_row(
            prscrbr_npi=str(npi),
            gnrc_name=generic_name,
            tot_clms=str(claim_count),
            tot_benes=beneficiaries,
        )

    rows = [make_claim(npi, "ACUTE", 1000, "900") for npi in (1, 2, 3)]
    rows += [make_claim(npi, None, 1200, "100") for npi in (1, 2, 3)]
    rows += [
        make_claim(5, "ACUTE", 100, "1"),
        make_claim(5, None, 120, "1"),
        make_claim(5, "NEW", 66, "1"),
    ]
    rows += [
        make_claim(6, "ACUTE", 50, " * "),
        make_claim(6, None, 2, "*"),
        make_claim(6, None, 2, "*"),
    ]
    rows += [
        make_claim(7, "UNUSED", 0, "*"),
        make_claim(7, "UNUSED", 9, None),
        make_claim(7, "UNUSED", 9, "-1"),
    ]
    write_extract(tmp_path, RAW_CLAIMS, rows)

    result = collect_sorted_rows(
        estimates.suppressed_count_estimate(spark, str(tmp_path))
    )

    assert [row for row in result if row[1] != "train"] == [
        (None, "test", 1, 120, 1, pytest.approx(10, rel=0.05)),
        (None, "withheld", 2, 4, 0, 2),
        ("ACUTE", "test", 1, 100, 1, pytest.approx(90, rel=0.05)),
        ("ACUTE", "withheld", 1, 50, 0, 10),
        ("NEW", "test", 1, 66, 1, pytest.approx(30)),
    ]


def test_beneficiary_estimates_beat_baseline_on_full_release(spark):
    totals = estimates.suppressed_count_estimate(spark, data_dir("sf0.1")).toPandas()
    train, test = (totals[totals.fold == fold] for fold in ("train", "test"))
    baseline = test.total_claims * train.reported_total.sum() / train.total_claims.sum()
    absolute_error = (test.estimated_total - test.reported_total).abs().sum()
    assert absolute_error < 0.8 * (baseline - test.reported_total).abs().sum()


def test_profiles_use_paid_claims_of_known_drugs(spark, tmp_path):
    write_extract(tmp_path, DRUG_CATALOG, [(1, "A", "A"), (2, None, None)])
    write_extract(
        tmp_path,
        CLAIM_HISTORY,
        [
            (1, 1, None, None, 30, 0, 100.0, 900, 2024),
            (1, 2, None, None, 10, 0, 300.0, 100, 2025),
            (1, 2, None, None, 10, 0, -5.0, 100, 2025),
            (2, 3, None, None, 10, 0, 300.0, 100, 2025),
        ],
    )
    (profile,) = collect_sorted_rows(
        estimates.prescriber_segments(spark, str(tmp_path))
    )
    assert profile == pytest.approx((1, math.log(40), math.log(10), 0.25, 25, 0))


def test_segments_have_low_within_cluster_variance(spark):
    profiles = estimates.prescriber_segments(spark, data_dir("sf0.01")).toPandas()
    features = profiles[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(profiles.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert set(centroids.index) == set(range(8))
    assert np.mean(squared_distances.argmin(axis=1) == profiles.segment) > 0.9
    inertia = squared_distances[np.arange(len(profiles)), profiles.segment].sum()
    assert inertia < 0.55 * (scaled_features**2).to_numpy().sum()
