"""Test standard errors, calibration and recalibration of logged scores against reference implementations."""

import numpy as np
import pytest

from solvara.operators.isotonic import apply_calibration_maps, fit_calibration_maps
from solvara.plans import evaluation
from solvara.sources.tables import create_small_dataframe
from tests import plain


def fit_reference_isotonic(scores, labels):
    """Return distinct scores and their fitted values, the slopes of the lower convex hull of the cumulative sums."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cum_counts = np.r_[0, np.bincount(inverse).cumsum()]
    cum_positives = np.r_[0, np.bincount(inverse, labels).cumsum()]
    fitted_values, start = [], 0
    while start < len(unique_scores):
        slopes = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted_values += [slopes.min()] * (slopes.argmin() + 1)
        start = len(fitted_values)
    return unique_scores, fitted_values


def test_auc_standard_errors_match_pairwise_reference(spark, data_dir):
    actual = {
        row.model_name: row.standard_error
        for row in evaluation.roc_auc_interval(spark, data_dir).collect()
    }
    for name, (scores, labels) in plain.read_scores_by_model(data_dir).items():
        concordance = (1 + np.sign(scores[labels == 1, None] - scores[labels == 0])) / 2
        if min(concordance.shape) < 2:
            assert actual[name] is None
        else:
            variance = sum(
                means.var(ddof=1) / len(means)
                for means in (concordance.mean(axis=0), concordance.mean(axis=1))
            )
            assert actual[name] == pytest.approx(np.sqrt(variance), abs=1e-9)


def test_calibration_bins_match_histogram(spark, data_dir):
    expected = {}
    for name, (scores, labels) in plain.read_scores_by_model(data_dir).items():
        bin_ids = np.minimum(scores * 10, 9).astype(int)
        for bin_id in set(bin_ids):
            score = scores[bin_ids == bin_id]
            label = labels[bin_ids == bin_id]
            expected[name, bin_id] = pytest.approx(
                (len(score), *np.mean([score, label, (score - label) ** 2], axis=1))
            )
    assert {
        row[:2]: row[2:]
        for row in evaluation.score_calibration(spark, data_dir).collect()
    } == expected


def test_valid_scores_are_recalibrated_per_model(spark, data_dir):
    maps = {
        name: fit_reference_isotonic(*pairs)
        for name, pairs in plain.read_scores_by_model(data_dir).items()
    }
    expected = {
        row["score_id"]: (
            np.interp(row["score"], *maps[row["model_name"]])
            if row["model_name"] in maps
            else None
        )
        for row in plain.read_rows(data_dir, "score_log")
        if None not in (row["model_name"], row["score"]) and 0 <= row["score"] <= 1
    }
    actual = evaluation.recalibrate_scores(spark, data_dir).collect()
    assert len(actual) == len(expected) and {
        row.score_id: row.calibrated for row in actual
    } == pytest.approx(expected)


def test_calibration_interpolates_new_scores_and_returns_null_for_unknown_models(spark):
    schema = "model STRING, score DOUBLE, label INT"
    train_df = create_small_dataframe(
        spark, [("a", 0.2, 0), ("a", 0.4, 1), ("a", 0.6, 0), ("a", 0.8, 1)], schema
    )
    test_df = create_small_dataframe(
        spark,
        [*(("a", score, None) for score in (0.0, 0.3, 0.5, 1.0)), ("b", 0.5, None)],
        schema,
    )
    actual = sorted(
        apply_calibration_maps(
            test_df, fit_calibration_maps(train_df, "model"), "model"
        ).collect()
    )
    assert [row.calibrated for row in actual] == pytest.approx(
        [0.0, 0.25, 0.5, 1.0, None]
    )
    unmapped_df = apply_calibration_maps(
        test_df, fit_calibration_maps(train_df.limit(0), "model"), "model"
    )
    assert [row.calibrated for row in unmapped_df.collect()] == [None] * 5
