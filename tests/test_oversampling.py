"""Test that SMOTE samples are correctly interpolated and evenly distributed."""

from collections import Counter

import numpy as np
import pytest

from solvara.operators.oversampling import balance_classes
from solvara.plans import features
from solvara.sources.tables import create_small_dataframe
from tests import plain


def make_labelled_points(spark, labels):
    points = np.random.default_rng(0).normal(size=(len(labels), 3))
    rows = [
        (1, index, label, point)
        for index, (label, point) in enumerate(zip(labels, points))
    ]
    return create_small_dataframe(
        spark, rows, "year_no INT, id BIGINT, label INT, features ARRAY<DOUBLE>"
    )


@pytest.mark.parametrize(
    ("analysis", "recall"),
    [(features.smote_oversample, 1), (features.smote_oversample_approx, 0.85)],
)
def test_smote_interpolates_between_base_and_neighbour(
    spark, data_dir, analysis, recall
):
    statements = plain.statements(data_dir)
    is_bankrupt = statements["class"] == 1
    points = plain.scaled(statements.ratios)[is_bankrupt]
    key_to_index = {
        key: i
        for i, key in enumerate(
            key for key, selected in zip(statements.keys, is_bankrupt) if selected
        )
    }
    rows = analysis(spark, data_dir).collect()
    bases, neighbours = (
        np.array([key_to_index[row[start : start + 2]] for row in rows])
        for start in (1, 3)
    )
    gaps = np.array([row.gap for row in rows])

    assert len(rows) == len(is_bankrupt) - 2 * len(points)
    assert {row.label for row in rows} == {1}
    interpolated = points[bases] + gaps[:, None] * (points[neighbours] - points[bases])
    np.testing.assert_allclose(
        [row.features for row in rows], interpolated, rtol=1e-8, atol=1e-9
    )
    dist_matrix = plain.distances(points)
    assert (
        dist_matrix[bases, neighbours] <= np.sort(dist_matrix, axis=1)[bases, 4] + 1e-9
    ).mean() >= recall
    assert (
        0 <= gaps.min()
        and gaps.max() < 1
        and abs(gaps.mean() - 0.5) < 1.5 / np.sqrt(len(rows))
    )
    assert np.ptp(np.bincount(bases, minlength=len(points))) <= 1


def test_neighbours_are_sampled_uniformly(spark):
    balanced_df = balance_classes(
        make_labelled_points(spark, [1] * 6 + [0] * 6006), {0: 6006, 1: 6}
    )
    counts = [
        row["count"]
        for row in balanced_df.filter("is_synthetic")
        .groupBy("id", "neighbour_id")
        .count()
        .collect()
    ]
    assert len(counts) == 30 and 150 < min(counts) and max(counts) < 250


def test_balancing_preserves_original_rows_and_is_independent_of_partitioning(spark):
    df = make_labelled_points(spark, [0] * 8 + [1] * 29)
    baseline, repartitioned = (
        balance_classes(input_df, {0: 8, 1: 29}).collect()
        for input_df in (df, df.repartition(7))
    )
    assert sorted(map(repr, baseline)) == sorted(map(repr, repartitioned))
    assert Counter(row.label for row in baseline) == {0: 29, 1: 29}
    original_rows = [
        (row.year_no, row.id, row.label, row.features)
        for row in baseline
        if not row.is_synthetic
    ]
    assert sorted(original_rows) == df.collect()


@pytest.mark.parametrize(
    ("n_bankrupt", "n_synthetic"), [(0, 0), (1, 0), (2, 6), (8, 0)]
)
def test_synthetic_row_count_for_small_or_balanced_classes(
    spark, n_bankrupt, n_synthetic
):
    df = make_labelled_points(spark, [0] * 8 + [1] * n_bankrupt)
    assert (
        balance_classes(df, {0: 8, 1: n_bankrupt}).filter("is_synthetic").count()
        == n_synthetic
    )
