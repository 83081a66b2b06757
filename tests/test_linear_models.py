"""Test logistic regression on the ratios against a single-node reference solver."""

import numpy as np
import pytest

from solvara.models import across_years
from solvara.operators.logistic import RegressionSpec, fit_per_group
from solvara.plans import explanation
from solvara.plans.features import unit_deviation_scale
from solvara.schema import RATIOS
from solvara.sources.tables import create_small_dataframe
from tests import made_up, plain


def held_out_auc(features, labels, is_test, penalty=0.01):
    weights = plain.fit_logistic(features[~is_test], labels[~is_test], penalty)[1:]
    return plain.auc((features[is_test] * weights).sum(axis=1), labels[is_test])


def test_coefficients_match_reference_solver(spark, data_dir):
    statements = plain.statements(data_dir)
    expected = plain.fit_logistic(plain.scaled(statements.ratios), statements["class"])
    actual = dict(explanation.logistic_coefficients(spark, data_dir).collect())
    assert actual == pytest.approx(
        dict(zip(["intercept", *RATIOS], expected)), abs=1e-6
    )


def test_fits_one_model_per_sector_with_both_classes(spark, data_dir):
    statements = plain.statements(data_dir)
    ratios = plain.scaled(statements.ratios)[:, [0, 1, 2, 9]]
    labels = statements["class"]
    sector_masks = {
        sector: statements["sector_id"] == sector
        for sector in set(statements["sector_id"]) - {None}
    }
    expected = {
        sector: pytest.approx(
            [
                mask.sum(),
                labels[mask].sum(),
                *plain.fit_logistic(ratios[mask], labels[mask]),
            ],
            abs=1e-6,
        )
        for sector, mask in sector_masks.items()
        if len(set(labels[mask])) == 2
    }
    assert {
        row[0]: row[1:]
        for row in explanation.per_sector_models(spark, data_dir).collect()
    } == expected


def test_group_models_match_reference_above_and_below_single_task_limit(spark):
    rng = np.random.default_rng(0)
    ratios = rng.standard_cauchy((900, 3))
    groups = rng.choice([1, 1, 1, 2, 2, 3], size=900)
    labels = (ratios[:, 0] + rng.normal(size=900) * (groups != 2) > 1).astype(int)
    df = create_small_dataframe(
        spark, zip(groups, labels, ratios), "part INT, label INT, ratios ARRAY<DOUBLE>"
    ).repartition(4)
    models = fit_per_group(
        df, RegressionSpec(np.zeros(3), np.eye(3), 0.01), one_task_rows=200
    ).collect()
    assert sorted(row.n_rows > 200 for row in models) == [False, True, True]
    for row in models:
        mask = groups == row.part
        assert row.weights == pytest.approx(
            plain.fit_logistic(ratios[mask], labels[mask]), abs=1e-6
        )


def test_leave_one_year_out_matches_reference(spark, data_dir, monkeypatch):
    monkeypatch.setattr(across_years, "YEARS_AT_ONCE", 3)
    statements = plain.statements(data_dir)
    labels, expected = statements["class"], []
    for year_no in np.unique(statements["year_no"]):
        is_test = statements["year_no"] == year_no
        scaled = plain.scaled(statements.ratios, statements.ratios[~is_test])
        counts = (~is_test).sum(), is_test.sum(), labels[is_test].sum()
        expected += [
            (year_no, p, *counts, held_out_auc(scaled, labels, is_test, p))
            for p in (0.001, 0.01, 0.1)
        ]
    np.testing.assert_allclose(
        sorted(explanation.leave_one_year_out(spark, data_dir).collect()),
        expected,
        atol=1e-9,
    )


def test_feature_set_comparison_holds_out_last_year(spark, data_dir):
    statements = plain.statements(data_dir)
    labels = statements["class"]
    is_test = statements["year_no"] == statements["year_no"].max()
    scaled = plain.scaled(statements.ratios, statements.ratios[~is_test])
    variances, axes = plain.principal_axes(scaled[~is_test])
    # For columns with equal variance, the ANOVA F-statistic increases with the distance between class means.
    separation = np.abs(
        scaled[~is_test & (labels == 1)].mean(axis=0)
        - scaled[~is_test & (labels == 0)].mean(axis=0)
    )
    feature_sets = {
        "all": scaled,
        "anova10": scaled[:, np.argsort(-separation)[:10]],
        **{
            f"pca{count}": scaled @ axes[:, :count] / np.sqrt(variances[:count])
            for count in (5, 10, 20)
        },
    }
    expected = {
        name: pytest.approx(
            [
                matrix.shape[1],
                (~is_test).sum(),
                is_test.sum(),
                held_out_auc(matrix, labels, is_test),
            ]
        )
        for name, matrix in feature_sets.items()
    }
    assert {
        row[0]: row[1:]
        for row in explanation.feature_set_comparison(spark, data_dir).collect()
    } == expected


def test_single_class_input_produces_no_models(spark, one_class_dir):
    assert explanation.logistic_coefficients(spark, one_class_dir).collect() == []
    assert explanation.per_sector_models(spark, one_class_dir).collect() == []
    assert [
        row.auc
        for row in explanation.feature_set_comparison(spark, one_class_dir).collect()
    ] == [None] * 5


def test_auc_is_null_when_train_or_test_has_no_positives(spark, tmp_path):
    input_dir = made_up.write_tables(
        tmp_path, yearly_ratios=made_up.statements(30, bankrupt=1)
    )
    assert [
        row.auc for row in explanation.leave_one_year_out(spark, input_dir).collect()
    ] == [None] * 9


def test_empty_input_produces_no_auc(spark, empty_dir):
    assert explanation.leave_one_year_out(spark, empty_dir).collect() == []
    assert {
        row[2:]
        for row in explanation.feature_set_comparison(spark, empty_dir).collect()
    } == {(0, 0, None)}


def test_supports_many_distinct_years(spark, tmp_path):
    rows = [
        row | {"year_no": year_no}
        for year_no, row in enumerate(made_up.statements(1100, bankrupt=100))
    ]
    input_dir = made_up.write_tables(tmp_path, yearly_ratios=rows)
    ratios = plain.statements(input_dir).ratios
    actual = sorted(unit_deviation_scale(spark, input_dir).collect())
    assert [row.held_out for row in actual] == [False] * 1099 + [True]
    np.testing.assert_allclose(
        [row.features for row in actual], plain.scaled(ratios, ratios[:-1])
    )
    assert {
        row[2:4]
        for row in explanation.feature_set_comparison(spark, input_dir).collect()
    } == {(1099, 1)}
