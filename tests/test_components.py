"""Test imputation, scaling and PCA against NumPy and Spark ML transformers."""

import logging

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, Imputer, StandardScaler, VectorAssembler

from solvara.models.history import History, moments_by_class, read_statements
from solvara.operators.statements import ratio_columns
from solvara.plans import explanation, features, profiling
from solvara.schema import RATIOS
from solvara.sources.tables import read_table
from tests import made_up, plain
from tests.comparing import assert_same_rows


def test_pca_variances_loadings_and_projections_match_numpy(spark, data_dir):
    scaled = plain.scaled(plain.statements(data_dir).ratios)
    variances, axes = plain.principal_axes(scaled)

    explained = np.array(
        sorted(features.pca_explained_variance(spark, data_dir).collect())
    )
    proportions = variances / variances.sum()
    np.testing.assert_allclose(
        explained.T,
        [range(1, 65), variances, proportions, proportions.cumsum()],
        atol=1e-8,
    )

    loadings = {
        row[:2]: row.loading for row in features.pca_loadings(spark, data_dir).collect()
    }
    actual = [
        [loadings[component, name] for component in range(1, 11)] for name in RATIOS
    ]
    np.testing.assert_allclose(actual, axes[:, :10], atol=1e-8)

    projected = [
        row[3:] for row in sorted(features.pca_projection(spark, data_dir).collect())
    ]
    np.testing.assert_allclose(projected, scaled @ axes[:, :10], atol=1e-7)


def test_pca_projection_matches_spark_ml(spark, tiny_dir):
    wide_df = read_statements(spark, tiny_dir).select(
        "year_no", "id", *ratio_columns(RATIOS)
    )
    stages = [
        Imputer(inputCols=list(RATIOS), outputCols=list(RATIOS)),
        VectorAssembler(inputCols=list(RATIOS), outputCol="filled"),
        StandardScaler(inputCol="filled", outputCol="scaled"),
        PCA(k=10, inputCol="scaled", outputCol="reduced"),
    ]
    pca_df = (
        Pipeline(stages=stages)
        .fit(wide_df)
        .transform(wide_df)
        .orderBy("year_no", "id")
        .select("reduced")
    )
    actual = [
        row[3:] for row in sorted(features.pca_projection(spark, tiny_dir).collect())
    ]
    np.testing.assert_allclose(
        np.abs(actual),
        np.abs([row.reduced.toArray() for row in pca_df.collect()]),
        atol=1e-7,
    )


def test_new_filings_use_preprocessing_fitted_on_history(spark, data_dir):
    history = plain.statements(data_dir).ratios
    filings = plain.filings(data_dir)
    _, axes = plain.principal_axes(plain.scaled(history))
    rows = sorted(features.prepare_new_filings(spark, data_dir).collect())
    assert [row[1:3] for row in rows] == filings.keys
    assert [row.n_missing for row in rows] == np.isnan(filings.ratios).sum(
        axis=1
    ).tolist()
    expected = plain.scaled(filings.ratios, history) @ axes[:, :10]
    np.testing.assert_allclose([row[4:] for row in rows], expected, atol=1e-7)


@pytest.mark.parametrize("count", [0, 1])
def test_explained_variance_ratio_is_null_for_zero_variance(spark, tmp_path, count):
    input_dir = made_up.write_tables(
        tmp_path, yearly_ratios=made_up.statements(count, bankrupt=0)
    )
    assert {
        row[1:] for row in features.pca_explained_variance(spark, input_dir).collect()
    } == {(0.0, None, None)}
    assert [row[3:] for row in features.pca_projection(spark, input_dir).collect()] == [
        (0.0,) * 10
    ] * count


def test_all_missing_ratio_stays_null_and_logs_warning(spark, tmp_path, caplog):
    input_dir = made_up.write_tables(
        tmp_path,
        yearly_ratios=[row | {"attr9": "?"} for row in made_up.statements(20, 5)],
    )
    with caplog.at_level(logging.WARNING):
        rows = features.mean_impute(spark, input_dir).collect()
    assert {
        tuple(np.flatnonzero([value is None for value in row.ratios])) for row in rows
    } == {(8,)}
    assert "attr9" in caplog.text


def test_value_that_overflows_when_squared_only_affects_scale(spark, tmp_path):
    def write_scaled_tables(name, exponent):
        values = [
            f"1e{exponent + 100}",
            "?",
            *(f"{n}e{exponent}" for n in range(2, 40)),
        ]
        rows = [
            row | {"attr3": value}
            for row, value in zip(made_up.statements(40, bankrupt=12), values)
        ]
        return made_up.write_tables(tmp_path / name, yearly_ratios=rows)

    baseline_dir = write_scaled_tables("usual", 0)
    scaled_dir = write_scaled_tables("huge", 100)
    for analysis in (
        features.pca_projection,
        explanation.feature_ranking_anova,
        explanation.logistic_coefficients,
    ):
        assert_same_rows(
            analysis(spark, scaled_dir).collect(),
            analysis(spark, baseline_dir).collect(),
        )
    for analysis, exprs in [
        (profiling.ratio_summary_by_class, ["label", "mean / {0}", "deviation / {0}"]),
        (
            profiling.class_density_curves,
            ["label", "point", "x / {0}", "density * bandwidth"],
        ),
    ]:
        actual_df, expected_df = (
            analysis(spark, input_dir)
            .filter("attr = 'attr3'")
            .selectExpr(*(expr.format(scale) for expr in exprs))
            for input_dir, scale in [(scaled_dir, 1e100), (baseline_dir, 1.0)]
        )
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_means_stddevs_and_axes_are_identical_after_repartitioning(spark, tiny_dir):
    extracts_df = read_table(spark, tiny_dir, "yearly_ratios")
    original = History.of(extracts_df)
    shuffled_df = original.statements.repartition(17, "id")
    repartitioned = History(shuffled_df, moments_by_class(shuffled_df))
    for get_stats in (
        lambda h: h.scaling.means,
        lambda h: h.scaling.deviations,
        lambda h: h.principal_axes().axes,
    ):
        assert get_stats(original).tolist() == get_stats(repartitioned).tolist()
