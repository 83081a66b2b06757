"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from solvara.operators import layout
from solvara.operators.histograms import SKETCH_SIZE, approximate_quantiles
from solvara.operators.roc import (
    build_class_sketches,
    approximate_roc_curves,
    approximate_auc,
)
from solvara.plans import evaluation, profiling
from solvara.schema import RATIOS
from solvara.sources.tables import create_small_dataframe
from tests import made_up, plain
from tests.comparing import get_physical_plan

SCORE_DISTRIBUTIONS = {
    "smooth": lambda signal: 1 / (1 + np.exp(-signal)),
    "crowded": lambda signal: 0.5 + signal * 1e-11,
    "tiny": lambda signal: np.exp(20 * (signal - 10)),
    "tied": lambda signal: (signal > 0) / 2 + (signal > 2) / 2,
}


def read_values_by_class(data_dir):
    table = plain.all_rows(data_dir)
    return {
        (label, name): values[~np.isnan(values)]
        for label in (0, 1)
        for name, values in zip(RATIOS, table.ratios[table["class"] == label].T)
    }


def generate_scores(distribution, count):
    rng = np.random.default_rng(0)
    labels = (rng.random(count) < 0.05).astype(int)
    return SCORE_DISTRIBUTIONS[distribution](rng.normal(size=count) + labels), labels


def test_quantile_rank_error_is_within_bound(spark, data_dir):
    expected = read_values_by_class(data_dir)
    rows = profiling.ratio_quantiles_approx(spark, data_dir).collect()
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == 7 * sum(len(values) > 0 for values in expected.values())
    )
    for row in rows:
        values, probability = expected[row.label, row.attr], row.percent / 100
        assert row.n_values == len(values) and row.value in values
        assert (values < row.value).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row.value).sum() >= (probability - 0.001) * len(values) - 1


def test_quantile_error_bound_holds_when_input_exceeds_sketch_size(spark, monkeypatch):
    monkeypatch.setattr(layout, "SKETCH_SHARES", 3)
    n_values = 50 * SKETCH_SIZE
    values_df = spark.range(0, 2 * n_values, 1, 12).selectExpr(
        "0 position", "id % 2 label", "double(id DIV 2) value"
    )
    quantiles_df = approximate_quantiles(values_df)
    rows = quantiles_df.collect()
    assert len(rows) == 14 and "Coalesce" not in get_physical_plan(quantiles_df)
    assert all(row.n_values == n_values for row in rows)
    assert (
        1
        < max(abs(row.value + 1 - row.percent / 100 * n_values) for row in rows)
        < 0.001 * n_values
    )


def test_binned_kde_error_is_within_one_percent_of_peak(spark, data_dir):
    expected = {
        key: values
        for key, values in read_values_by_class(data_dir).items()
        if len(set(values)) > 1
    }
    curves = (
        profiling.all_density_curves_approx(spark, data_dir)
        .toPandas()
        .sort_values("point")
    )
    assert len(curves) == 200 * len(expected)
    for key, curve in curves.groupby(["label", "attr"]):
        values = expected[key]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        points = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        kernels = (
            np.exp(-0.5 * ((points[:, None] - values) / bandwidth) ** 2)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        exact_density = kernels.mean(axis=1)
        np.testing.assert_allclose(curve["x"], points, atol=1e-7 * bandwidth)
        np.testing.assert_allclose(
            curve["density"], exact_density, rtol=0, atol=0.01 * exact_density.max()
        )


def test_approximate_roc_points_are_subset_of_exact_points(spark, data_dir):
    expected = {
        name: pair
        for name, pair in plain.read_scores_by_model(data_dir).items()
        if len(set(pair[1])) == 2
    }
    rows = evaluation.roc_curve_approx(spark, data_dir).collect()
    assert sorted(row.model_name for row in rows) == sorted(expected)
    for row in rows:
        scores, labels = expected[row.model_name]
        negatives, positives = scores[labels == 0], scores[labels == 1]
        exact_points = {
            ((negatives > threshold).mean(), (positives > threshold).mean())
            for threshold in [-1, *scores]
        }
        points = list(zip(row.fpr, row.tpr, strict=True))
        assert (
            set(points) <= exact_points
            and points == sorted(points)
            and (points[0], points[-1]) == ((0, 0), (1, 1))
        )
        assert (row.n_bankrupt, row.n_surviving) == (len(positives), len(negatives))
        assert row.auc == pytest.approx(np.trapezoid(row.tpr, row.fpr))
        assert row.auc == pytest.approx(plain.auc(scores, labels), abs=0.002)


@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
def test_approximate_roc_has_bounded_size_and_error_on_large_input(spark, shape):
    scores, labels = generate_scores(shape, 30_000)
    df = create_small_dataframe(
        spark, zip(scores, labels), "score DOUBLE, label INT"
    ).selectExpr("'m' AS model", "*")
    (curve,) = approximate_roc_curves(df.repartition(4), ["model"]).collect()
    assert len(curve.fpr) <= 1002
    assert curve.auc == pytest.approx(plain.auc(scores, labels), abs=0.002)


@pytest.mark.parametrize("in_order", [False, True])
@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
def test_sketch_size_and_auc_error_are_bounded(spark, tmp_path, shape, in_order):
    scores, labels = generate_scores(shape, 400_000)
    order = np.argsort(scores) if in_order else np.arange(len(scores))
    for batch_id, batch in enumerate(np.array_split(order, 8)):
        pq.write_table(
            pa.table({"score": scores[batch], "label": labels[batch]}),
            tmp_path / f"{batch_id}.parquet",
        )
    df = spark.read.parquet(str(tmp_path))
    assert (
        build_class_sketches(df, [])
        .selectExpr("length(bankrupt_sketch || surviving_sketch)")
        .first()[0]
        < 100_000
    )
    actual = approximate_auc(df, []).first()
    assert [actual.n_surviving, actual.n_bankrupt] == np.bincount(labels).tolist()
    assert actual.auc == pytest.approx(plain.auc(scores, labels), abs=0.002)


def test_population_stability_index_matches_reference(spark, awkward_dir):
    table = plain.all_rows(awkward_dir)
    expected = {}
    for name, column in zip(RATIOS, table.ratios.T):
        bins = np.where(
            np.isnan(column),
            10,
            np.searchsorted(np.nanquantile(column, np.arange(1, 10) / 10), column),
        )
        baseline = np.bincount(bins, minlength=11) / len(column)
        for year_no in set(table["year_no"]):
            counts = np.bincount(bins[table["year_no"] == year_no], minlength=11)
            observed = np.maximum(counts[baseline > 0], 0.5) / counts.sum()
            psi = (observed - baseline[baseline > 0]) @ np.log(
                observed / baseline[baseline > 0]
            )
            expected[year_no, name] = pytest.approx((counts[:10].sum(), psi))
    assert {
        row[:2]: row[2:]
        for row in profiling.yearly_ratio_stability(spark, awkward_dir).collect()
    } == expected


def test_psi_is_deterministic_and_detects_ratio_missing_for_entire_year(
    spark, sample_dir
):
    first_run, second_run = (
        sorted(profiling.yearly_ratio_stability(spark, sample_dir).collect())
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 5 * len(RATIOS)
    assert max(first_run, key=lambda row: row.psi)[:3] == (1, "attr21", 0)


def test_psi_detects_ratio_drift(spark, tmp_path):
    rows = [
        row | {"attr3": "50"} if row["year_no"] == 2 else row
        for row in made_up.statements(600, bankrupt=30)
    ]
    actual = profiling.yearly_ratio_stability(
        spark, made_up.write_tables(tmp_path, yearly_ratios=rows)
    ).collect()
    assert max(actual, key=lambda row: row.psi)[:2] == (2, "attr3")
