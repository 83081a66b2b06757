"""Test large-scale boosting for parity with Spark ML, data passes shared across trials, and determinism."""

import numpy as np
import pytest

from solvara.models import classifiers
from solvara.models.classifiers import BoostedTrees, Trial
from solvara.models.preparation import TrainingSet
from solvara.sources.tables import create_small_dataframe

N_ROWS = 4000
FEATURES = np.random.default_rng(0).integers(-6, 6, (N_ROWS, 10)).astype(float)
LABELS = (
    FEATURES[:, 0]
    + np.abs(FEATURES[:, 9])
    + np.random.default_rng(1).normal(0, 3, N_ROWS)
    > 2
).astype(int)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (1, row_id, None, row_id % 4, LABELS[row_id], FEATURES[row_id])
        for row_id in range(N_ROWS)
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "year_no INT, id INT, copy_no INT, fold INT, label INT, features ARRAY<DOUBLE>",
    )
    return TrainingSet(df, dict(enumerate(np.bincount(LABELS).tolist())), None, 0.0)


def test_batched_trial_scores_match_separate_spark_ml_fits(training):
    gbt, df = BoostedTrees(), training.for_fitting()
    trials = [
        Trial({"depth": 3, "rounds": 3}, fold=1),
        Trial({"depth": 2, "rounds": 2}, fold=3),
    ]
    actual = gbt.validation_scores(df, trials).collect()
    for index, trial in enumerate(trials):
        model = gbt.fit(df.filter(f"fold != {trial.fold}"), trial.setting)
        assert isinstance(model, gbt.model_type)
        expected = (
            gbt.score(model, df.filter(f"fold = {trial.fold}"))
            .select("label", "score")
            .collect()
        )
        np.testing.assert_allclose(
            [(row.label, row.score) for row in actual if row.trial == index],
            expected,
            atol=1e-9,
        )


def test_saved_large_scale_model_is_independent_of_partitioning(
    spark, training, monkeypatch, tmp_path
):
    monkeypatch.setattr(classifiers, "LARGE_BOOSTING_ROWS", 1000)
    monkeypatch.setattr(
        BoostedTrees,
        "estimator",
        lambda *_: pytest.fail("Spark ML was given many rows."),
    )
    gbt = BoostedTrees()
    df = training.for_fitting()
    params = {"depth": 2, "rounds": 2}
    gbt.save(spark, gbt.fit(df, params), f"{tmp_path}/trees")
    loaded_model = gbt.load(spark, f"{tmp_path}/trees")
    refit_model = gbt.fit(df.repartition(3), params)
    assert gbt.score(loaded_model, df).collect() == gbt.score(refit_model, df).collect()
