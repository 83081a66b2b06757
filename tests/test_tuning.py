"""Sharing fits across hyperparameter settings preserves results, and an interrupted grid search resumes."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from solvara.models.classifiers import (
    BoostedTrees,
    DecisionTree,
    LogisticRegression,
    Perceptron,
    RandomForest,
    Trial,
    get_study_classifiers,
)
from solvara.models.history import read_statements
from solvara.models.preparation import Holdout
from solvara.models.tuning import GridSearch
from solvara.operators import layout
from solvara.session import run_concurrently
from solvara.sources.scratch import materialize


@pytest.fixture(scope="module")
def training(spark, tiny_dir):
    return Holdout.of(read_statements(spark, tiny_dir)).training_set()


def fit_and_score_fold(classifier, df, trial):
    model = classifier.fit(df.filter(f"fold != {trial.fold}"), trial.setting)
    return classifier.score(model, df.filter(f"fold = {trial.fold}"))


@pytest.mark.parametrize(
    ("classifier", "tolerance"),
    [
        (LogisticRegression(penalty=[0.1, 0.001]), 1e-4),
        (DecisionTree(depth=[2, 5, 15], bins=[16]), 1e-12),
        (RandomForest(trees=[7], depth=[2, 4, 9]), 1e-12),
        (BoostedTrees(depth=[3], rounds=[1, 2, 4]), 1e-12),
        (Perceptron(step_size=[0.01, 0.1]), 1e-12),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_shared_fit_scores_match_independent_fits(training, classifier, tolerance):
    df = training.for_fitting()
    (trials,) = classifier.group_by_fit(
        [Trial(setting, fold=1) for setting in classifier.settings]
    )
    shared_scores = classifier.validation_scores(df, trials).collect()
    for index, trial in enumerate(trials):
        expected = (
            fit_and_score_fold(classifier, df, trial).select("label", "score").collect()
        )
        actual = [(row.label, row.score) for row in shared_scores if row.trial == index]
        np.testing.assert_allclose(actual, expected, atol=tolerance)


def test_smaller_forest_score_averages_first_trees_of_larger_forest(training):
    forest = RandomForest(trees=[2, 5], depth=[4])
    df = training.for_fitting()
    shared_scores_df = forest.validation_scores(
        df, [Trial(setting, fold=0) for setting in forest.settings]
    )
    trees = forest.fit(df.filter("fold != 0"), forest.settings[1]).trees[:2]
    tree_scores = [
        forest.score(tree.setFeaturesCol("vector"), df.filter("fold = 0")).select(
            "score"
        )
        for tree in trees
    ]
    expected = np.mean([scores_df.collect() for scores_df in tree_scores], axis=0)
    np.testing.assert_allclose(
        shared_scores_df.filter("trial = 0").select("score").collect(), expected
    )


def test_fit_sharing_reduces_full_grid_fits_to_a_quarter():
    classifiers = [
        classifier
        for classifier in get_study_classifiers()
        if len(classifier.settings) > 1
    ]
    trials = {
        clf: [Trial(setting, fold) for setting in clf.settings for fold in range(4)]
        for clf in classifiers
    }
    assert sum(map(len, trials.values())) == 120
    assert sum(len(clf.group_by_fit(trials[clf])) for clf in classifiers) == 29


@pytest.mark.parametrize(
    ("classifier", "evaluator"),
    [
        (
            LogisticRegression(),
            lambda: BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0),
        ),
        (DecisionTree(depth=[1, 4], bins=[8]), MulticlassClassificationEvaluator),
    ],
    ids=["auc", "f1_weighted"],
)
def test_fold_metrics_match_spark_ml_evaluators(training, classifier, evaluator):
    search = GridSearch(classifier, training)
    best_setting = search.best_setting()
    assert search.mean_value(best_setting) == max(
        map(search.mean_value, classifier.settings)
    )
    result = search.results(best_setting)[2]
    scored = fit_and_score_fold(
        classifier, training.for_fitting(), Trial(best_setting, result.fold)
    )
    assert result.n_valid == scored.count()
    assert result.value == pytest.approx(
        evaluator().evaluate(scored.selectExpr("*", "double(score > 0.5) prediction"))
    )


def test_resumed_search_skips_completed_fits(training, tmp_path):
    tree = DecisionTree(depth=[1, 3], bins=[4, 8])
    assert GridSearch(tree, training, str(tmp_path)).run(max_fits=3) == 3
    assert GridSearch(tree, training, str(tmp_path)).run() == 5
    resumed = GridSearch(tree, training, str(tmp_path))
    uninterrupted = GridSearch(tree, training)
    assert (resumed.run(), uninterrupted.run()) == (0, 8)
    assert list(map(resumed.results, tree.settings)) == list(
        map(uninterrupted.results, tree.settings)
    )


def test_ties_resolve_to_first_listed_setting(training):
    assert (
        GridSearch(DecisionTree(depth=[29, 30, 28], bins=[8]), training).best_setting()[
            "depth"
        ]
        == 29
    )


def test_rejects_unknown_hyperparameter():
    with pytest.raises(ValueError, match="no parameter trees"):
        DecisionTree(trees=[3])


def test_multi_task_runs_are_deterministic_across_partition_counts(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(layout, "VALUES_PER_TASK", 280)

    def train_and_score(num_partitions):
        holdout = Holdout.of(
            materialize(read_statements(spark, tiny_dir).repartition(num_partitions))
        )
        training_set = holdout.training_set()
        assert training_set.tasks >= 16
        models = [
            GridSearch(clf, training_set).refit()
            for clf in (Perceptron(), BoostedTrees(depth=[4], rounds=[5]))
        ]
        return [
            sorted(model.score(holdout.test_set(training_set.preparation)).collect())
            for model in models
        ]

    first, second = run_concurrently(spark, train_and_score, [1, 5])
    assert first == second


def test_gradient_descent_trials_share_passes_and_match_independent_fits(
    spark, training
):
    perceptron = Perceptron(step_size=[0.01, 0.1], solver=["gd"])
    df = training.for_fitting()
    (trials,) = perceptron.group_by_fit(
        [Trial(setting, fold) for setting in perceptron.settings for fold in (0, 3)]
    )
    shared_scores = perceptron.validation_scores(df, trials).collect()
    for index, expected_df in enumerate(
        run_concurrently(
            spark, lambda trial: fit_and_score_fold(perceptron, df, trial), trials
        )
    ):
        actual = [(row.label, row.score) for row in shared_scores if row.trial == index]
        np.testing.assert_allclose(
            actual, expected_df.select("label", "score").collect(), rtol=0, atol=1e-12
        )
