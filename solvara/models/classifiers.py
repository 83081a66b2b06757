"""The study's five Spark ML classifiers and their hyperparameter grids.

All expect rows with a binary ``label`` and a ``features`` array of ten principal components.

Many grid points are nested: a deep tree contains the shallower trees, a forest the smaller forests, and a long
boosting run the shorter runs. Each classifier groups the trials that can share a fit, so the 120 trials in the
full grids need only 29 fits.
"""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar

import numpy as np
from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.functions.arrays import map_matrix
from solvara.functions.draws import SEED
from solvara.models import descent
from solvara.models.boosting import Run, boost
from solvara.models.forests import SingleTree, fits_one_code, grow_forest, grow_trees
from solvara.models.held_out import LinearTrial, PartSplit, score_held_out
from solvara.models.tree_nodes import TreeNodes, read_nodes
from solvara.operators.components import N_COMPONENTS, project_numpy
from solvara.operators.moments import compute_moments_by_group
from solvara.sources.files import list_names

type Setting = Mapping[str, float | int | str]
type Fitted = Model | TreeNodes
# Maps a feature matrix to each row's bankruptcy probability. Runs on executors.
type Predictor = Callable[[np.ndarray], np.ndarray]

LARGE_FOREST_ROWS = 100_000
LARGE_BOOSTING_ROWS = 100_000
LARGE_TREE_ROWS = 100_000
LARGE_PERCEPTRON_ROWS = 100_000

# Telling Spark ML the number of classes and features saves it a pass over the data in every fit.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_FEATURE_METADATA = {"ml_attr": {"num_attrs": N_COMPONENTS}}


@dataclass(frozen=True)
class Trial:
    """A hyperparameter setting to evaluate on one validation fold after training on the others."""

    setting: Setting
    fold: int


class Classifier(ABC):
    """A model type and its hyperparameter grid. Keyword arguments override a parameter's candidate values."""

    name: ClassVar[str]
    model_type: ClassVar[type[Model]]
    default_grid: ClassVar[Mapping[str, Sequence]]
    metric: ClassVar[str] = "f1_weighted"
    # Hyperparameters for which the model fitted at the largest value contains the models for all smaller values.
    nested: ClassVar[Sequence[str]] = ()

    def __init__(self, **grid: Sequence) -> None:
        if unknown := grid.keys() - self.default_grid.keys():
            raise ValueError(
                f"{self.name} has no parameter {', '.join(sorted(unknown))}."
            )
        self.grid = {**self.default_grid, **grid}

    @property
    def settings(self) -> list[Setting]:
        """All hyperparameter combinations in the grid, in tie-breaking order."""
        return [
            dict(zip(self.grid, values))
            for values in itertools.product(*self.grid.values())
        ]

    @abstractmethod
    def estimator(self, setting: Setting) -> Estimator:
        """Build the Spark ML estimator for one setting."""

    @abstractmethod
    def predictor(self, spark: SparkSession, model: Fitted) -> Predictor:
        """Return an executor-side predictor matching ``score`` up to rounding. Identical rows score identically."""

    def fit(self, rows: DataFrame, setting: Setting) -> Fitted:
        """Fit a model with the given hyperparameters."""
        return (
            self.estimator(setting)
            .setFeaturesCol("vector")
            .fit(_to_labelled_vectors(rows))
        )

    def score(
        self, model: Fitted, rows: DataFrame, output_col: str = "score"
    ) -> DataFrame:
        """Add the predicted bankruptcy probability as ``output_col``."""
        column_params = {
            model.probabilityCol: output_col,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        scored = model.transform(_with_vector(rows), column_params).drop("vector")
        return scored.withColumn(output_col, vector_to_array(F.col(output_col))[1])

    def save(self, spark: SparkSession, model: Fitted, folder: str) -> None:
        """Save a fitted model to a new folder."""
        model.write().session(spark).save(folder)

    def load(self, spark: SparkSession, folder: str) -> Fitted:
        """Load a model written by ``save``."""
        return self.model_type.read().session(spark).load(folder)

    def group_by_fit(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        """Group the trials that can share one ``validation_scores`` call."""
        groups: dict[tuple[str, int], list[Trial]] = {}
        for trial in trials:
            groups.setdefault(
                (format_setting(self._covering(trial.setting)), trial.fold), []
            ).append(trial)
        return list(groups.values())

    def group_for_size(self, trials: Sequence[Trial], n_rows: int) -> list[list[Trial]]:
        """Like ``group_by_fit``, but also merge fits that share passes over a dataset of ``n_rows`` rows."""
        return self.group_by_fit(trials)

    def validation_scores(self, rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        """Return the ``label``, ``trial`` index and ``score`` for the rows in each trial's validation ``fold``."""
        fold = trials[0].fold
        settings = [trial.setting for trial in trials]
        model = self.fit(rows.filter(f"fold != {fold}"), self._covering(settings[0]))
        scored = self._score_settings(model, rows.filter(f"fold = {fold}"), settings)
        return scored.selectExpr("label", "posexplode_outer(scores) AS (trial, score)")

    def _covering(self, setting: Setting) -> Setting:
        """Return the setting whose fitted model can be reused to score ``setting``."""
        return {**setting, **{name: max(self.grid[name]) for name in self.nested}}

    def _score_settings(
        self, model: Model, rows: DataFrame, settings: Sequence[Setting]
    ) -> DataFrame:
        """Add a ``scores`` array with one probability for each setting that shares the model."""
        return self.score(model, rows).withColumn(
            "scores", F.array_repeat("score", len(settings))
        )


class LogisticRegression(Classifier):
    """Logistic regression with an L2 ``penalty`` on the weights of the standardised features.

    The optimum is unique, so the grid search can fit all penalties and folds in a few shared passes.
    """

    name = "logistic_regression"
    model_type = classification.LogisticRegressionModel
    default_grid = {"penalty": (0.1, 0.01, 0.001)}
    metric = "auc"

    def estimator(self, setting: Setting) -> Estimator:
        return classification.LogisticRegression(
            maxIter=100, regParam=setting["penalty"]
        )

    def predictor(self, spark: SparkSession, model: Model) -> Predictor:
        return partial(
            _forward_pass,
            [np.append(model.coefficients.toArray(), model.intercept)[:, None]],
        )

    def group_by_fit(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        return [list(trials)] if trials else []

    def validation_scores(self, rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        rows = rows.withColumnRenamed("features", "ratios")
        moments = compute_moments_by_group(rows, ["fold", "label"])
        linear_trials = [
            LinearTrial(
                PartSplit.of(trial.fold, moments, N_COMPONENTS),
                trial.setting["penalty"],
            )
            for trial in trials
        ]
        return score_held_out(rows, "fold", linear_trials).withColumn(
            "score", F.expr("1 / (1 + exp(-score))")
        )


class _TreeClassifier(Classifier):
    """Base class for tree classifiers, which use ``TreeNodes`` instead of a Spark ML model on large datasets."""

    def score(
        self, model: Fitted, rows: DataFrame, output_col: str = "score"
    ) -> DataFrame:
        if not isinstance(model, TreeNodes):
            return super().score(model, rows, output_col)
        return rows.withColumn(
            output_col, _mean_votes_column(model, [(len(model.roots), model.depth)])[0]
        )

    def predictor(self, spark: SparkSession, model: Fitted) -> Predictor:
        return partial(
            _mean_vote,
            model if isinstance(model, TreeNodes) else read_nodes(spark, model),
        )

    def save(self, spark: SparkSession, model: Fitted, folder: str) -> None:
        if isinstance(model, TreeNodes):
            model.save(spark, f"{folder}/nodes")
        else:
            super().save(spark, model, folder)

    def load(self, spark: SparkSession, folder: str) -> Fitted:
        if "nodes" in list_names(spark, folder):
            return TreeNodes.load(spark, f"{folder}/nodes")
        return super().load(spark, folder)


class RandomForest(_TreeClassifier):
    """A random forest of ``trees`` trees with Gini splits.

    Above ``LARGE_FOREST_ROWS`` rows the forest has too many nodes for Spark ML, so ``grow_forest`` fits it
    using the same algorithm with different random samples.
    """

    name = "random_forest"
    model_type = classification.RandomForestClassificationModel
    default_grid = {"trees": (10, 20, 30), "depth": (5, 10, 15)}
    nested = ("trees", "depth")

    def estimator(self, setting: Setting) -> Estimator:
        return classification.RandomForestClassifier(
            numTrees=setting["trees"],
            maxDepth=setting["depth"],
            cacheNodeIds=True,
            seed=SEED,
        )

    def fit(self, rows: DataFrame, setting: Setting) -> Fitted:
        if (n_rows := rows.count()) > LARGE_FOREST_ROWS:
            return grow_forest(rows, n_rows, setting["trees"], setting["depth"])
        return super().fit(rows, setting)

    def _score_settings(
        self, model: Fitted, rows: DataFrame, settings: Sequence[Setting]
    ) -> DataFrame:
        return _score_forests(
            model, rows, [(setting["trees"], setting["depth"]) for setting in settings]
        )


class Perceptron(Classifier):
    """A multilayer perceptron with hidden layers of 20 and 10 units; not tuned by default.

    Gradient descent takes one pass per iteration, so all its trials in a grid search share passes. Above
    ``LARGE_PERCEPTRON_ROWS`` rows, ``fit_lbfgs`` runs the same L-BFGS iterations as Spark ML with cheaper passes.
    """

    name = "perceptron"
    model_type = classification.MultilayerPerceptronClassificationModel
    default_grid = {"step_size": (0.03,), "solver": ("l-bfgs",)}

    def estimator(self, setting: Setting) -> Estimator:
        return classification.MultilayerPerceptronClassifier(
            layers=[N_COMPONENTS, 20, 10, 2],
            maxIter=100,
            blockSize=128,
            stepSize=setting["step_size"],
            solver=setting["solver"],
            seed=SEED,
        )

    def fit(self, rows: DataFrame, setting: Setting) -> Model:
        if (
            setting["solver"] == "l-bfgs"
            and (n_rows := rows.count()) > LARGE_PERCEPTRON_ROWS
        ):
            initial_model = self._without_steps(rows, setting)
            max_iter = self.estimator(setting).getMaxIter()
            return self._without_steps(
                rows, setting, descent.fit_lbfgs(rows, n_rows, initial_model, max_iter)
            )
        return super().fit(rows, setting)

    def predictor(self, spark: SparkSession, model: Model) -> Predictor:
        *hidden_layers, output_layer = descent.by_layer(
            model.weights.toArray(), model.getLayers()
        )
        return partial(_forward_pass, [*hidden_layers, np.diff(output_layer)])

    def group_by_fit(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        gd_trials = [trial for trial in trials if trial.setting["solver"] == "gd"]
        other_groups = super().group_by_fit(
            [trial for trial in trials if trial not in gd_trials]
        )
        return [gd_trials, *other_groups] if gd_trials else other_groups

    def validation_scores(self, rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        if trials[0].setting["solver"] != "gd":
            return super().validation_scores(rows, trials)
        estimator = self.estimator(trials[0].setting)
        initial_model = self._without_steps(rows, trials[0].setting)
        runs = [(trial.fold, trial.setting["step_size"]) for trial in trials]
        run_weights = descent.descend(rows, initial_model, runs, estimator.getMaxIter())
        layers = estimator.getLayers()
        return _score_folds(
            rows,
            trials,
            [
                partial(descent.probabilities, weights, layers)
                for weights in run_weights
            ],
        )

    def _without_steps(
        self, rows: DataFrame, setting: Setting, weights: np.ndarray | None = None
    ) -> Model:
        """Build a model from the given or seeded initial weights with a zero-iteration, data-independent fit."""
        estimator = self.estimator(setting).setFeaturesCol("vector").setMaxIter(0)
        if weights is not None:
            estimator.setInitialWeights(DenseVector(weights))
        return estimator.fit(_to_labelled_vectors(rows.limit(1)))

    def _covering(self, setting: Setting) -> Setting:
        # L-BFGS chooses its own step sizes, so all step_size values can share one fit.
        return (
            {**setting, "step_size": self.grid["step_size"][0]}
            if setting["solver"] == "l-bfgs"
            else setting
        )


class DecisionTree(_TreeClassifier):
    """A single tree with Gini splits on at most ``bins`` candidate thresholds per feature.

    Above ``LARGE_TREE_ROWS`` rows, ``grow_trees`` fits the whole grid search in shared passes, using
    Spark ML's algorithm with a different sample for binning.
    """

    name = "decision_tree"
    model_type = classification.DecisionTreeClassificationModel
    default_grid = {"depth": (5, 10, 15), "bins": (16, 32, 64)}
    nested = ("depth",)

    def estimator(self, setting: Setting) -> Estimator:
        return classification.DecisionTreeClassifier(
            maxDepth=setting["depth"], maxBins=setting["bins"], seed=SEED
        )

    def fit(self, rows: DataFrame, setting: Setting) -> Fitted:
        if (
            fits_one_code(N_COMPONENTS, setting["bins"])
            and rows.count() > LARGE_TREE_ROWS
        ):
            return grow_trees(rows, [SingleTree(setting["bins"])], setting["depth"])[0]
        return super().fit(rows, setting)

    def group_for_size(self, trials: Sequence[Trial], n_rows: int) -> list[list[Trial]]:
        if (
            trials
            and n_rows > LARGE_TREE_ROWS
            and fits_one_code(N_COMPONENTS, max(self.grid["bins"]))
        ):
            return [list(trials)]
        return self.group_by_fit(trials)

    def validation_scores(self, rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        trial_trees = [
            SingleTree(trial.setting["bins"], trial.fold) for trial in trials
        ]
        unique_trees = list(dict.fromkeys(trial_trees))
        depths = [trial.setting["depth"] for trial in trials]
        if len(unique_trees) == 1:
            return super().validation_scores(rows, trials)
        models = dict(zip(unique_trees, grow_trees(rows, unique_trees, max(depths))))
        pruned = [
            models[tree].pruned(depth) for tree, depth in zip(trial_trees, depths)
        ]
        return _score_folds(
            rows, trials, [partial(_mean_vote, nodes) for nodes in pruned]
        )

    def _score_settings(
        self, model: Fitted, rows: DataFrame, settings: Sequence[Setting]
    ) -> DataFrame:
        return _score_forests(
            model, rows, [(1, setting["depth"]) for setting in settings]
        )


class BoostedTrees(_TreeClassifier):
    """Gradient-boosted trees with logistic loss, adding one tree in each of ``rounds`` iterations.

    Spark ML takes one pass per level of every tree in every fit. Above ``LARGE_BOOSTING_ROWS`` rows, ``boost``
    fits the whole grid search in shared passes, using the same algorithm with a different sample for binning.
    """

    name = "boosted_trees"
    model_type = classification.GBTClassificationModel
    default_grid = {"depth": (4, 8, 10), "rounds": (2, 5, 10)}
    nested = ("rounds",)

    def estimator(self, setting: Setting) -> Estimator:
        return classification.GBTClassifier(
            maxDepth=setting["depth"], maxIter=setting["rounds"], seed=SEED
        )

    def fit(self, rows: DataFrame, setting: Setting) -> Fitted:
        if rows.count() > LARGE_BOOSTING_ROWS:
            return boost(rows, [Run(setting["depth"])], setting["rounds"])[0]
        return super().fit(rows, setting)

    def score(
        self, model: Fitted, rows: DataFrame, output_col: str = "score"
    ) -> DataFrame:
        if not isinstance(model, TreeNodes):
            return super().score(model, rows, output_col)
        return rows.withColumn(
            output_col,
            map_matrix(
                "features", partial(_predict_boosted, model, [len(model.roots)])
            )[0],
        )

    def predictor(self, spark: SparkSession, model: Fitted) -> Predictor:
        nodes = _read_weighted_nodes(spark, model)
        return partial(_predict_boosted, nodes, len(nodes.roots))

    def group_for_size(self, trials: Sequence[Trial], n_rows: int) -> list[list[Trial]]:
        return (
            [list(trials)]
            if trials and n_rows > LARGE_BOOSTING_ROWS
            else self.group_by_fit(trials)
        )

    def validation_scores(self, rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        trial_runs = [Run(trial.setting["depth"], trial.fold) for trial in trials]
        unique_runs = list(dict.fromkeys(trial_runs))
        rounds = [trial.setting["rounds"] for trial in trials]
        if len(unique_runs) == 1:
            return super().validation_scores(rows, trials)
        models = dict(zip(unique_runs, boost(rows, unique_runs, max(rounds))))
        return _score_folds(
            rows,
            trials,
            [
                partial(_predict_boosted, models[run], n)
                for run, n in zip(trial_runs, rounds)
            ],
        )

    def _score_settings(
        self, model: Fitted, rows: DataFrame, settings: Sequence[Setting]
    ) -> DataFrame:
        nodes = _read_weighted_nodes(rows.sparkSession, model)
        rounds = [setting["rounds"] for setting in settings]
        return rows.withColumn(
            "scores", map_matrix("features", partial(_predict_boosted, nodes, rounds))
        )


def get_study_classifiers() -> list[Classifier]:
    """Return all five classifiers with their full grids."""
    return [
        LogisticRegression(),
        RandomForest(),
        Perceptron(),
        DecisionTree(),
        BoostedTrees(),
    ]


def get_classifier(name: str) -> Classifier:
    """Look up one of the study's classifiers by name."""
    return {classifier.name: classifier for classifier in get_study_classifiers()}[name]


def format_setting(setting: Setting) -> str:
    """Format a setting as a string, such as ``trees=10,depth=5``."""
    return ",".join(f"{name}={value}" for name, value in setting.items())


def _with_vector(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", array_to_vector("features").alias("vector", metadata=_FEATURE_METADATA)
    )


def _to_labelled_vectors(rows: DataFrame) -> DataFrame:
    return _with_vector(rows).select(
        F.expr("double(label)").alias("label", metadata=_LABEL_METADATA), "vector"
    )


def _score_folds(
    rows: DataFrame, trials: Sequence[Trial], predictors: Sequence[Predictor]
) -> DataFrame:
    """Compute ``validation_scores`` using an already fitted predictor for each trial."""

    def score_fold(fold: int) -> DataFrame:
        fold_predictors = {
            index: predictors[index]
            for index, trial in enumerate(trials)
            if trial.fold == fold
        }
        scores = map_matrix(
            "features",
            lambda features: np.column_stack(
                [predict(features) for predict in fold_predictors.values()]
            ),
        )
        scored = rows.filter(f"fold = {fold}").select(
            "label", F.posexplode_outer(scores).alias("place", "score")
        )
        return scored.select(
            "label",
            F.get(F.lit(list(fold_predictors)), "place").alias("trial"),
            "score",
        )

    return reduce(
        DataFrame.union, map(score_fold, sorted({trial.fold for trial in trials}))
    )


def _forward_pass(layers: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Evaluate a single-output sigmoid network. Each layer is a weight matrix with its biases in the last row."""
    for layer in layers:
        values = (1 + np.tanh((project_numpy(values, layer[:-1]) + layer[-1]) / 2)) / 2
    return values[:, 0]


def _mean_vote(nodes: TreeNodes, features: np.ndarray) -> np.ndarray:
    return sum(nodes.votes(features).T) / len(nodes.roots)


def _read_weighted_nodes(spark: SparkSession, model: Fitted) -> TreeNodes:
    """Return a boosted model's nodes with predictions scaled by their tree's weight."""
    if isinstance(model, TreeNodes):
        return model
    nodes = read_nodes(spark, model)
    weights = np.repeat(
        model.treeWeights, np.diff(nodes.roots, append=len(nodes.prediction))
    )
    return replace(nodes, prediction=nodes.prediction * weights)


def _predict_boosted(
    nodes: TreeNodes, rounds: int | Sequence[int], features: np.ndarray
) -> np.ndarray:
    """Predict each row's probability after ``rounds`` boosting rounds; a sequence gives one column per value."""
    truncated = replace(nodes, roots=nodes.roots[: np.max(rounds)])
    margins = np.cumsum(nodes.prediction[truncated.leaves(features)], axis=1)
    return (1 + np.tanh(margins[:, np.subtract(rounds, 1)])) / 2


def _score_forests(
    model: Fitted, rows: DataFrame, sizes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add ``scores``: the mean vote of the first ``n_trees`` trees for each ``(n_trees, depth)`` in ``sizes``."""
    nodes = (
        model if isinstance(model, TreeNodes) else read_nodes(rows.sparkSession, model)
    )
    return rows.withColumn("scores", _mean_votes_column(nodes, sizes))


def _mean_votes_column(nodes: TreeNodes, sizes: Sequence[tuple[int, int]]) -> Column:
    forests = {depth: nodes.pruned(depth) for depth in {depth for _, depth in sizes}}

    def predict_probabilities(features: np.ndarray) -> np.ndarray:
        cumulative_votes = {
            depth: np.cumsum(forest.votes(features), axis=1)
            for depth, forest in forests.items()
        }
        return np.column_stack(
            [
                cumulative_votes[depth][:, n_trees - 1] / n_trees
                for n_trees, depth in sizes
            ]
        )

    return map_matrix("features", predict_probabilities)
