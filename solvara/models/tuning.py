"""Resumable cross-validated grid search that reuses fits across hyperparameter settings.

Spark ML's ``CrossValidator`` fits each setting separately, processes folds sequentially, keeps its
results in memory and approximates ROC AUC. This implementation reuses a fit for every setting it covers,
runs folds concurrently, can checkpoint each result as it completes, and computes the exact AUC.
"""

import math
import operator
import statistics
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from solvara.functions.metrics import confusion_counts, rates
from solvara.models.classifiers import (
    Classifier,
    Fitted,
    Setting,
    Trial,
    format_setting,
)
from solvara.models.preparation import TrainingSet
from solvara.operators.roc import evaluate_scores
from solvara.operators.statements import N_FOLDS
from solvara.session import run_concurrently
from solvara.sources.files import list_names, read_json, write_json

MAX_CONCURRENT_FITS = 12
CACHED_ROWS_PER_CORE = 1_000_000
_TASKS_PER_CORE = 3

# Row counts of the running fits, shared by all searches in this application.
_running_fits: list[int] = []
_fit_ended = threading.Condition()


@dataclass(frozen=True)
class FoldResult:
    """A setting's validation metric on a held-out fold of ``n_valid`` rows. ``value`` is None if undefined."""

    setting: str
    fold: int
    n_valid: int
    value: float | None


@dataclass(frozen=True)
class TunedModel:
    """A classifier fitted on the full training set with the selected hyperparameters."""

    classifier: Classifier
    setting: Setting
    model: Fitted

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of bankruptcy as ``output_col``. ``df`` must contain ``features``."""
        return self.classifier.score(self.model, df, output_col)


class GridSearch:
    """Cross-validated grid search over one classifier's hyperparameter settings.

    If ``checkpoint_dir`` is set, each fit's results are written there on completion, and a later search with
    the same training set and directory runs only the missing fits. ``after_fit`` is called after each validation fit.
    """

    def __init__(
        self,
        classifier: Classifier,
        training_set: TrainingSet,
        checkpoint_dir: str | None = None,
        after_fit: Callable[[], None] = lambda: None,
    ) -> None:
        self.classifier = classifier
        self._after_fit = after_fit
        self._training = training_set
        self._tasks = training_set.tasks
        self._spark = training_set.rows.sparkSession
        self._cores = self._spark.sparkContext.defaultParallelism
        self._journal = checkpoint_dir
        self._results: dict[tuple[str, int], FoldResult] = {}
        for filename in (
            list_names(self._spark, checkpoint_dir) if checkpoint_dir else []
        ):
            self._remember(
                [
                    FoldResult(**entry)
                    for entry in read_json(self._spark, f"{checkpoint_dir}/{filename}")
                ]
            )

    def run(self, max_fits: int | None = None) -> int:
        """Run the pending fits, up to ``max_fits`` if given, and return the number completed."""
        pending_fits = self.classifier.group_for_size(
            self._missing_trials(), self._training.n_rows
        )[:max_fits]
        # Each fit caches its own copy of the rows, so limit concurrency to what saturates the cluster.
        max_workers = min(
            MAX_CONCURRENT_FITS, math.ceil(_TASKS_PER_CORE * self._cores / self._tasks)
        )
        run_concurrently(self._spark, self._validate, pending_fits, max_workers)
        return len(pending_fits)

    def results(self, setting: Setting) -> list[FoldResult]:
        """Return a setting's result for each fold. The search must be complete."""
        return [self._results[format_setting(setting), fold] for fold in range(N_FOLDS)]

    def values(self, setting: Setting) -> list[float]:
        """Return a setting's metric values, skipping folds where the metric is undefined."""
        return [
            result.value for result in self.results(setting) if result.value is not None
        ]

    def mean_value(self, setting: Setting) -> float | None:
        """Return the mean of a setting's ``values``, or None if there are none."""
        values = self.values(setting)
        return statistics.fmean(values) if values else None

    def best_setting(self) -> Setting:
        """Return the first setting with the highest mean metric. Skip the search if there is only one setting."""
        settings = self.classifier.settings
        if len(settings) == 1:
            return settings[0]
        self.run()
        return max(settings, key=lambda setting: self.mean_value(setting) or 0.0)

    def refit(self) -> TunedModel:
        """Complete the search and fit the best setting on the full training set.

        The last setting is the largest model and usually scores best. If a standalone refit would leave
        cores idle, that setting is fitted speculatively on all rows while the search runs.
        """
        *other_settings, largest_setting = self.classifier.settings
        if other_settings and self._missing_trials() and self._tasks < self._cores:
            model, _ = run_concurrently(
                self._spark,
                operator.call,
                [lambda: self._fit(largest_setting), self.run],
            )
            if self.best_setting() == largest_setting:
                return model
        return self._fit(self.best_setting())

    def _missing_trials(self) -> list[Trial]:
        # Later settings are larger models. Schedule them first to avoid stragglers at the end.
        return [
            Trial(setting, fold)
            for setting in reversed(self.classifier.settings)
            for fold in range(N_FOLDS)
            if (format_setting(setting), fold) not in self._results
        ]

    @contextmanager
    def _rows_for_a_fit(self) -> Iterator[DataFrame]:
        """Block until the cache budget shared by all searches allows another fit, then yield the training rows."""
        train_df = self._training.for_fitting()
        with _fit_ended:
            _fit_ended.wait_for(
                lambda: sum(_running_fits) < CACHED_ROWS_PER_CORE * self._cores
            )
            _running_fits.append(self._training.n_rows)
        try:
            yield train_df
        finally:
            with _fit_ended:
                _running_fits.remove(self._training.n_rows)
                _fit_ended.notify_all()

    def _fit(self, setting: Setting) -> TunedModel:
        with self._rows_for_a_fit() as train_df:
            return TunedModel(
                self.classifier, setting, self.classifier.fit(train_df, setting)
            )

    def _validate(self, trials: Sequence[Trial]) -> None:
        metric = self.classifier.metric
        with self._rows_for_a_fit() as train_df:
            scores_df = self.classifier.validation_scores(train_df, trials)
        if metric == "auc":
            metrics_df = evaluate_scores(scores_df, ["trial"])
        else:
            metrics_df = (
                scores_df.groupBy("trial")
                .agg(*confusion_counts())
                .withColumn(metric, *rates(metric))
            )
        by_trial = {
            row[0]: row[1:]
            for row in metrics_df.selectExpr(
                "trial", "tp + fp + fn + tn", metric
            ).collect()
        }
        results = [
            FoldResult(
                format_setting(trial.setting),
                trial.fold,
                *by_trial.get(index, (0, None)),
            )
            for index, trial in enumerate(trials)
        ]
        if self._journal:
            path = f"{self._journal}/{results[0].setting},fold={results[0].fold}.json"
            write_json(self._spark, path, [asdict(result) for result in results])
        self._remember(results)
        self._after_fit()

    def _remember(self, results: Sequence[FoldResult]) -> None:
        self._results.update(
            {(result.setting, result.fold): result for result in results}
        )
