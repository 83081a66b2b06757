"""Batch fitting of L2-regularised logistic regressions, each to full precision.

Each model minimises the mean log loss plus ``penalty / 2`` times the sum of its squared weights, with the
intercept unpenalised. With a few dozen features, Newton's method converges in under ten passes, compared
with around a hundred for L-BFGS. Each pass over the data is shared by all models being fitted.
"""

import itertools
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions.arrays import to_matrix
from solvara.operators.layout import LookupTable
from solvara.operators.sums import sum_over_batches
from solvara.sources.scratch import materialize
from solvara.sources.tables import create_small_dataframe

MAX_PASSES = 100
TOLERANCE = 1e-6
MAX_SINGLE_TASK_ROWS = 20_000
MODELS_PER_PASS = 4_096


@dataclass(frozen=True)
class RegressionSpec:
    """Specification for a regression of ``label`` on the features ``(ratios - centre) @ basis``.

    Missing ratios are imputed with ``centre``. The model is trained on the rows whose integer ``part``
    column is in ``parts``.
    """

    centre: np.ndarray
    basis: np.ndarray
    penalty: float
    parts: Collection[int] = (0,)

    @cached_property
    def units(self) -> np.ndarray:
        """Factors that scale the centred ratios to the features' magnitude, so squaring does not overflow."""
        return np.abs(self.basis).max(axis=1)


def fit_regressions(df: DataFrame, specs: Sequence[RegressionSpec]) -> list[np.ndarray]:
    """Fit each regression and return its intercept followed by its feature weights.

    ``df`` (``part``, ``label``, ``ratios``) is scanned once per pass. Each regression's training rows must
    contain both classes.
    """

    def aggregate_loss_sums(trial_weights: Mapping[int, np.ndarray]) -> np.ndarray:
        models = [
            (specs[index].centre, specs[index].units, weights)
            for index, weights in trial_weights.items()
        ]
        slots_by_part: dict[int, list[int]] = {}
        for slot, index in enumerate(trial_weights):
            for part in specs[index].parts:
                slots_by_part.setdefault(part, []).append(slot)

        def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            ratios = to_matrix(batch["ratios"])
            labels = batch["label"].to_numpy()
            parts = batch["part"].to_numpy()
            sort_order = np.argsort(parts, kind="stable")
            unique_parts, starts = np.unique(parts[sort_order], return_index=True)
            indices_by_slot: dict[int, list[np.ndarray]] = {}
            for part, row_indices in zip(
                unique_parts.tolist(), np.split(sort_order, starts[1:])
            ):
                for slot in slots_by_part.get(part, ()):
                    indices_by_slot.setdefault(slot, []).append(row_indices)
            for slot, index_chunks in indices_by_slot.items():
                row_indices, (centre, units, weights) = (
                    np.concatenate(index_chunks),
                    models[slot],
                )
                total[slot] += _compute_loss_sums(
                    (ratios[row_indices] - centre) * units, labels[row_indices], weights
                )

        n_weights = len(specs[0].centre) + 1
        return sum_over_batches(
            df.select("part", "label", "ratios"),
            (len(trial_weights), n_weights + 2, n_weights),
            accumulate_batch,
        )

    return _minimise(specs, aggregate_loss_sums)


def fit_per_group(
    df: DataFrame, spec: RegressionSpec, one_task_rows: int = MAX_SINGLE_TASK_ROWS
) -> DataFrame:
    """Fit a separate regression for each non-null ``part`` that contains both classes.

    Returns ``part``, ``n_rows``, ``n_positive`` and ``weights`` (intercept first). A group of up to
    ``one_task_rows`` rows is fitted in a single task. Larger groups stay distributed and are fitted
    together, sharing each pass over the data.
    """
    spark = df.sparkSession
    df = df.select(F.col("part").cast("bigint"), "label", "ratios").filter(
        F.col("part").isNotNull()
    )
    group_sizes = materialize(
        df.groupBy("part")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
        )
        .filter(F.col("n_positive").between(1, F.col("n_rows") - 1))
    )
    schema = "part BIGINT, weights ARRAY<DOUBLE>"

    def fit_in_task(group: pa.Table) -> pa.Table:
        ratios, labels = to_matrix(group["ratios"]), group["label"].to_numpy()
        ratios = (ratios - spec.centre) * spec.units
        weights = _minimise(
            [spec],
            lambda trial_weights: [
                _compute_loss_sums(ratios, labels, trial_weights[0])
            ],
        )
        return pa.table({"part": group["part"][:1], "weights": weights})

    is_small = F.col("n_rows") <= one_task_rows
    small_groups_df = LookupTable(
        group_sizes.filter(is_small).select("part"), ["part"]
    ).join(df)
    model_dfs = [small_groups_df.groupBy("part").applyInArrow(fit_in_task, schema)]
    large_group_keys = group_sizes.filter(~is_small).select("part").coalesce(1)
    for batch_parts in itertools.batched(
        (row.part for row in large_group_keys.toLocalIterator()), MODELS_PER_PASS
    ):
        batch_df = materialize(df.filter(F.col("part").isin(*batch_parts)))
        weights = fit_regressions(
            batch_df, [replace(spec, parts=[part]) for part in batch_parts]
        )
        model_dfs.append(
            materialize(
                create_small_dataframe(spark, zip(batch_parts, weights), schema)
            )
        )
    return group_sizes.join(reduce(DataFrame.unionByName, model_dfs), "part")


def _compute_loss_sums(
    centred_ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return stacked sums: the count and log loss in row 0, the gradient in row 1, and the Hessian below."""
    design_matrix = np.ones((len(labels), len(weights)))
    design_matrix[:, 1:] = centred_ratios
    design_matrix[np.isnan(design_matrix)] = 0.0
    margins = design_matrix @ weights
    softplus = np.logaddexp(0.0, margins)
    sums = np.zeros((len(weights) + 2, len(weights)))
    sums[0, :2] = len(labels), (softplus - labels * margins).sum()
    sums[1] = (np.exp(margins - softplus) - labels) @ design_matrix
    design_matrix *= np.exp(margins / 2 - softplus)[:, None]
    sums[2:] = design_matrix.T @ design_matrix
    return sums


class _NewtonState:
    """Newton solver state for one model: the best weights so far and the current trial step."""

    def __init__(self, spec: RegressionSpec) -> None:
        n_ratios, n_features = spec.basis.shape
        self._to_ratios = np.zeros((n_ratios + 1, n_features + 1))
        self._to_ratios[0, 0] = 1.0
        self._to_ratios[1:, 1:] = (
            spec.basis / np.where(spec.units > 0, spec.units, 1.0)[:, None]
        )
        self._penalties = np.r_[0.0, np.full(n_features, spec.penalty)]
        self._best = np.zeros(n_features + 1)
        self._step = np.zeros(n_features + 1)
        self._loss = np.inf

    @property
    def weights(self) -> np.ndarray:
        return self._best + self._step

    @property
    def ratio_weights(self) -> np.ndarray:
        return self._to_ratios @ self.weights

    def advance(self, loss_sums: np.ndarray) -> bool:
        """Take a Newton step using the loss sums at ``weights``, or halve the step if the loss increased.

        Returns True once converged.
        """
        means = loss_sums / loss_sums[0, 0]
        weights = self.weights
        loss = means[0, 1] + self._penalties @ weights**2 / 2
        if loss > self._loss + 1e-12:
            self._step /= 2
            return False
        gradient = self._to_ratios.T @ means[1] + self._penalties * weights
        hessian = self._to_ratios.T @ means[2:] @ self._to_ratios + np.diag(
            self._penalties
        )
        self._best, self._step, self._loss = (
            weights,
            -np.linalg.solve(hessian, gradient),
            loss,
        )
        return bool(np.abs(self._step).max() < TOLERANCE)


def _minimise(
    specs: Sequence[RegressionSpec],
    loss_sums_fn: Callable[[Mapping[int, np.ndarray]], Sequence[np.ndarray]],
) -> list[np.ndarray]:
    solvers = [_NewtonState(spec) for spec in specs]
    unconverged = list(range(len(solvers)))
    for _ in range(MAX_PASSES):
        if not unconverged:
            return [solver.weights for solver in solvers]
        loss_sums = loss_sums_fn(
            {index: solvers[index].ratio_weights for index in unconverged}
        )
        unconverged = [
            index
            for index, sums in zip(unconverged, loss_sums)
            if not solvers[index].advance(sums)
        ]
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_PASSES} passes."
    )
