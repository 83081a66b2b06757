"""Temporal validation: fit preprocessing and models on some yearly extracts and evaluate on a held-out year."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions.arrays import literal_array
from solvara.models.held_out import LinearTrial, PartSplit, score_held_out
from solvara.models.linear import PENALTY
from solvara.operators.components import principal_axes
from solvara.operators.moments import compute_moments_by_group
from solvara.operators.roc import evaluate_scores
from solvara.operators.selection import (
    N_SELECTED,
    compute_anova_f_values,
    rank_features,
)
from solvara.sources.scratch import materialize
from solvara.sources.tables import create_small_dataframe

PENALTIES = (0.1, 0.01, 0.001)
COMPONENT_COUNTS = (5, 10, 20)
YEARS_AT_ONCE = 64


def hold_out_years(
    statements: DataFrame, years: Sequence[int]
) -> tuple[DataFrame, list[PartSplit]]:
    """Return the statements with a ``part`` column (1-based index in ``years``, else 0) and one split per year."""
    statements = statements.withColumn(
        "part", F.array_position(literal_array(years, "int"), F.col("year_no"))
    )
    moments = compute_moments_by_group(statements, ["part", "label"])
    return statements, [
        PartSplit.of(part, moments) for part in range(1, len(years) + 1)
    ]


def hold_out_last_year(statements: DataFrame) -> tuple[DataFrame, PartSplit]:
    """Like ``hold_out_years``, but hold out only the latest year and train on all earlier ones."""
    statements, (split,) = hold_out_years(
        statements, [statements.agg(F.max("year_no")).first()[0] or 0]
    )
    return statements, split


def compare_penalties(
    statements: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Compute the held-out ROC AUC of a logistic regression on all ratios, for each year and penalty.

    Years are fitted in batches of ``YEARS_AT_ONCE`` that share passes over the data, keeping memory bounded.
    """
    years = sorted(
        row.year_no for row in statements.select("year_no").distinct().collect()
    )
    rows = []
    for batch in itertools.batched(years, YEARS_AT_ONCE):
        statements_with_part, splits = hold_out_years(statements, batch)
        trials = [
            LinearTrial(split, penalty) for split in splits for penalty in penalties
        ]
        for trial, auc in zip(
            trials, _compute_held_out_aucs(statements_with_part, trials)
        ):
            split = trial.split
            rows.append(
                (
                    batch[split.part - 1],
                    trial.penalty,
                    split.n_train,
                    split.n_test,
                    split.test[1].n_rows,
                    auc,
                )
            )
    schema = "year_no INT, penalty DOUBLE, n_train BIGINT, n_test BIGINT, n_test_bankrupt BIGINT, auc DOUBLE"
    return create_small_dataframe(statements.sparkSession, rows, schema)


def compare_feature_sets(statements: DataFrame) -> DataFrame:
    """Compare the latest year's ROC AUC for all ratios, the ANOVA top ten, and 5, 10 or 20 whitened PCA components."""
    statements, split = hold_out_last_year(statements)
    scaling = split.scaling
    train_features = statements.filter(F.col("part") != split.part).select(
        scaling.scaled().alias("features")
    )
    pca = principal_axes(train_features, scaling.scaled_means)
    stddevs = np.sqrt(pca.variances)
    whitened_axes = np.divide(
        pca.axes, stddevs, out=np.zeros_like(pca.axes), where=stddevs > 0
    )
    identity = np.eye(len(scaling.means))
    projections = {
        "all": identity,
        f"anova{N_SELECTED}": identity[
            :, rank_features(compute_anova_f_values(split.train)) <= N_SELECTED
        ],
        **{f"pca{count}": whitened_axes[:, :count] for count in COMPONENT_COUNTS},
    }
    aucs = _compute_held_out_aucs(
        statements,
        [LinearTrial(split, PENALTY, matrix) for matrix in projections.values()],
    )
    rows = [
        (name, matrix.shape[1], split.n_train, split.n_test, auc)
        for (name, matrix), auc in zip(projections.items(), aucs)
    ]
    schema = (
        "feature_set STRING, n_features INT, n_train BIGINT, n_test BIGINT, auc DOUBLE"
    )
    return create_small_dataframe(statements.sparkSession, rows, schema)


def _compute_held_out_aucs(
    statements: DataFrame, trials: Sequence[LinearTrial]
) -> list[float | None]:
    """Return each trial's exact ROC AUC on its held-out year, or None if the train or test set lacks a class."""
    scores = materialize(score_held_out(statements, "part", trials))
    auc_by_trial = dict(
        evaluate_scores(scores, ["trial"]).select("trial", "auc").collect()
    )
    return [
        auc_by_trial[index] if trial.split.is_learnable else None
        for index, trial in enumerate(trials)
    ]
