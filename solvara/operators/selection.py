"""Univariate feature selection: rank ratios by how well they separate bankrupt from surviving firms."""

import sys
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions.cells import ratio_name
from solvara.operators.moments import Moments, merge_moments
from solvara.operators.roc import evaluate_scores
from solvara.operators.statements import build_ratio_positions, explode_non_null_ratios
from solvara.schema import N_RATIOS

N_SELECTED = 10


def compute_anova_f_values(class_moments: Sequence[Moments]) -> np.ndarray:
    """Compute the one-way ANOVA F-value of each mean-imputed ratio from per-class moments.

    The value is NaN if a class is empty or the ratio has zero variance within every class.
    """
    if any(moments.n_rows == 0 for moments in class_moments):
        return np.full(N_RATIOS, np.nan)
    means = merge_moments(class_moments).means
    imputed = [moments.filled(means) for moments in class_moments]
    overall = merge_moments(imputed)
    ss_class_means = sum(
        moments.sums**2 * Fraction(1, moments.n_rows) for moments in imputed
    )
    ss_between = ss_class_means - overall.sums**2 * Fraction(1, overall.n_rows)
    ss_within = overall.squares - ss_class_means
    dof_ratio = (overall.n_rows - len(class_moments)) / (len(class_moments) - 1)
    ss_ratios = [
        min(ssb / ssw, sys.float_info.max) if ssw else np.nan
        for ssb, ssw in zip(ss_between, ss_within)
    ]
    return np.array(ss_ratios, float) * dof_ratio


def rank_features(feature_scores: np.ndarray) -> np.ndarray:
    """Return one-based ranks by descending score, with NaN last and ties broken by the lower ratio index."""
    return np.argsort(np.argsort(-feature_scores, kind="stable")) + 1


def compute_auc_per_ratio(statements: DataFrame) -> DataFrame:
    """Compute each ratio's ROC AUC using its non-null values as scores. ``strength`` is ``max(auc, 1 - auc)``."""
    scores = explode_non_null_ratios(statements, "label").withColumnRenamed(
        "value", "score"
    )
    metrics = evaluate_scores(scores, ["position"])
    return (
        build_ratio_positions(statements.sparkSession)
        .join(metrics, "position", "left")
        .select(
            ratio_name("position").alias("attr"),
            *(
                F.coalesce(count_col, F.lit(0)).alias(count_col)
                for count_col in ("n_bankrupt", "n_surviving")
            ),
            "auc",
            F.greatest("auc", 1 - F.col("auc")).alias("strength"),
        )
    )
