"""Train and score logistic regression models while holding out one group of rows, such as a year or a fold.

Moments for all groups are computed in one pass. A few more passes fit all splits and penalties together.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.operators.logistic import RegressionSpec, fit_regressions
from solvara.operators.moments import Moments, ScalingParams, merge_moments
from solvara.schema import N_RATIOS
from solvara.sources.tables import create_small_dataframe

# Log-odds for a row with ``ratios``, after joining it to a fitted ``intercept``, ``centre`` and ``weights``.
LOG_ODDS_SQL = """
aggregate(
    transform(ratios, (value, i) -> coalesce((value - centre[i]) * weights[i], 0)),
    intercept,
    (total, term) -> total + term
)
"""
# Spark generates code for an unrolled sum but interprets a lambda. Longer sums make the generated method too large.
_WRITTEN_OUT_TERMS = 16


@dataclass(frozen=True)
class PartSplit:
    """A leave-one-group-out split, with per-class moments for the training and test sets."""

    part: int
    other_parts: Sequence[int]
    train: Sequence[Moments]
    test: Sequence[Moments]

    @classmethod
    def of(
        cls, part: int, moments: Mapping[tuple, Moments], width: int = N_RATIOS
    ) -> "PartSplit":
        """Build a split by merging moments keyed by ``(part, label)`` into training and test moments."""

        def merge_by_class(held_out: bool) -> list[Moments]:
            subset = {
                key: m for key, m in moments.items() if (key[0] == part) == held_out
            }
            return [
                merge_moments(
                    (m for key, m in subset.items() if key[1] == label), width
                )
                for label in (0, 1)
            ]

        return cls(
            part,
            sorted({key[0] for key in moments} - {part}),
            merge_by_class(False),
            merge_by_class(True),
        )

    @property
    def train_sizes(self) -> dict[int, int]:
        """The number of training rows per label."""
        return {label: moments.n_rows for label, moments in enumerate(self.train)}

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return sum(self.train_sizes.values())

    @property
    def n_test(self) -> int:
        """The number of held-out rows."""
        return sum(moments.n_rows for moments in self.test)

    @property
    def is_learnable(self) -> bool:
        """Whether the training set contains both classes."""
        return all(self.train_sizes.values())

    @cached_property
    def scaling(self) -> ScalingParams:
        """Imputation and scaling parameters fitted on the training set only."""
        return merge_moments(self.train).scaling()


@dataclass(frozen=True)
class LinearTrial:
    """A candidate logistic model for a split. The optional ``mix`` matrix maps scaled ratios to its features."""

    split: PartSplit
    penalty: float
    mix: np.ndarray | None = None

    def regression(self) -> RegressionSpec:
        """Build the regression spec for this trial."""
        scaling = self.split.scaling
        basis = (
            np.diag(scaling.factors)
            if self.mix is None
            else scaling.factors[:, None] * self.mix
        )
        return RegressionSpec(
            scaling.means, basis, self.penalty, self.split.other_parts
        )


def score_held_out(
    rows: DataFrame, part: str, trials: Sequence[LinearTrial]
) -> DataFrame:
    """Return the zero-based ``trial`` index, ``label`` and log-odds ``score`` for each trial's held-out rows.

    ``rows`` must be materialized and contain ``label``, ``ratios`` and the integer column named by ``part``.
    A trial with only one class in its training set scores all its rows 0. Each trial's weights (about 1 KB)
    are broadcast, so callers with an unbounded number of groups should process them in batches.
    """
    rows = rows.select(F.col(part).alias("part"), "label", "ratios")
    specs = [trial.regression() for trial in trials]
    trainable_indices = [
        index for index, trial in enumerate(trials) if trial.split.is_learnable
    ]
    solutions = dict(
        zip(
            trainable_indices,
            fit_regressions(rows, [specs[index] for index in trainable_indices]),
        )
    )
    models = []
    for index, (trial, spec) in enumerate(zip(trials, specs)):
        coefficients = solutions.get(index, np.zeros(spec.basis.shape[1] + 1))
        models.append(
            (
                index,
                trial.split.part,
                coefficients[0],
                spec.centre,
                spec.basis @ coefficients[1:],
            )
        )
    schema = "trial INT, part INT, intercept DOUBLE, centre ARRAY<DOUBLE>, weights ARRAY<DOUBLE>"
    joined_df = rows.join(
        F.broadcast(create_small_dataframe(rows.sparkSession, models, schema)), "part"
    )
    width = max((len(spec.centre) for spec in specs), default=0)
    return joined_df.selectExpr(
        "trial", "label", f"{_build_log_odds_sql(width)} AS score"
    )


def _build_log_odds_sql(width: int) -> str:
    """Return ``LOG_ODDS_SQL``, unrolled in the same summation order if ``width`` is small enough."""
    if width > _WRITTEN_OUT_TERMS:
        return LOG_ODDS_SQL
    terms = (
        f"coalesce((ratios[{i}] - centre[{i}]) * weights[{i}], 0)" for i in range(width)
    )
    return " + ".join(["intercept", *terms])
