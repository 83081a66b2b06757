"""Interpretable logistic risk models on the original ratios, without class balancing or dimensionality reduction."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.functions.arrays import literal_array, dot
from solvara.models.history import History
from solvara.operators.logistic import RegressionSpec, fit_per_group, fit_regressions
from solvara.operators.moments import ScalingParams
from solvara.sources.files import read_json, write_json

PENALTY = 0.01


@dataclass(frozen=True)
class LinearModel:
    """A linear model of bankruptcy log-odds on imputed and scaled, but uncentred, ratios."""

    scaling: ScalingParams
    intercept: float
    weights: np.ndarray

    @classmethod
    def from_fit(
        cls, scaling: ScalingParams, spec: RegressionSpec, coefficients: np.ndarray
    ) -> "LinearModel":
        """Build a model from coefficients fitted on centred features, which may be linear combinations of ratios."""
        weights = spec.basis @ coefficients[1:] * scaling.deviations
        return cls(
            scaling, float(coefficients[0] - weights @ scaling.scaled_means), weights
        )

    def log_odds(self, ratios_col: str = "ratios") -> Column:
        """Return the log-odds for an array column of cleaned ratios."""
        return self.intercept + dot(
            self.scaling.filled(ratios_col),
            literal_array(self.weights * self.scaling.factors),
        )

    def probability(self, ratios_col: str = "ratios") -> Column:
        """Return the probability of bankruptcy for an array column of cleaned ratios."""
        return 1 / (1 + F.exp(-self.log_odds(ratios_col)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model and its scaling parameters to ``model_dir`` as JSON."""
        payload = {
            "means": self.scaling.means.tolist(),
            "deviations": self.scaling.deviations.tolist(),
            "intercept": self.intercept,
            "weights": self.weights.tolist(),
        }
        write_json(spark, f"{model_dir}/linear_model.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load a model written by ``save``."""
        payload = read_json(spark, f"{model_dir}/linear_model.json")
        scaling = ScalingParams(
            np.array(payload["means"]), np.array(payload["deviations"])
        )
        return cls(scaling, payload["intercept"], np.array(payload["weights"]))


def fit_linear_model(history: History, penalty: float = PENALTY) -> LinearModel | None:
    """Fit a regularized logistic model on the full history. Return None if either class is missing."""
    if min(history.class_sizes.values()) == 0:
        return None
    spec = RegressionSpec(
        history.scaling.means, np.diag(history.scaling.factors), penalty
    )
    (coefficients,) = fit_regressions(
        history.statements.withColumn("part", F.lit(0)), [spec]
    )
    return LinearModel.from_fit(history.scaling, spec, coefficients)


def fit_sector_models(history: History, penalty: float = PENALTY) -> DataFrame:
    """Fit one model per sector that has both classes, returning its counts, ``intercept`` and ``weights`` array.

    All sectors share the history's imputation and scaling parameters, so their weights are comparable.
    """
    scaling = history.scaling
    spec = RegressionSpec(scaling.means, np.diag(scaling.factors), penalty)
    models_df = fit_per_group(
        history.statements.withColumnRenamed("sector_id", "part"), spec
    )
    slopes = F.slice("weights", 2, len(scaling.means))
    return models_df.select(
        F.col("part").alias("sector_id"),
        F.col("n_rows").alias("n_statements"),
        F.col("n_positive").alias("n_bankrupt"),
        (F.col("weights")[0] - dot(slopes, literal_array(scaling.scaled_means))).alias(
            "intercept"
        ),
        slopes.alias("weights"),
    )
