"""Feature attribution to the original ratios for models trained on principal components.

A ratio's *effect* is the predicted bankruptcy probability minus the prediction with that ratio treated as missing.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions.arrays import map_matrix
from solvara.functions.cells import ratio_name
from solvara.models.preparation import Preparation
from solvara.models.stored import ScoringModel
from solvara.operators.components import project_numpy

N_REASONS = 3
_ROWS_PER_BLOCK = 128


def compute_top_effects(
    df: DataFrame, key_col: str, model: ScoringModel, n_reasons: int = N_REASONS
) -> DataFrame:
    """Return each row's top ``n_reasons`` ratios by signed effect. Requires ``ratios`` and a unique ``key_col``.

    Replaces ``ratios`` with ``probability``, ``rank``, ``attr``, ``value`` and ``effect``. Effects can be negative,
    missing values have zero effect, and ties go to the lower ratio index. Leave-one-out variants are scored and
    ranked within each partition, so only the top effects are exploded into rows and no shuffle is needed.
    """
    if key_col not in df.columns:
        raise ValueError(f"The rows have no column {key_col}.")
    preparation = model.preparation
    predict = model.tuned.classifier.predictor(df.sparkSession, model.tuned.model)
    n_reasons = min(n_reasons, len(preparation.axes))

    def rank_effects(ratios: np.ndarray) -> np.ndarray:
        scaled = preparation.scaling.scale_matrix(ratios)
        baseline = project_numpy(scaled, preparation.axes)[:, None]
        variants = np.concatenate(
            [baseline, _leave_one_out_components(preparation, scaled)], axis=1
        )
        scores = predict(variants.reshape(-1, variants.shape[2])).reshape(
            len(ratios), -1
        )
        effects = np.where(np.isnan(ratios), 0.0, scores[:, :1] - scores[:, 1:])
        top_indices = np.argsort(-effects, axis=1, kind="stable")[:, :n_reasons]
        return np.hstack(
            [top_indices, np.take_along_axis(effects, top_indices, axis=1)]
        )

    def rank_effects_in_blocks(ratios: np.ndarray) -> np.ndarray:
        starts = range(0, len(ratios), _ROWS_PER_BLOCK)
        return np.vstack(
            [rank_effects(ratios[start : start + _ROWS_PER_BLOCK]) for start in starts]
        )

    scored = model.score(
        df.withColumn("found", map_matrix("ratios", rank_effects_in_blocks))
    )
    top_indices = F.slice("found", 1, n_reasons).cast("array<int>")
    return scored.select(
        "*", F.posexplode_outer(top_indices).alias("place", "position")
    ).select(
        *df.drop("ratios").columns,
        "probability",
        (F.col("place") + 1).alias("rank"),
        ratio_name("position").alias("attr"),
        F.get("ratios", "position").alias("value"),
        F.get("found", F.col("place") + n_reasons).alias("effect"),
    )


def _leave_one_out_components(
    preparation: Preparation, scaled: np.ndarray
) -> np.ndarray:
    """For each row and ratio, compute the principal components with that ratio treated as missing."""
    # Use prefix and suffix sums: subtracting a term from the total loses precision with extreme outliers.
    terms = scaled[:, :, None] * preparation.axes
    variants = np.tile(
        preparation.scaling.scaled_means[:, None] * preparation.axes,
        (len(scaled), 1, 1),
    )
    variants[:, 1:] += terms[:, :-1].cumsum(axis=1)
    variants[:, :-1] += terms[:, :0:-1].cumsum(axis=1)[:, ::-1]
    return variants
