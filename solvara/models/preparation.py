"""Feature preprocessing for the classifiers: imputation, scaling, class balancing and PCA to ten components."""

import threading
import time
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.functions.arrays import map_matrix, pack
from solvara.operators.components import (
    N_COMPONENTS,
    project_numpy,
    principal_axes,
    project,
)
from solvara.operators.layout import (
    repartition_deterministically,
    get_training_partitions,
)
from solvara.operators.moments import (
    Moments,
    ScalingParams,
    compute_moments_by_group,
    merge_moments,
)
from solvara.operators.neighbours import N_NEIGHBOURS
from solvara.operators.oversampling import balance_classes
from solvara.operators.statements import assign_fold, assign_split
from solvara.schema import RATIOS, STATEMENT_KEY
from solvara.sources.files import read_json, write_json

MIN_CLASS_ROWS = N_NEIGHBOURS + 1
_ROW_KEY = (*STATEMENT_KEY, "copy_no")


class InsufficientRowsError(ValueError):
    """Raised when a class has too few training rows for oversampling or fitting."""


@dataclass(frozen=True)
class Preparation:
    """A fitted transform from a statement's ratios to its principal components."""

    scaling: ScalingParams
    axes: np.ndarray

    def components(self, ratios_col: str = "ratios") -> Column:
        """Return the principal components of cleaned ratios, packed or unpacked, as the ``features`` array."""
        return map_matrix(ratios_col, self.reduce_matrix).alias("features")

    def reduce_matrix(self, ratios: np.ndarray) -> np.ndarray:
        """Apply the same transform as ``components`` to a NumPy matrix inside a task."""
        return project_numpy(self.scaling.scale_matrix(ratios), self.axes)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the means, standard deviations and axes to ``model_dir`` at full precision."""
        payload = {
            "ratios": RATIOS,
            "means": self.scaling.means.tolist(),
            "deviations": self.scaling.deviations.tolist(),
            "axes": self.axes.T.tolist(),
        }
        write_json(spark, f"{model_dir}/preparation.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Preparation":
        """Load a transform written by ``save``."""
        payload = read_json(spark, f"{model_dir}/preparation.json")
        if tuple(payload["ratios"]) != RATIOS:
            raise ValueError(
                f"The preparation in {model_dir} was fitted on other ratios."
            )
        scaling = ScalingParams(
            np.array(payload["means"]), np.array(payload["deviations"])
        )
        return cls(scaling, np.array(payload["axes"]).T)


class TrainingSet:
    """Training rows (key, ``copy_no``, ``label``, ``fold``, ``features``) and their preprocessing metadata."""

    def __init__(
        self,
        rows: DataFrame,
        class_sizes: Mapping[int, int],
        preparation: Preparation,
        component_seconds: float,
    ) -> None:
        self.rows = rows
        self.class_sizes = class_sizes
        self.preparation = preparation
        self.component_seconds = component_seconds
        self._laid_out: DataFrame | None = None
        self._lock = threading.Lock()

    @property
    def n_rows(self) -> int:
        """The number of rows, including synthetic rows."""
        return sum(self.class_sizes.values())

    @property
    def tasks(self) -> int:
        """The number of partitions every classifier trains on. Depends only on the row count."""
        return get_training_partitions(self.n_rows, N_COMPONENTS)

    def for_fitting(self) -> DataFrame:
        """Return ``label``, ``fold`` and ``features``, partitioned and cached once for reproducible seeded fits."""
        with self._lock:
            if self._laid_out is None:
                rows = self.rows.select(*_ROW_KEY, "label", "fold", "features")
                self._laid_out = repartition_deterministically(
                    rows, _ROW_KEY, self.tasks
                ).drop(*_ROW_KEY)
            return self._laid_out


def build_training_set(
    statements_df: DataFrame,
    class_sizes: Mapping[int, int],
    scaling: ScalingParams,
    oversample: bool = True,
    recall: float | None = None,
) -> TrainingSet:
    """Scale the training statements, optionally balance the classes, then fit and apply PCA.

    Setting ``recall`` oversamples with approximate nearest neighbours, for minority classes with millions of rows.
    """
    rows = statements_df.select(
        *STATEMENT_KEY, "label", pack("ratios", scaling.scale_matrix).alias("features")
    )
    if oversample and min(class_sizes.values()) > 1:
        rows = balance_classes(rows, class_sizes, recall)
        class_sizes = dict.fromkeys(class_sizes, max(class_sizes.values()))
    else:
        rows = rows.withColumn("copy_no", F.lit(None).cast("bigint"))
    start_time = time.monotonic()
    axes = principal_axes(rows, scaling.scaled_means).axes[:, :N_COMPONENTS]
    component_seconds = time.monotonic() - start_time
    projected_df = rows.withColumns(
        {"features": project("features", axes), "fold": assign_fold(_ROW_KEY)}
    )
    return TrainingSet(
        projected_df, class_sizes, Preparation(scaling, axes), component_seconds
    )


@dataclass(frozen=True)
class Holdout:
    """A 75/25 train/test split of labelled statements by key, with statistics computed in a single pass.

    Missing values are imputed with the means of all statements. Everything else is fitted on the training
    statements only, and test labels are not used.
    """

    statements: DataFrame
    moments: Moments
    scaling: ScalingParams
    class_sizes: Mapping[int, int]

    @classmethod
    def of(cls, statements_df: DataFrame) -> "Holdout":
        """Split materialized statements into training and test sets and compute their moments."""
        statements_df = statements_df.select(
            *STATEMENT_KEY, "label", assign_split(), "ratios"
        )
        train_label = F.when(F.col("split") == "train", F.col("label"))
        group_moments = compute_moments_by_group(
            statements_df.withColumn("train_label", train_label), ["train_label"]
        )
        train_moments = [
            group_moments.get((label,), merge_moments([])) for label in (0, 1)
        ]
        moments = merge_moments(group_moments.values())
        class_sizes = {
            label: class_moments.n_rows
            for label, class_moments in enumerate(train_moments)
        }
        return cls(
            statements_df,
            moments,
            merge_moments(train_moments).scaling(moments.means),
            class_sizes,
        )

    def training_set(
        self, oversample: bool = True, recall: float | None = None
    ) -> TrainingSet:
        """Build the training set. Raise ``InsufficientRowsError`` unless each row has five same-class neighbours."""
        if min(self.class_sizes.values()) < MIN_CLASS_ROWS:
            raise InsufficientRowsError(
                f"Each class needs at least {MIN_CLASS_ROWS} training rows, but there are "
                f"{self.class_sizes[0]} surviving and {self.class_sizes[1]} bankrupt statements to train on."
            )
        train_df = self.statements.filter(F.col("split") == "train")
        return build_training_set(
            train_df, self.class_sizes, self.scaling, oversample, recall
        )

    def test_set(self, preparation: Preparation) -> DataFrame:
        """Return the key, ``label`` and ``features`` of the test statements."""
        test_df = self.statements.filter(F.col("split") == "test")
        return test_df.select(*STATEMENT_KEY, "label", preparation.components())
