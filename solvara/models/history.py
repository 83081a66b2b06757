"""Labelled statements and their moments, materialized once for reuse across analyses."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from solvara.operators.components import PrincipalAxes, principal_axes
from solvara.operators.moments import (
    Moments,
    ScalingParams,
    compute_moments_by_group,
    merge_moments,
)
from solvara.operators.statements import (
    has_outcome,
    get_labelled_statements,
    get_packed_statements,
    materialize_sorted_by_label,
)
from solvara.schema import RATIOS, STATEMENT_KEY
from solvara.sources.tables import read_table


def moments_by_class(
    statements_df: DataFrame, width: int = len(RATIOS)
) -> tuple[Moments, Moments]:
    """Compute the moments of the surviving and bankrupt classes, in that order."""
    class_moments = compute_moments_by_group(statements_df, ["label"])
    return class_moments.get((0,), merge_moments([], width)), class_moments.get(
        (1,), merge_moments([], width)
    )


@dataclass(frozen=True)
class History:
    """Deduplicated statements with a known outcome, and the per-class moments of their ratios."""

    statements: DataFrame
    classes: tuple[Moments, Moments]

    @classmethod
    def of(
        cls, extracts_df: DataFrame, ratio_names: Sequence[str] = RATIOS
    ) -> "History":
        """Build a history from raw yearly extracts, keeping only the given ratios."""
        statements_df = materialize_sorted_by_label(
            get_labelled_statements(extracts_df, ratio_names)
        )
        return cls(statements_df, moments_by_class(statements_df, len(ratio_names)))

    @property
    def class_sizes(self) -> dict[int, int]:
        """The number of statements per label."""
        return {label: moments.n_rows for label, moments in enumerate(self.classes)}

    @cached_property
    def moments(self) -> Moments:
        """The combined moments of both classes."""
        return merge_moments(self.classes)

    @cached_property
    def scaling(self) -> ScalingParams:
        """Mean imputation and unit-variance scaling parameters, fitted on all statements."""
        return self.moments.scaling()

    def scaled(self) -> DataFrame:
        """Return the statement key, ``label`` and the imputed, scaled ratios as ``features``."""
        return self.statements.select(
            *STATEMENT_KEY, "label", self.scaling.scaled().alias("features")
        )

    def principal_axes(self) -> PrincipalAxes:
        """Compute the principal axes of the scaled statements."""
        return principal_axes(self.scaled(), self.scaling.scaled_means)


def read_history(
    spark: SparkSession, data_dir: str, ratio_names: Sequence[str] = RATIOS
) -> History:
    """Load the history from a directory of input tables."""
    return History.of(read_table(spark, data_dir, "yearly_ratios"), ratio_names)


def read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and materialize the labelled statements in ``data_dir`` without computing their moments."""
    return materialize_sorted_by_label(
        get_labelled_statements(read_table(spark, data_dir, "yearly_ratios"))
    )


def read_packed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_statements``, but return only the training columns: the key, ``label`` and packed ``ratios``."""
    return materialize_sorted_by_label(
        get_packed_statements(
            read_table(spark, data_dir, "yearly_ratios").filter(has_outcome("class"))
        )
    )
